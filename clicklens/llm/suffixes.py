"""Suffixes of a text in lexicographic order, sorted one block at a time.

A difference cover of period seven holds three of every seven positions, such
that any two positions reach covered ones by one common shift of at most six.
The suffixes at covered positions are ranked first. After that, two suffixes
compare by their first seven bytes and then by two ranks, however long their
common beginning is. So a block of suffixes can be sorted without the others,
and memory holds the text, the ranks and one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

PERIOD = 7
COVER = (0, 1, 3)
#: Suffixes that are sorted at once, unless more of them begin alike.
BLOCK = 1 << 20
#: Zero bytes that must follow the text.
PADDING = 16

#: Place of a covered residue among those of its period.
_SLOT = np.array([COVER.index(r) if r in COVER else -1 for r in range(PERIOD)])
#: The smallest shift that brings two residues onto covered ones.
_SHIFT = [[next(d for d in range(PERIOD) if {(a + d) % PERIOD, (b + d) % PERIOD} <= set(COVER)) for b in range(PERIOD)]
          for a in range(PERIOD)]


def words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as numbers that compare like the bytes do; a view of ``text``."""
    return np.ndarray((len(text) - 7,), dtype=">u8", buffer=text, strides=(1,))


def heads(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The first seven bytes of the suffixes ``at``, as numbers."""
    return words(text)[at].astype(np.uint64) >> np.uint64(8)


def _group_starts(changed: np.ndarray) -> np.ndarray:
    """For each element of a sorted list, the index at which its group begins."""
    return np.maximum.accumulate(np.where(changed, np.arange(len(changed)), 0))


def cover_ranks(text: np.ndarray) -> np.ndarray:
    """Ranks of the covered suffixes of a padded text, three for each period, by doubling the compared length."""
    periods = (len(text) - PADDING) // PERIOD + 1
    at = (np.arange(periods)[:, None] * PERIOD + COVER).ravel()
    head = heads(text, at)
    order = np.argsort(head)
    changed = np.diff(head[order], prepend=head[order[:1]] + np.uint64(1)) != 0
    rank = np.zeros(len(at) + len(COVER), dtype=np.int64)  # what lies behind the text ranks lowest, as 0
    rank[order] = _group_starts(changed) + 1
    step = 1
    while step < periods:
        alone = changed & np.append(changed[1:], True)
        order = order[~alone]
        if not len(order):
            break
        later = rank[np.minimum(order + len(COVER) * step, len(at))]
        key = rank[order] << 32 | later
        sort = np.argsort(key)
        order, key = order[sort], key[sort]
        changed = np.diff(key, prepend=-1) != 0
        group = np.diff(key >> 32, prepend=-1) != 0
        rank[order] = (key >> 32) + _group_starts(changed) - _group_starts(group)
        step *= 2
    return rank


def _sort_block(text: np.ndarray, at: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Sort the suffixes of each residue by first bytes and rank, then merge the residues by their common shifts."""
    _, head = np.unique(heads(text, at), return_inverse=True)
    head = head.astype(np.int64) << 32
    period = at // PERIOD
    residues = at - period * PERIOD
    own, keys = [], []
    for residue in range(PERIOD):
        mine = np.flatnonzero(residues == residue)
        first, place = head[mine], period[mine] * len(COVER)

        def key(shift: int) -> np.ndarray:
            """First bytes and the rank that follows after ``shift`` bytes."""
            later, slot = divmod(residue + shift, PERIOD)
            return first | rank[place + (later * len(COVER) + _SLOT[slot])]

        order = np.argsort(key(_SHIFT[residue][residue]))
        own.append(at[mine[order]])
        first, place = first[order], place[order]
        keys.append({shift: key(shift) for shift in set(_SHIFT[residue])})
    out = np.empty_like(at)
    for a in range(PERIOD):
        place = np.arange(len(own[a]))
        for b in range(PERIOD):
            if a != b:
                place += np.searchsorted(keys[b][_SHIFT[a][b]], keys[a][_SHIFT[a][b]])
        out[place] = own[a]
    return out


def sorted_blocks(text: np.ndarray, at: np.ndarray, rank: np.ndarray, block: int = BLOCK) -> Iterator[np.ndarray]:
    """The positions ``at``, each once, by the suffixes that begin there, in blocks that follow each other.

    Suffixes with the same first seven bytes are always in the same block.
    """
    if len(at) <= block:
        if len(at):
            yield _sort_block(text, at, rank)
        return
    head = heads(text, at)
    sample = np.sort(head[::max(1, len(at) // (1 << 16))])
    edges = np.unique(sample[::max(1, len(sample) * block // (2 * len(at)))])
    part = np.searchsorted(edges, head, side="right")
    del head
    for k in range(len(edges) + 1):
        mine = at[part == k]
        if len(mine):
            yield _sort_block(text, mine, rank)
