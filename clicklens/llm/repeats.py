"""Remove passages that occur in an earlier document, found exactly with blockwise suffix arrays.

A byte goes if a string of ``length`` bytes around it also starts in a
document with a smaller id. Documents are taken in blocks of bounded size, and
their text is cut into short passages in a way that depends on content alone:
every string of ``length`` bytes belongs to the passage of the rarest-looking
piece in it (its anchor), so equal strings always meet under the same anchor.

1. The blocks report their anchors, and learn which of them other blocks hold.
2. They send the passages of repeated anchors, each text once with the first
   document that has it, to buckets of anchors.
3. Each bucket puts the suffixes of its passages in order, one block of
   suffixes at a time (:mod:`clicklens.llm.suffixes`). Strings that are equal
   then lie side by side, and the smallest document id among them goes back to
   the blocks, which cut their documents.

What a block sends grows with its different texts, not with its documents, so
a passage that a third of all documents share adds one entry for each block.
Hashes only decide where text is sent and which of a block's own passages an
answer concerns; what repeats is decided on the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.stages import written
from clicklens.llm.suffixes import PADDING, cover_ranks, sorted_blocks, words
from clicklens.llm.text import Slice, slices
from clicklens.sources.workspace import new_run_dir

LENGTH = 50
#: Bytes of an anchor.
ANCHOR = 20
#: Text of one block of documents, about; a longer document forms a larger one.
BLOCK_BYTES = 16 << 20
#: Text that is cut into passages at once, so that the arrays for it stay in the processor's cache.
SLICE_BYTES = 1 << 17
#: Buckets of anchors for each block; ordering the suffixes of a text takes several times the memory that cutting it takes.
BLOCK_BUCKETS = 2
#: Strings of one passage at most, so that a text that repeats itself doesn't form endless ones.
PASSAGE = 200
#: Documents without an id come after all others.
LAST_ID = (1 << 63) - 1

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256).astype(np.uint64)


def _spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash's base, and their inverses."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        power = np.full(n, base, np.uint64)
        power[0] = 1
        both.append(np.cumprod(power, out=power))
    return both[0], both[1]


@dataclass
class Passages:
    """Strings that start from ``start`` to before ``stop`` share an anchor; ``code`` is a hash of the text they span."""

    start: np.ndarray
    stop: np.ndarray
    row: np.ndarray
    anchor: np.ndarray
    code: np.ndarray


def passages_of(part: Slice, length: int = LENGTH) -> Passages:
    """Cut every text of at least ``length`` bytes into passages."""
    n, size = len(part.data), min(ANCHOR, length)
    if n < length:
        none = np.zeros(0, np.int64)
        return Passages(none, none, none, none.astype(np.uint64), none.astype(np.uint64))
    power, inverse = _powers(max(SLICE_BYTES, n))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[part.data] * power[:n], out=total[1:])
    # The inverse powers make a hash independent of its place.
    lowest = np.full(n, ~np.uint64(0), np.uint64)
    lowest[:n - size + 1] = _spread((total[size:] - total[:n - size + 1]) * inverse[:n - size + 1])
    width, wanted = 1, length - size + 1
    while width < wanted:
        step = min(width, wanted - width)
        lowest[:n - step] = np.minimum(lowest[:n - step], lowest[step:])
        width += step
    first, end = part.offsets[:-1], part.offsets[1:]
    edge = np.ones(n, dtype=bool)
    edge[1:] = lowest[1:] != lowest[:-1]
    edge[first[first < n]] = True
    edge[np.maximum(first, end - length + 1)[first < end]] = True
    start = np.flatnonzero(edge)
    stop = np.append(start[1:], n)
    row = np.searchsorted(part.offsets, start, side="right") - 1
    whole = start + length <= end[row]
    start, stop, row = start[whole], stop[whole], row[whole]
    pieces = -(-(stop - start) // PASSAGE)
    if len(pieces) and pieces.max() > 1:
        owner = np.repeat(np.arange(len(start)), pieces)
        piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start, stop, row = start[owner] + piece * PASSAGE, stop[owner], row[owner]
        stop = np.minimum(stop, start + PASSAGE)
    code = _spread((total[stop + length - 1] - total[start]) * inverse[start] + (stop - start).astype(np.uint64))
    return Passages(start, stop, row, lowest[start], code)


def _parts(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each different key with the places that hold it."""
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order], prepend=-1, append=-1))
    for a, b in zip(cuts, cuts[1:]):
        yield int(keys[order[a]]), order[a:b]


def _equal_passages(code: np.ndarray, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts passages of the same text side by side, and which of them in it begin a new text."""
    order = np.argsort(code)
    new_code, new_anchor = (np.diff(x[order], prepend=~x[order[:1]]) != 0 for x in (code, anchor))
    if (new_anchor & ~new_code).any():  # texts of different anchors share a hash and may lie mixed
        order = np.lexsort((anchor, code))
        new_code, new_anchor = (np.diff(x[order], prepend=~x[order[:1]]) != 0 for x in (code, anchor))
    return order, new_code | new_anchor


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers packed in all values of a binary column."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def _table(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    return pa.Table.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(schema)], schema=schema)


_ANCHORS = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("anchors", pa.binary())])
_SENT = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("text", pa.binary()), ("sizes", pa.binary()),
                   ("anchors", pa.binary()), ("codes", pa.binary()), ("ids", pa.binary()), ("several", pa.binary())])
_FOUND = pa.schema([("block", pa.int64()), ("anchors", pa.binary()), ("codes", pa.binary()), ("first", pa.binary()),
                    ("last", pa.binary()), ("ids", pa.binary())])


def _sql(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'binary'}" for f in schema)


def _report_anchors(docs: pa.Table, length: int, buckets: int) -> pa.Table:
    """The different anchors of a block of documents, by bucket."""
    own = [passages_of(part, length).anchor for part in slices(docs["text"].combine_chunks(), SLICE_BYTES)]
    anchors = np.sort(np.concatenate(own)) if own else np.zeros(0, np.uint64)
    anchors = anchors[np.diff(anchors, prepend=~anchors[:1]) != 0]
    block = docs["block"][0].as_py()
    return _table(_ANCHORS, [(bucket, block, anchors[at].tobytes()) for bucket, at in _parts(_bucket(anchors, buckets))])


def _bucket(anchors: np.ndarray, buckets: int) -> np.ndarray:
    return (_spread(anchors) % np.uint64(buckets)).astype(np.int64)


def _shared_anchors(reports: pa.Table) -> pa.Table:
    """Of one bucket's anchors, those that several blocks hold, for each of these blocks."""
    anchors = _joined(reports["anchors"], np.uint64)
    sizes = [len(x) // 8 for x in reports["anchors"].to_pylist()]
    block = np.repeat(reports["block"].to_numpy(), sizes)
    order = np.argsort(anchors, kind="stable")
    changed = np.diff(anchors[order], prepend=~anchors[order[:1]]) != 0
    alone = np.zeros(len(anchors), dtype=bool)
    alone[order] = changed & np.append(changed[1:], True)
    anchors, block = anchors[~alone], block[~alone]
    return _table(pa.schema(list(_ANCHORS)[1:]), [(b, anchors[at].tobytes()) for b, at in _parts(block)])


def _send_passages(docs: pa.Table, shared: pa.Table, length: int, buckets: int) -> pa.Table:
    """The passages of a block's repeated anchors, each text once with its smallest document id."""
    if not docs.num_rows:
        return _SENT.empty_table()
    ids = docs["order"].to_numpy()
    found, texts = [], []
    for part in slices(docs["text"].combine_chunks(), SLICE_BYTES):
        own = passages_of(part, length)
        found.append((own.anchor, own.code, ids[part.first + own.row], own.start, own.stop,
                      np.full(len(own.row), len(texts))))
        texts.append(part.data)
    anchor, code, doc, start, stop, source = map(np.concatenate, zip(*found))
    order = np.argsort(anchor)
    group = np.flatnonzero(np.diff(anchor[order], prepend=~anchor[order[:1]]))
    if not len(group):
        return _SENT.empty_table()
    repeated = np.empty(len(anchor), dtype=bool)
    sizes = np.diff(np.append(group, len(anchor)))
    own, others = anchor[order[group]], np.sort(_joined(shared["anchors"], np.uint64))
    elsewhere = np.searchsorted(others, own, side="left") < np.searchsorted(others, own, side="right")
    docs_in_order = doc[order]
    several = np.minimum.reduceat(docs_in_order, group) < np.maximum.reduceat(docs_in_order, group)
    repeated[order] = np.repeat(several | elsewhere, sizes)
    anchor, code, doc, start, stop, source = (x[repeated] for x in (anchor, code, doc, start, stop, source))
    order, changed = _equal_passages(code, anchor)
    first = np.flatnonzero(changed)
    if not len(first):
        return _SENT.empty_table()
    docs_in_order, kept = doc[order], order[first]
    doc = np.minimum.reduceat(docs_in_order, first)
    several = (doc < np.maximum.reduceat(docs_in_order, first)).astype(np.uint8)
    anchor, code, start, stop, source = (x[kept] for x in (anchor, code, start, stop, source))
    stop = stop + length - 1
    block, rows = docs["block"][0].as_py(), []
    for bucket, at in _parts(_bucket(anchor, buckets)):
        text = b"".join([texts[k][a:b].tobytes() for k, a, b in zip(source[at], start[at], stop[at])])
        rows.append((bucket, block, text, (stop - start)[at].astype(np.int32).tobytes(), anchor[at].tobytes(),
                     code[at].tobytes(), doc[at].tobytes(), several[at].tobytes()))
    return _table(_SENT, rows)


def _first_documents(sent: pa.Table, length: int) -> pa.Table:
    """For the strings of one bucket's passages, the smallest id of a document in which each starts."""
    size, anchor = _joined(sent["sizes"], np.int32).astype(np.int64), _joined(sent["anchors"], np.uint64)
    code, ids, several = _joined(sent["codes"], np.uint64), _joined(sent["ids"], np.int64), _joined(sent["several"], np.uint8)
    block = np.repeat(sent["block"].to_numpy(), [len(x) // 8 for x in sent["codes"].to_pylist()])
    # Each different passage once, with the smallest id of all blocks.
    order, changed = _equal_passages(code, anchor)
    group = np.flatnonzero(changed)
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(changed) - 1
    smallest = np.minimum.reduceat(ids[order], group)
    chosen = order[group]
    ends = np.cumsum(size)
    text = b"".join(sent["text"].to_pylist())
    text = np.frombuffer(b"".join([text[a:b] for a, b in zip((ends - size)[chosen], ends[chosen])]) + bytes(PADDING), np.uint8)

    strings = size[chosen] - length + 1
    begin = np.cumsum(size[chosen]) - size[chosen]
    owner = np.repeat(np.arange(len(chosen)), strings)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    at = begin[owner] + offset
    first = np.full(len(text), LAST_ID)
    first[at] = smallest[owner]
    view = words(text)
    for block_order in sorted_blocks(text, at, cover_ranks(text)):
        same = np.ones(len(block_order), dtype=bool)
        same[0] = False
        for k in [*range(0, length - 7, 8), length - 8]:
            word = view[block_order + k]
            same[1:] &= word[1:] == word[:-1]
        groups = np.flatnonzero(~same)
        sizes = np.diff(np.append(groups, len(block_order)))
        first[block_order] = np.repeat(np.minimum.reduceat(first[block_order], groups), sizes)

    # Neighbouring strings with the same answer form one run; each block gets those that can concern it.
    value = first[at]
    cut = np.flatnonzero((np.diff(value, prepend=-1) != 0) | (offset == 0))
    run_owner, run_value, run_first = owner[cut], value[cut], offset[cut]
    run_last = np.append(cut[1:], len(at)) - cut + run_first
    runs = np.bincount(run_owner, minlength=len(chosen))
    count = runs[number]
    entry = np.repeat(np.arange(len(number)), count)
    run = np.arange(len(entry)) - np.repeat(np.cumsum(count) - count, count) + (np.cumsum(runs) - runs)[number[entry]]
    useful = (run_value[run] < ids[entry]) | (several[entry] > 0)
    entry, run = entry[useful], run[useful]
    return _table(_FOUND, [(b, anchor[entry[k]].tobytes(), code[entry[k]].tobytes(), run_first[run[k]].tobytes(),
                            run_last[run[k]].tobytes(), run_value[run[k]].tobytes()) for b, k in _parts(block[entry])])


def _cut_documents(docs: pa.Table, found: pa.Table, length: int) -> pa.Table:
    """Every document of a block with the spans that it loses and the bytes that stay."""
    code, order = _joined(found["codes"], np.uint64), docs["order"].to_numpy()
    sort = np.argsort(code, kind="stable")
    code, anchor = code[sort], _joined(found["anchors"], np.uint64)[sort]
    first, last, ids = (_joined(found[c], np.int64)[sort] for c in ("first", "last", "ids"))
    out = []
    for part in slices(docs["text"].combine_chunks(), SLICE_BYTES):
        own, n = passages_of(part, length), len(part.data)
        low = np.searchsorted(code, own.code, side="left")
        count = np.searchsorted(code, own.code, side="right") - low
        passage = np.repeat(np.arange(len(count)), count)
        run = np.arange(len(passage)) - np.repeat(np.cumsum(count) - count, count) + low[passage]
        gone = (ids[run] < order[part.first + own.row[passage]]) & (anchor[run] == own.anchor[passage])
        passage, run = passage[gone], run[gone]
        depth = np.bincount(own.start[passage] + first[run], minlength=n + 1) - np.bincount(
            own.start[passage] + last[run] + length - 1, minlength=n + 1)
        lost = np.cumsum(depth)[:n] > 0
        edge = np.zeros(n + 1, dtype=bool)
        edge[part.offsets] = True
        starts = np.flatnonzero(lost & (edge[:n] | ~np.concatenate(([False], lost[:-1]))))
        ends = np.flatnonzero(lost & (edge[1:] | ~np.append(lost[1:], False))) + 1
        spans = np.searchsorted(starts, part.offsets)
        begin = np.repeat(part.offsets[:-1], np.diff(spans))
        kept = np.concatenate(([0], np.cumsum(~lost)))[part.offsets]
        bytes_left = pa.Array.from_buffers(pa.large_binary(), part.rows, [
            None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(part.data[~lost].tobytes())])
        removed = pa.ListArray.from_arrays(spans.astype(np.int32), pa.StructArray.from_arrays(
            [pa.array(starts - begin), pa.array(ends - begin)], ["start", "end"]))
        out.append(pa.table({"id": docs["id"].slice(part.first, part.rows), "n_bytes": np.diff(part.offsets),
                             "removed": removed, "kept": bytes_left.cast(pa.binary())}))
    return pa.concat_tables(out)


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text",
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(id_col, n_bytes, removed, kept)``: each document's size, the spans it loses, and the bytes that stay.

    ``length`` is at least 8, and ids are whole numbers. Spans are in bytes of
    the UTF-8 text, longest runs without gaps, ends exclusive; what is left
    may hold parts of characters. Every string is judged on the texts as given.
    NULL texts are empty. Rows without an id count as later than all others;
    rows that share an id (or have none) take nothing from each other.
    """
    if length < 8:
        raise ValueError("length must be at least 8")
    folder = new_run_dir(docs.sparkSession, "repeats")
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = size // block_bytes + 1
    number = F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID))
    rows = docs.select(F.pmod(F.xxhash64(number), F.lit(blocks)).alias("block"), F.col(id_col).alias("id"),
                       number.alias("order"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()

    def anchors(own: pa.Table) -> pa.Table:
        return _report_anchors(own, length, blocks * BLOCK_BUCKETS)

    def send(own: pa.Table, shared: pa.Table) -> pa.Table:
        return _send_passages(own, shared, length, blocks * BLOCK_BUCKETS)

    def order(sent: pa.Table) -> pa.Table:
        return _first_documents(sent, length)

    def cut(own: pa.Table, found: pa.Table) -> pa.Table:
        return _cut_documents(own, found, length) if own.num_rows else pa.table(
            {"id": own["id"], "n_bytes": [], "removed": [], "kept": []})

    reported = rows.select("block", "text").groupBy("block").applyInArrow(anchors, _sql(_ANCHORS))
    shared = written(reported.groupBy("bucket").applyInArrow(_shared_anchors, "block long, anchors binary"), f"{folder}/anchors")
    sent = rows.drop("id").groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(send, _sql(_SENT))
    found = written(sent.groupBy("bucket").applyInArrow(order, _sql(_FOUND)), f"{folder}/found")
    return rows.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        cut, f"id {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary").withColumnRenamed("id", id_col)
