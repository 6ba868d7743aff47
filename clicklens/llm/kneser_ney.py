"""An interpolated modified Kneser-Ney model of order three, counted in Spark.

The model is as large as the corpus makes it: every word and every two and
three neighbouring words are kept. It lies in the shared folder as sorted arrays of
hashes with their counts, cut into shards, and workers map the shards into
memory and search them there. Nothing of it passes through the driver except
totals.

Tasks count their own rows first and ship sorted arrays for whole ranges of
hashes instead of single rows. A word that fills a third of the corpus is one
entry of each such array, and its pairs spread evenly over the ranges.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.stages import shuffles_removed, written
from clicklens.llm.text import Slice, slices, word_hashes, word_spans
from clicklens.sources.workspace import new_run_dir

#: Stand for the end of a text, a token like any other, and for what comes before its first word.
END, START = np.uint64(1), np.uint64(2)
#: Entries that a task counts before it ships them.
HELD = 4_000_000
#: Weight of each count, and of a word never seen, in the plain model that scores are compared with.
ADDED = 0.1

_ODD, _BACK = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 2 ** 64))
_HALF, _LOW = np.uint64(32), np.uint64(0xFFFFFFFF)


def _scatter(pair: np.ndarray) -> np.ndarray:
    """Spread pairs evenly over all 64-bit numbers; no two pairs meet."""
    x = pair * _ODD
    x = (x ^ (x >> _HALF)) * _ODD
    return x ^ (x >> _HALF)


def _gather(code: np.ndarray) -> np.ndarray:
    """Undo ``_scatter``."""
    x = (code ^ (code >> _HALF)) * _BACK
    return (x ^ (x >> _HALF)) * _BACK


def _pack(values: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, which compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def _unpack(packed: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _pack_sorted(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=values.dtype.type(0)))


def _unpack_sorted(packed: bytes, kind: type) -> np.ndarray:
    return np.cumsum(_unpack(packed, kind), dtype=kind)


def _counted(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    if counts is None:
        return keys[first], np.diff(np.append(first, len(keys)))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _shard_bounds(shards: int) -> np.ndarray:
    """First hash of every shard but the first."""
    return np.array([(k << 64) // shards for k in range(1, shards)], dtype=np.uint64)


def _narrow(values: np.ndarray) -> np.ndarray:
    """The same numbers, none negative, in the smallest type that holds them all."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _search(held: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted value stands in its own sorted range of ``held``; -1 if absent."""
    at, end = low.astype(np.int64), high.astype(np.int64)
    left = np.flatnonzero(at < end)
    while len(left):
        middle = (at[left] + end[left]) >> 1
        less = held[middle] < wanted[left]
        at[left[less]] = middle[less] + 1
        end[left[~less]] = middle[~less]
        left = left[at[left] < end[left]]
    inside = np.flatnonzero(at < high)
    out = np.full(len(at), -1, dtype=np.int64)
    inside = inside[held[at[inside]] == wanted[inside]]
    out[inside] = at[inside]
    return out


def _save(folder: str, name: str, values: np.ndarray) -> None:
    """Write a file in one step, so that a task which runs again replaces it by the same."""
    part = os.path.join(folder, f".{name}-{uuid.uuid4().hex}")
    with open(part, "wb") as out:
        np.save(out, values)
    os.replace(part, os.path.join(folder, name))


def tokens(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of the rows, an end after each row's words, and the number of tokens of each row."""
    starts, ends, counts = word_spans(part)
    sizes = counts + 1
    last = np.cumsum(sizes) - 1
    out = np.empty(int(sizes.sum()), dtype=np.uint64)
    words = np.ones(len(out), dtype=bool)
    words[last] = False
    out[words] = word_hashes(part, starts, ends)
    out[last] = END
    return out, sizes


def _before(values: np.ndarray, sizes: np.ndarray, start) -> np.ndarray:
    """The value before each token; ``start`` before the first of a row."""
    out = np.empty_like(values)
    out[1:] = values[:-1]
    out[np.cumsum(sizes) - sizes] = start
    return out


def _by_hash(shards: int):
    """Count keys and cut them into shards by their ranges."""

    def split(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        keys, counts = _counted(keys)
        return _ranges(keys, counts, shards)

    return split


def _ranges(keys: np.ndarray, counts: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    bounds = np.concatenate(([0], np.searchsorted(keys, _shard_bounds(shards)), [len(keys)]))
    for k in np.flatnonzero(np.diff(bounds)):
        yield k, keys[bounds[k]:bounds[k + 1]], counts[bounds[k]:bounds[k + 1]]


def _by_shard(found: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Count the keys in the second row for each shard in the first."""
    shard = _narrow(found[0])
    order = np.argsort(shard, kind="stable")
    shard, keys = shard[order], found[1][order]
    bounds = np.concatenate(([0], np.flatnonzero(shard[1:] != shard[:-1]) + 1, [len(shard)]))
    for first, last in zip(bounds[:-1], bounds[1:]):
        if first < last:
            yield shard[first], *_counted(keys[first:last])


def _packed(parts: Iterator[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    rows = [(int(k), _pack_sorted(keys), _pack(counts.astype(np.uint32))) for k, keys, counts in parts]
    shard, keys, counts = zip(*rows) if rows else ((), (), ())
    return pa.record_batch([pa.array(shard, pa.int32()), pa.array(keys, pa.binary()), pa.array(counts, pa.binary())],
                           names=["shard", "keys", "counts"])


def _count_keys(keys_of: Callable[[Slice], np.ndarray], split: Callable[[np.ndarray], Iterator]):
    """Count what ``keys_of`` yields and ship it by the shards that ``split`` finds."""

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in slices(batch.column(0)):
                held.append(keys_of(part))
                size += held[-1].shape[-1]
                if size >= HELD:
                    yield _packed(split(np.concatenate(held, axis=-1)))
                    held, size = [], 0
        if held:
            yield _packed(split(np.concatenate(held, axis=-1)))

    return per_partition


def _merged(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    keys = np.concatenate([_unpack_sorted(k.as_py(), np.uint64) for k in table["keys"]])
    counts = np.concatenate([_unpack(c.as_py(), np.uint32) for c in table["counts"]])
    return table["shard"][0].as_py(), *_counted(keys, counts.astype(np.int64))


def _levels(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def discounts(levels: list[int]) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and 3 or more, from how many counts are 1, 2, 3 and 4.

    Where a small corpus lacks some of these, half a count is taken off.
    """
    n1, n2, n3, n4 = levels
    if not (n1 and n2 and n3):
        return np.array([0, 0.5, 0.5, 0.5])
    y = n1 / (n1 + 2 * n2)
    return np.array([0, *np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.05, [1, 2, 3])])


@dataclass
class NgramModel:
    """Where the shards lie, and the totals that turn their counts into probabilities."""

    folder: str
    words: list[int]
    tokens: int = 0
    texts: int = 0
    pairs: int = 0
    triple_levels: list[int] = field(default_factory=lambda: [0] * 4)
    pair_levels: list[int] = field(default_factory=lambda: [0] * 4)
    word_levels: list[int] = field(default_factory=lambda: [0] * 4)

    def __post_init__(self):
        self.open = {}

    def __getstate__(self):
        return self.__dict__ | {"open": {}}

    @property
    def vocabulary(self) -> int:
        """Distinct tokens; the start is none."""
        return max(sum(self.words) - 1, 0)

    def _file(self, name: str) -> np.ndarray:
        if name not in self.open:
            self.open[name] = np.load(os.path.join(self.folder, name), mmap_mode="r")
        return self.open[name]

    def _find(self, kind: str, keys: np.ndarray, first: list[int] | None) -> np.ndarray:
        """Positions of sorted keys in the shards of a kind, counted from each shard's ``first``; -1 if absent."""
        out = np.full(len(keys), -1, dtype=np.int64)
        bounds = np.concatenate(([0], np.searchsorted(keys, _shard_bounds(len(self.words))), [len(keys)]))
        for shard in np.flatnonzero(np.diff(bounds)):
            held = self._file(f"{kind}-{shard}.npy")
            own = keys[bounds[shard]:bounds[shard + 1]]
            if len(held):
                at = np.minimum(np.searchsorted(held, own), len(held) - 1)
                out[bounds[shard]:bounds[shard + 1]] = np.where(held[at] == own, at + first[shard], -1)
        return out

    def _values(self, kind: str, at: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Rows of a kind's shards at sorted positions."""
        bounds = np.searchsorted(at, first)
        parts = [self._file(f"{kind}-{shard}.npy")[at[bounds[shard]:bounds[shard + 1]] - first[shard]]
                 for shard in np.flatnonzero(np.diff(bounds))]
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)

    def word_ids(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct ids in order, -1 for all unknown words, and for each hash its place among them."""
        order = np.argsort(hashes)
        known = hashes[order]
        edge = np.concatenate(([True], known[1:] != known[:-1])) if len(known) else np.zeros(0, bool)
        first = np.concatenate(([0], np.cumsum(self.words)))
        ids = self._find("words", known[edge], first)
        distinct, place = np.unique(ids, return_inverse=True)
        out = np.empty(len(hashes), dtype=np.int64)
        out[order] = place[np.cumsum(edge) - 1]
        return distinct, out

    def score(self, part: Slice) -> dict[str, np.ndarray]:
        """Per row: number of tokens, how many of them are known, and the log10 probability in the plain and in this model."""
        hashes, sizes = tokens(part)
        ids, place = self.word_ids(np.append(hashes, START))
        place, start = place[:-1], place[-1]
        first = np.concatenate(([0], np.cumsum(self.words)))
        known = ids >= 0
        count = np.zeros(len(ids))
        count[known] = self._values("counts", ids[known], first)
        stats = np.zeros((len(ids), 5))
        if known.any():
            stats[known] = self._values("stats", ids[known], first)
        plain = np.log10((count + ADDED) / (self.tokens + ADDED * (self.vocabulary + 1)))
        # A word's own probability follows from how many different words precede it.
        take, pairs = discounts(self.word_levels), max(self.pairs, 1)
        levels = [*self.word_levels[:2], self.vocabulary - sum(self.word_levels[:2])]
        spare = take[1:] @ levels / pairs if self.pairs else 1.0
        preceded = stats[:, 4]
        alone = np.maximum(preceded - take[np.minimum(preceded, 3).astype(int)], 0) / pairs + spare / (self.vocabulary + 1)
        # A pair's probability follows from how many different words precede it, or at the start of a text from its count.
        take = discounts(self.pair_levels)
        size = np.maximum(stats[:, 3], 1)
        rest = np.where(stats[:, 3] > 0, stats[:, :3] @ take[1:] / size, 1.0)
        before = _before(place, sizes, start)
        lefts, part, rest_of_triples = self._contexts(ids[before], ids[place], sizes)
        likely = np.maximum(lefts - take[np.minimum(lefts, 3)], 0) / size[before] + rest[before] * alone[place]
        likely = part + rest_of_triples * likely
        begin = np.cumsum(sizes) - sizes
        return {"n_tokens": sizes, "n_known": np.add.reduceat((count > 0)[place], begin, dtype=np.int64),
                "base_score": np.add.reduceat(plain[place], begin), "score": np.add.reduceat(np.log10(likely), begin)}

    def _contexts(self, before: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token: the count of its pair, its discounted share among what follows the two words before it, and the weight left for the pair."""
        lefts, part, rest = np.zeros(len(ids), dtype=np.int64), np.zeros(len(ids)), np.ones(len(ids))
        take = discounts(self.triple_levels)
        inner = np.ones(len(ids), dtype=bool)
        inner[np.cumsum(sizes) - 1] = False
        for shard, rows, at in self.pairs_at(before, ids):
            lefts[rows] = self._file(f"lefts-{shard}.npy")[at]
            at, rows = at[inner[rows]], rows[inner[rows]] + 1
            times, ends = self._file(f"times-{shard}.npy")[at].astype(float), self._file(f"ends-{shard}.npy")
            low, high = ends[at].astype(np.int64), ends[at + 1].astype(np.int64)
            once, twice = (self._file(f"{name}-{shard}.npy")[at].astype(np.int64) for name in ("once", "twice"))
            rest[rows] = (take[1] * once + take[2] * twice + take[3] * (high - low - once - twice)) / times
            found = _search(self._file(f"thirds-{shard}.npy"), low, high, ids[rows])
            hit = found >= 0
            seen = self._file(f"triples-{shard}.npy")[found[hit]].astype(np.int64)
            part[rows[hit]] = np.maximum(seen - take[np.minimum(seen, 3)], 0) / times[hit]
        return lefts, part, rest

    def pairs_at(self, before: np.ndarray, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each shard that holds some of the pairs: which pairs, and their positions in it."""
        seen = np.flatnonzero((before >= 0) & (ids >= 0))
        codes = _scatter((before[seen].astype(np.uint64) << _HALF) | ids[seen].astype(np.uint64))
        order = np.argsort(codes)
        for shard, own, rows in _ranges(codes[order], seen[order], len(self.words)):
            held = self._file(f"pairs-{shard}.npy")
            if len(held):
                at = np.minimum(np.searchsorted(held, own), len(held) - 1)
                hit = held[at] == own
                if hit.any():
                    yield shard, rows[hit], at[hit]


def _shared_folder(spark, folder: str | None) -> str:
    """A new folder for a model, as a path that Python on every worker can open."""
    folder = folder or new_run_dir(spark, "ngram-model")
    scheme, _, path = folder.rpartition("://")
    if scheme not in ("", "file"):
        raise ValueError(f"workers map the model's files into memory, so name a folder that is mounted on all of them, not {folder}")
    return path.removeprefix("file:")


def fit(texts: DataFrame, text_col: str = "text", folder: str | None = None, shards: int | None = None) -> NgramModel:
    """The model of all words and all two and three neighbouring words of the texts.

    ``folder`` must be new and lie where all workers can open it; it defaults
    to a fresh one in the session's shared folder. There are as many shards
    as the session has shuffle partitions, unless stated.
    """
    with shuffles_removed(texts.sparkSession):
        return _fit(texts, text_col, folder, shards)


def _fit(texts: DataFrame, text_col: str, folder: str | None, shards: int | None) -> NgramModel:
    spark = texts.sparkSession
    folder = _shared_folder(spark, folder)
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = texts.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counted = "shard int, keys binary, counts binary"

    os.makedirs(folder)
    for name, kind in (("words", np.uint64), ("counts", np.int64), ("pairs", np.uint64)):
        for shard in range(shards):  # tasks replace those that have entries
            _save(folder, f"{name}-{shard}.npy", np.zeros(0, kind))

    def words_of(part: Slice) -> np.ndarray:
        found, sizes = tokens(part)
        return np.append(found, np.full(len(sizes), START))

    def keep_words(table: pa.Table) -> pa.Table:
        shard, keys, counts = _merged(table)
        _save(folder, f"words-{shard}.npy", keys)
        _save(folder, f"counts-{shard}.npy", counts)
        starts = int(counts[keys == START].sum())
        return pa.table({"shard": pa.array([shard], pa.int32()), "words": [len(keys)], "tokens": [int(counts.sum()) - starts], "texts": [starts]})

    found = rows.mapInArrow(_count_keys(words_of, _by_hash(shards)), counted).groupBy("shard").applyInArrow(
        keep_words, "shard int, words long, tokens long, texts long").collect()  # one row a shard
    sizes = {r["shard"]: r["words"] for r in found}
    model = NgramModel(folder, [sizes.get(k, 0) for k in range(shards)], sum(r["tokens"] for r in found),
                      sum(r["texts"] for r in found))
    if not found:
        return model
    first = np.concatenate(([0], np.cumsum(model.words)))

    def pairs_of(part: Slice) -> np.ndarray:
        hashes, sizes = tokens(part)
        ids, place = model.word_ids(np.append(hashes, START))
        own = ids[place].astype(np.uint64)
        return _scatter((_before(own[:-1], sizes, own[-1]) << _HALF) | own[:-1])

    def keep_pairs(table: pa.Table) -> pa.Table:
        shard, codes, times = _merged(table)
        _save(folder, f"pairs-{shard}.npy", codes)
        _save(folder, f"times-{shard}.npy", _narrow(times))
        return pa.table({"pairs": [len(codes)]})

    model.pairs = sum(r["pairs"] for r in rows.mapInArrow(_count_keys(pairs_of, _by_hash(shards)), counted).groupBy(
        "shard").applyInArrow(keep_pairs, "pairs long").collect())  # one row a shard
    # Shards without entries take part too, so that each has all its files.
    every = spark.range(0, shards, 1, 1).select(F.col("id").cast("int").alias("shard"), F.lit(b"").alias("keys"), F.lit(b"").alias("counts"))

    def triples_of(part: Slice) -> np.ndarray:
        """The shard of each pair that a token follows, and the pair's position there with the token."""
        hashes, sizes = tokens(part)
        ids, place = model.word_ids(np.append(hashes, START))
        own = ids[place[:-1]]
        inner = np.ones(len(own), dtype=bool)
        inner[np.cumsum(sizes) - 1] = False
        out = np.zeros((2, len(own)), dtype=np.uint64)
        for shard, rows, at in model.pairs_at(_before(own, sizes, ids[place[-1]]), own):
            at, rows = at[inner[rows]], rows[inner[rows]]
            out[0, rows] = shard
            out[1, rows] = (at.astype(np.uint64) << _HALF) | own[rows + 1].astype(np.uint64)
        return out[:, inner]

    def keep_triples(table: pa.Table) -> pa.Table:
        """Save what follows a shard's pairs, and tell each pair how many different words precede it."""
        shard, keys, times = _merged(table)
        codes = np.load(os.path.join(folder, f"pairs-{shard}.npy"), mmap_mode="r")
        at, third = (keys >> _HALF).astype(np.int64), keys & _LOW
        ends = np.concatenate(([0], np.cumsum(np.bincount(at, minlength=len(codes)))))
        for name, values in (("ends", ends), ("triples", times), ("once", np.bincount(at[times == 1], minlength=len(codes))),
                             ("twice", np.bincount(at[times == 2], minlength=len(codes)))):
            _save(folder, f"{name}-{shard}.npy", _narrow(values))
        _save(folder, f"thirds-{shard}.npy", third.astype(np.uint32))
        later, lefts = _counted(_scatter((_gather(codes[at]) << _HALF) | third))
        parts = []
        for other, own, counts in _ranges(later, lefts, shards):
            held = np.load(os.path.join(folder, f"pairs-{other}.npy"), mmap_mode="r")
            parts.append((other, np.searchsorted(held, own).astype(np.uint64), counts))
        out = pa.Table.from_batches([_packed(iter(parts))])
        levels = [_levels(times) if k == 0 else [0] * 4 for k in range(len(parts))]
        return out.append_column("levels", pa.array(levels, pa.list_(pa.int64())))

    def keep_lefts(table: pa.Table) -> pa.Table:
        """Save the counts of a shard's pairs, and tell each word how they spread over what follows it, and how many words precede it."""
        shard, at, lefts = _merged(table)
        codes = np.load(os.path.join(folder, f"pairs-{shard}.npy"), mmap_mode="r")
        pair = _gather(codes[:])
        before, after = (pair >> _HALF).astype(np.int64), (pair & _LOW).astype(np.int64)
        size = np.zeros(len(codes), dtype=np.int64)
        size[at.astype(np.int64)] = lefts
        if len(codes):
            opening = before == model.word_ids(np.array([START]))[0][0]
            size[opening] = np.load(os.path.join(folder, f"times-{shard}.npy"), mmap_mode="r")[opening]
        _save(folder, f"lefts-{shard}.npy", _narrow(size))
        ids, place = np.unique(np.concatenate([before, after]), return_inverse=True)
        front, back = place[:len(before)], place[len(before):]
        stats = np.stack([np.bincount(front[np.minimum(size, 3) == k], minlength=len(ids)) for k in (1, 2, 3)]
                         + [np.bincount(front, size, minlength=len(ids)), np.bincount(back, minlength=len(ids))]).astype(np.int64)
        bounds = np.searchsorted(ids, first)
        full = np.flatnonzero(np.diff(bounds))
        triples = np.sum(table["levels"].to_pylist(), axis=0).tolist()
        levels = [triples + _levels(size) if k == full[0] else [0] * 8 for k in full]
        return pa.table([
            pa.array(full.astype(np.int32)), pa.array([_pack_sorted(ids[bounds[k]:bounds[k + 1]]) for k in full], pa.binary()),
            pa.array([_pack(stats[:, bounds[k]:bounds[k + 1]].ravel()) for k in full], pa.binary()),
            pa.array(levels, pa.list_(pa.int64()))], names=["shard", "ids", "stats", "levels"])

    def keep_stats(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        total = np.zeros((model.words[shard], 5), dtype=np.int64)
        for ids, stats in zip(table["ids"], table["stats"]):
            own = _unpack_sorted(ids.as_py(), np.int64) - first[shard]
            total[own] += _unpack(stats.as_py(), np.int64).reshape(5, -1).T
        _save(folder, f"stats-{shard}.npy", _narrow(total))
        return pa.table([pa.array([np.sum(table["levels"].to_pylist(), axis=0).tolist()], pa.list_(pa.int64())),
                         pa.array([_levels(total[:, 4])], pa.list_(pa.int64()))], names=["levels", "words"])

    # Written first, so that the counts of triples leave the disk before those of what precedes a pair are dealt out.
    preceding = written(rows.mapInArrow(_count_keys(triples_of, _by_shard), counted).unionByName(every).groupBy(
        "shard").applyInArrow(keep_triples, f"{counted}, levels array<long>"), new_run_dir(spark, "ngram-counts"))
    totals = preceding.unionByName(
        every.withColumn("levels", F.array(*[F.lit(0).cast("long")] * 4))).groupBy("shard").applyInArrow(
        keep_lefts, "shard int, ids binary, stats binary, levels array<long>").groupBy("shard").applyInArrow(
        keep_stats, "levels array<long>, words array<long>").collect()
    levels = np.sum([r["levels"] for r in totals], axis=0).tolist()
    model.triple_levels, model.pair_levels = levels[:4], levels[4:]
    model.word_levels = np.sum([r["words"] for r in totals], axis=0).tolist()
    return model


def score(docs: DataFrame, model: NgramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``, all over the whole text.

    ``score`` is the log10 probability of the text with its end under the
    model, ``base_score`` that under word counts alone. A NULL or empty text
    has one token, its end. Perplexity is ``10 ** (-score / n_tokens)``.
    """

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                found = model.score(part)
                yield pa.record_batch([batch.column(0).slice(part.first, part.rows), *map(pa.array, found.values())],
                                      names=["id", *found])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(per_batch, f"id {kind}, n_tokens long, n_known long, base_score double, score double"
                           ).withColumnRenamed("id", id_col)
