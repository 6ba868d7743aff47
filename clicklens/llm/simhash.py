"""Near-duplicate texts by SimHash fingerprints and Burkhard-Keller trees.

A text's fingerprint is the bitwise majority of the XXH64 hashes of its word
shingles. Texts whose fingerprints differ in at most three bits are linked,
and linked texts form groups.

Fingerprints are searched in many small trees instead of one. Cut into five
blocks, two fingerprints that differ in three bits or fewer agree in at least
two whole blocks, so both fall under a common key made of these two blocks.
Each key is a shard with a tree of its own: a node's children are keyed by
their Hamming distance to it, and a search follows only the edges whose
distance lies within the radius. Trees and their queries meet by a shuffle on
the key, since the fingerprints of a whole corpus have no size bound that
would allow a broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.components import connected_components
from clicklens.sources.workspace import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
#: Shingles whose bits are counted at once, which bounds the memory of very long texts.
COUNTED_AT_ONCE = 1 << 16
#: Lowest bit and width of the five blocks of a fingerprint.
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
#: Fingerprints a tree holds at most; larger shards are cut and their parts paired.
TREE_SIZE = 20_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text; 0 for one without words.

    A text of fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_digest
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for first in range(0, count, COUNTED_AT_ONCE):
        last = min(first + COUNTED_AT_ONCE, count)
        hashes = b"".join([digest(joined[a:b - 1], SEED) for a, b in
                           zip(starts[first:last], ends[min(shingle_words, len(words)) - 1 + first:])])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id_col, fingerprint)`` of every row, the 64 bits as a signed long."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                                dtype=np.uint64, count=batch.num_rows)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], names=["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(per_batch, f"id {kind}, fingerprint long").withColumnRenamed("id", id_col)


class DistanceTree:
    """A Burkhard-Keller tree over 64-bit values under Hamming distance."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.root = [0, []] if len(values) else None
        todo = [(self.root, np.arange(1, len(values)))] if len(values) else []
        while todo:
            node, below = todo.pop()
            apart = np.bitwise_count(values[below] ^ values[node[0]])
            for distance in np.unique(apart):
                own = below[apart == distance]
                child = [int(own[0]), []]
                node[1].append((int(distance), child))
                if len(own) > 1:
                    todo.append((child, own[1:]))

    def search(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each node visited, its position and the positions of the queries within ``radius`` of it."""
        todo = [(self.root, np.arange(len(queries)))] if self.root else []
        while todo:
            node, active = todo.pop()
            apart = np.bitwise_count(queries[active] ^ self.values[node[0]]).astype(np.int16)
            yield node[0], active[apart <= radius]
            for distance, child in node[1]:
                near = active[np.abs(apart - distance) <= radius]
                if len(near):
                    todo.append((child, near))


def _find(parent: np.ndarray, items: np.ndarray) -> np.ndarray:
    roots = parent[items]
    while True:
        above = parent[roots]
        if np.array_equal(above, roots):
            return roots
        roots = above


def spanning_links(values: np.ndarray, side: np.ndarray, radius: int) -> np.ndarray:
    """Links ``(value, root)`` that join what lies within ``radius``: fewer than there are values.

    With two sides, the tree holds side 0 and the queries are side 1; else
    all values are both.
    """
    order = np.lexsort((values, side))
    values, side = values[order], side[order]
    split = int(np.searchsorted(side, 1))
    held, asked, shift = (values, values, 0) if split in (0, len(values)) else (values[:split], values[split:], split)
    parent = np.arange(len(values))
    for node, hits in DistanceTree(held.view(np.uint64)).search(asked.view(np.uint64), radius):
        if len(hits) > 1 or shift and len(hits):
            roots = _find(parent, np.append(hits + shift, node))
            parent[roots] = roots.min()
    roots = _find(parent, np.arange(len(values)))
    moved = np.flatnonzero(roots != np.arange(len(values)))
    return np.stack([values[moved], values[roots[moved]]], axis=1)


def _link_shards(radius: int):
    """Handle rows sorted by shard; a shard may span batches."""

    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _with_end(batches):
            rows = held if batch is None else np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)
            if batch is not None and held is not None:
                rows = np.concatenate([held, rows])
            if rows is None or not len(rows):
                continue
            bounds = np.concatenate(([0], np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1, [len(rows)]))
            whole = len(bounds) - 1 if batch is None else len(bounds) - 2
            held = None if batch is None else rows[bounds[-2]:]
            found = [spanning_links(np.ascontiguousarray(rows[bounds[i]:bounds[i + 1], 3]),
                                    rows[bounds[i]:bounds[i + 1], 2], radius)
                     for i in np.flatnonzero(np.diff(bounds)[:whole] > 1)]
            if found:
                links = np.concatenate(found)
                yield pa.record_batch([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    return per_partition


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _shards(distinct: DataFrame, tree_size: int) -> DataFrame:
    """Every fingerprint under each pair of its blocks: ``(shard, parts, side, fingerprint)``.

    A shard of more than ``tree_size`` fingerprints is cut into parts by
    hash, and each two parts meet once as tree and queries, so a task never
    holds more than two parts.
    """
    block = [F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
             for low, width in BLOCKS]
    pairs = [(i, j) for i in range(len(BLOCKS)) for j in range(i)]
    keys = F.array(*[F.lit(k << 26).cast("long") + F.shiftleft(block[i], 13) + block[j]
                     for k, (i, j) in enumerate(pairs)])
    rows = distinct.select("fingerprint", F.explode(keys).alias("shard"))
    large = rows.groupBy("shard").count().where(F.col("count") > tree_size).select(
        "shard", F.ceil(F.col("count") / tree_size).cast("long").alias("cuts"))
    cuts = F.coalesce("cuts", F.lit(1).cast("long"))
    own = F.pmod(F.xxhash64("fingerprint"), cuts)
    partners = F.transform(F.sequence(F.lit(0).cast("long"), cuts - 1), lambda other: F.struct(
        (F.least(own, other) * cuts + F.greatest(own, other)).alias("parts"),
        F.when(own > other, 1).otherwise(0).cast("long").alias("side")))
    return rows.join(large, "shard", "left").select("shard", "fingerprint", F.explode(partners).alias("p")).select(
        "shard", "p.parts", "p.side", "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE,
                    id_col: str = "doc_id", text_col: str = "text", tree_size: int = TREE_SIZE) -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id among the texts that can be reached
    over links, the row's own included. Texts without words (NULL, empty or
    white space) share fingerprint 0 and form a group like any other.
    Repeated rows stay repeated. Other columns of ``docs`` are ignored.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be between 0 and 3: five blocks guarantee two equal ones only up to there")
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min(id_col).alias("_first")).checkpoint()
    links = _shards(distinct, tree_size).repartition("shard", "parts").sortWithinPartitions(
        "shard", "parts").mapInArrow(_link_shards(max_distance), "a long, b long")
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = grouped.groupBy("root").agg(F.min("_first").alias("component_id"))
    named = grouped.join(lowest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_one_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one with the smallest id.

    A row is known by its id and its text, so different texts under one id
    stay apart, and a row without an id stands for its group if no other has one.
    """
    key = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    keyed = docs.withColumn("_row", key)
    found = near_duplicates(keyed, id_col="_row", text_col=text_col, **options)
    kept = found.where(F.col("_row") == F.col("component_id")).select("_row")
    return keyed.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)
