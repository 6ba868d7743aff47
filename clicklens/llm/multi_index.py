"""Approximate nearest neighbours with an inverted multi-index.

Both halves of a vector are quantised on their own, so two small codebooks of
k centroids span k * k cells. A query visits cells in the order of the summed
distances to their two centroids, which a heap yields without looking at all
pairs, until it has seen the wanted share of all entries. These entries are
ranked by exact distance.

Entries and queries meet by a shuffle on shards of cells and blocks of
queries, so a task holds a bounded number of both. A cell that holds very many
entries is spread over several shards.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.sources.workspace import ensure_checkpoint_dir

CENTROIDS = 64
#: Vectors that the codebooks are fitted on, at most, chosen by a hash of their ids.
FIT_ROWS = 16_384
FIT_STEPS = 15
#: Share of all entries that a query sees. Where the halves say little about the whole, as for evenly spread vectors, a high recall needs many.
VISITED = 0.5
VISITED_LEAST = 1000
SHARD_ROWS = 10_000
#: Queries that meet a shard in one task, about; each block of them gets a copy of the entries.
BLOCK_QUERIES = 10_000
QUERIES_AT_ONCE = 64


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not NULL, not zero, and all its components are finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return np.zeros((0, 1))
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _apart(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances."""
    return (x ** 2).sum(1)[:, None] - 2 * x @ centroids.T + (centroids ** 2).sum(1)


def fit_codebook(x: np.ndarray, centroids: int = CENTROIDS) -> np.ndarray:
    """Centroids of ``x`` by k-means; no more than there are distinct rows."""
    distinct = np.unique(x, axis=0)
    chosen = np.random.default_rng(0).choice(len(distinct), min(centroids, len(distinct)), replace=False)
    book = distinct[chosen]
    for _ in range(FIT_STEPS):
        nearest = _apart(x, book).argmin(1)
        size = np.bincount(nearest, minlength=len(book))
        total = np.zeros_like(book)
        np.add.at(total, nearest, x)
        book = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], book)
    return book


class MultiIndex:
    """Two codebooks, and how many entries each pair of their centroids has."""

    def __init__(self, first: np.ndarray, second: np.ndarray):
        self.books = first, second
        self.counts = np.zeros(len(first) * len(second), dtype=np.int64)

    def _halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.books[0].shape[1]
        return _apart(x[:, :cut], self.books[0]), _apart(x[:, cut:], self.books[1])

    def cells(self, x: np.ndarray) -> np.ndarray:
        first, second = self._halves(x)
        return first.argmin(1) * len(self.books[1]) + second.argmin(1)

    def visited(self, x: np.ndarray, entries: float) -> Iterator[list[int]]:
        """For each vector, the nearest cells that together hold at least ``entries``; empty ones are left out."""
        for first, second in zip(*self._halves(x)):
            rows, columns = np.argsort(first), np.argsort(second)
            heap, found, seen = [(first[rows[0]] + second[columns[0]], 0, 0)], [], 0
            while heap and seen < entries:
                _, i, j = heapq.heappop(heap)
                cell = int(rows[i] * len(columns) + columns[j])
                if self.counts[cell]:
                    found.append(cell)
                    seen += self.counts[cell]
                # Each pair is pushed once: along its row, and from the first column to the next row.
                if j + 1 < len(columns):
                    heapq.heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
                if j == 0 and i + 1 < len(rows):
                    heapq.heappush(heap, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
            yield found


def _search_shard(k: int):
    def search(entries: pa.Table, probes: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        ids, cells, x = entries["vec"].to_numpy(), entries["cell"].to_numpy(), _matrix(entries["vector"])
        squares = (x ** 2).sum(1)
        asked = _matrix(probes["vector"])
        queries, lists = probes["query"].to_numpy(), probes["cells"].combine_chunks()
        ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False)) if len(queries) else np.zeros(0, np.int64)
        wanted = np.split(lists.flatten().to_numpy(), ends[:-1])
        for first in range(0, len(queries) if len(ids) else 0, QUERIES_AT_ONCE):
            rough = squares - 2 * asked[first:first + QUERIES_AT_ONCE] @ x.T
            for at, near in enumerate(rough, first):
                visited = np.zeros(int(max(cells.max(), max(wanted[at]))) + 1, dtype=bool)
                visited[wanted[at]] = True
                held = np.flatnonzero(visited[cells] & (ids != queries[at]))
                if len(held) > k:  # rounding can't push a true neighbour beyond this margin
                    limit = np.partition(near[held], k - 1)[k - 1]
                    held = held[near[held] <= limit + 1e-9 * (1 + abs(limit) + squares[held])]
                distance = np.sqrt(((x[held] - asked[at]) ** 2).sum(1))
                best = np.lexsort((ids[held], distance))[:k]
                out.append((np.full(len(best), queries[at]), ids[held[best]], distance[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                         pa.array(columns[2], pa.float64())], names=["query_id", "vec_id", "score"])

    return search


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, visited: float = VISITED, centroids: int = CENTROIDS,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for the rows that ``is_query`` marks, the ``k`` nearest other rows found.

    ``score`` is the Euclidean distance in double precision; equal ones rank
    by id. Rows with the query's own id are no candidates. Vectors that are
    NULL, zero or not finite take no part, nor do those of another length than
    most. All other rows are indexed, repeated ones too. Query rows that share
    an id are searched once.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec"), F.col(vector_col).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id long, vec_id long, score double"
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == usual["n"])
    if usual["n"] == 1:  # a second component of 0 changes no distance, and gives the second codebook its half
        rows = rows.withColumn("vector", F.concat("vector", F.array(F.lit(0).cast(rows.schema["vector"].dataType.elementType))))
    sample = _matrix(rows.orderBy(F.xxhash64("vec"), "vec").limit(FIT_ROWS).select("vector").toArrow()["vector"])
    half = max(usual["n"] // 2, 1)
    index = MultiIndex(fit_codebook(sample[:, :half], centroids), fit_codebook(sample[:, half:], centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = index.cells(_matrix(batch.column("vector"))) if batch.num_rows else np.zeros(0)
            yield pa.record_batch([*batch.columns, pa.array(cells.astype(np.int32))], names=[*batch.schema.names, "cell"])

    kind = rows.schema["vector"].dataType.simpleString()
    entries = rows.mapInArrow(assign, f"vec long, vector {kind}, asks boolean, cell int").checkpoint()
    # At most centroids * centroids rows.
    sizes = entries.groupBy("cell").agg(F.count("*").alias("count"), F.count_if("asks").alias("asks")).collect()
    counts = {r["cell"]: r["count"] for r in sizes}
    blocks = sum(r["asks"] for r in sizes) // BLOCK_QUERIES + 1
    index.counts[list(counts)] = list(counts.values())
    # Neighbouring cells share a shard until it is full; a larger cell gets several shards of its own.
    shards = np.cumsum(index.counts) // SHARD_ROWS
    before = np.concatenate(([0], shards[:-1]))
    plan = spark.createDataFrame([(c, int(before[c]), int(shards[c] - before[c]) + 1) for c in sorted(counts)],
                                 "cell int, first long, parts long")
    least = max(VISITED_LEAST, k + 1, visited * index.counts.sum())

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, QUERIES_AT_ONCE):
                batch = whole.slice(start, QUERIES_AT_ONCE)
                found = list(index.visited(_matrix(batch.column("vector")), least))
                cells = np.concatenate(found).astype(np.int64)
                parts = shards[cells] - before[cells] + 1
                # One row for each cell in each of its shards, then one for each query and shard.
                shard = np.repeat(before[cells] - np.cumsum(parts) + parts, parts) + np.arange(parts.sum())
                at = np.repeat(np.repeat(np.arange(len(found)), [len(f) for f in found]), parts)
                order = np.lexsort((shard, at))
                at, shard, cells = at[order], shard[order], np.repeat(cells, parts)[order]
                first = np.flatnonzero(np.diff(at, prepend=-1) | np.diff(shard, prepend=-1))
                lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(cells)), pa.int32()), pa.array(cells, pa.int32()))
                asked = pa.array(at[first])
                yield pa.record_batch([batch.column("vec").take(asked), batch.column("vector").take(asked),
                                       pa.array(shard[first], pa.int64()), lists], names=["query", "vector", "shard", "cells"])

    probes = entries.where("asks").groupBy("vec").agg(F.min("vector").alias("vector")).mapInArrow(
        probe, f"query long, vector {kind}, shard long, cells array<int>").withColumn(
        "block", F.pmod(F.xxhash64("query", "vector"), F.lit(blocks)))
    # The plan has one row a cell.
    placed = entries.join(F.broadcast(plan), "cell").select(
        "vec", "vector", "cell", (F.col("first") + F.pmod(F.xxhash64("vec", "vector"), "parts")).alias("shard"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    found = placed.groupBy("shard", "block").cogroup(probes.groupBy("shard", "block")).applyInArrow(_search_shard(k), result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
