"""Exact top-k search by BM25 over inverted indexes.

The corpus is indexed in shards of bounded size. Statistics that scores
depend on are taken over all shards, so a text gets the same score wherever it
lies and the shards' best merge into the exact best.

Within a shard every text gets its full score. The terms that many texts have
are added up for many queries at once, as a product of two matrices; for all
others only the texts that have them are touched. Texts lie in blocks, and
only the blocks with the highest scores are searched for the best texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.text import Slice, slices, word_hashes, word_spans
from clicklens.sources.workspace import ensure_checkpoint_dir, new_run_dir

K1, B = 1.2, 0.75
#: Texts and words after which a shard is full.
SHARD_TEXTS, SHARD_WORDS = 8192, 6_000_000
BLOCK_TEXTS = 64
#: A term is frequent in a shard if at least this share of its texts has it; so many terms at most.
FREQUENT, FREQUENT_TERMS = 0.1, 512
#: Queries for which the frequent terms are added up at once.
SUMMED = 256
#: Queries that are sent to all shards at once, about.
QUERIES_AT_ONCE = 4096
#: Queries whose results are merged by one call.
MERGED = 64
#: Blocks opened before the bound is looked at again.
OPENED = 16

_INDEX = "ids binary, lengths binary, terms binary, sizes binary, texts binary, times binary"


def _terms(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of a row and a word's hash, how often each occurs, and each row's number of words."""
    starts, ends, counts = word_spans(part)
    hashes, row = word_hashes(part, starts, ends), np.repeat(np.arange(part.rows), counts)
    last = np.cumsum(counts)
    for a, b in zip((last - counts).tolist(), last.tolist()):
        hashes[a:b].sort()
    first = np.flatnonzero(np.concatenate(([True], (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])))) if len(row) else row
    return row[first], hashes[first], np.diff(np.append(first, len(row))), counts


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, ...]] = []
    texts = words = 0

    def shard() -> pa.RecordBatch:
        ids, row, term, times, lengths = (np.concatenate(c) for c in zip(*held))
        order = np.argsort(term)  # the texts of a term may stand in any order
        term = term[order]
        first = np.flatnonzero(np.concatenate(([True], term[1:] != term[:-1]))) if len(term) else np.zeros(0, np.int64)
        columns = (ids, lengths.astype(np.int64), term[first], np.diff(np.append(first, len(term))).astype(np.int64),
                   row[order].astype(np.int32), times[order].astype(np.int32))
        return pa.record_batch([pa.array([c.tobytes()], pa.binary()) for c in columns],
                               names=[c.split()[0] for c in _INDEX.split(", ")])

    for batch in batches:
        for part in slices(batch.column(1)):
            row, term, times, lengths = _terms(part)
            ids = batch.column(0).slice(part.first, part.rows).to_numpy(zero_copy_only=False)
            held.append((ids, row + texts, term, times, lengths))
            texts, words = texts + part.rows, words + int(lengths.sum())
            if texts >= SHARD_TEXTS or words >= SHARD_WORDS:
                yield shard()
                held, texts, words = [], 0, 0
    if held:
        yield shard()


@dataclass
class _Queries:
    """Queries laid end to end: places of their terms among the sorted distinct ones, and the terms' weights."""

    ids: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    place: np.ndarray
    weight: np.ndarray


@dataclass
class _Shard:
    """An index as read back, with each posting's contribution for a term of weight 1."""

    ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    begin: np.ndarray
    texts: np.ndarray
    times: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch, at: int) -> _Shard:
        kinds = (np.int64, np.int64, np.uint64, np.int64, np.int32, np.int32)
        ids, lengths, terms, sizes, texts, times = (
            np.frombuffer(c[at].as_buffer(), k) for c, k in zip(batch.columns, kinds))
        return cls(ids, lengths, terms, np.concatenate(([0], np.cumsum(sizes))), texts, times)

    def find(self, terms: np.ndarray) -> np.ndarray:
        """Places of the given terms here; -1 if absent."""
        if not len(self.terms):
            return np.full(len(terms), -1)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)

    def search(self, queries: _Queries, k: int, mean_length: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query, positions and scores of its best texts here."""
        norm = K1 * (1 - B + B * self.lengths / max(mean_length, 1))
        gain = self.times * (K1 + 1) / (self.times + norm[self.texts])
        all_texts = self.texts.astype(np.int64)
        place, n = self.find(queries.terms), len(self.ids)
        size = np.append(np.diff(self.begin), 0)[place]  # 0 for absent terms, whose place is -1
        blocks = -(-n // BLOCK_TEXTS)
        frequent = np.flatnonzero(size >= max(FREQUENT * n, 1))
        frequent = frequent[np.argsort(-size[frequent])[:FREQUENT_TERMS]]
        line = np.full(len(queries.terms), -1)
        line[frequent] = np.arange(len(frequent))
        lines = np.zeros((len(frequent), blocks * BLOCK_TEXTS))
        for c, p in enumerate(place[frequent]):
            own = slice(self.begin[p], self.begin[p + 1])
            lines[c, self.texts[own]] = gain[own]
        within = np.arange(BLOCK_TEXTS)
        for q, own_id in enumerate(queries.ids):
            if q % SUMMED == 0:
                bounds = queries.bounds[q:q + SUMMED + 1]
                own = slice(bounds[0], bounds[-1])
                at = line[queries.place[own]]
                shares = np.zeros((len(bounds) - 1, len(frequent)))
                shares[np.repeat(np.arange(len(shares)), np.diff(bounds))[at >= 0], at[at >= 0]] = queries.weight[own][at >= 0]
                sums = shares @ lines
            own = slice(queries.bounds[q], queries.bounds[q + 1])
            terms = queries.place[own]
            sizes = np.where(line[terms] < 0, size[terms], 0)
            ends = np.cumsum(sizes)
            score = sums[q % SUMMED]
            if len(ends) and ends[-1]:
                postings = np.arange(ends[-1]) + np.repeat(self.begin[place[terms]] - ends + sizes, sizes)
                score += np.bincount(all_texts[postings], gain[postings] * np.repeat(queries.weight[own], sizes), len(score))
            score[:n][self.ids == own_id] = -np.inf
            score = score.reshape(blocks, BLOCK_TEXTS)
            bound = score.max(axis=1)
            order = np.argsort(-bound, kind="stable")
            # The k best blocks each hold a text that scores at least this.
            least = max(bound[order[k - 1]].round(9), 0.0) if blocks >= k else 0.0
            found, values = np.zeros(0, np.int64), np.zeros(0)
            first = 0
            while first < blocks:
                opened = order[first:first + OPENED]
                opened = opened[bound[opened] >= least - 1e-9]  # equal scores rank by id, so they stay
                if not len(opened):
                    break
                first += OPENED
                full = score[opened].ravel().round(9)
                good = np.flatnonzero((full > 0) & (full >= least))
                if not len(good):
                    continue
                texts = opened[good // BLOCK_TEXTS] * BLOCK_TEXTS + within[good % BLOCK_TEXTS]
                found, values = np.concatenate((found, texts)), np.concatenate((values, full[good]))
                best = np.lexsort((self.ids[found], -values))[:k]
                found, values = found[best], values[best]
                least = values[-1] if len(values) == k else least
            yield found, values


def _take_queries(rows: pa.Table) -> _Queries:
    sizes = np.array([len(t) for t in rows["terms"]], dtype=np.int64)
    hashes = rows["terms"].combine_chunks().flatten().to_numpy().view(np.uint64)
    terms, place = np.unique(hashes, return_inverse=True)
    return _Queries(rows["id"].to_numpy(), np.concatenate(([0], np.cumsum(sizes))), terms, place,
                    rows["times"].combine_chunks().flatten().to_numpy().astype(np.float64))


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(1)):
            row, term, times, _ = _terms(part)
            ends = pa.array(np.searchsorted(row, np.arange(part.rows + 1)).astype(np.int32))
            yield pa.record_batch([
                batch.column(0).slice(part.first, part.rows), pa.ListArray.from_arrays(ends, pa.array(term.view(np.int64))),
                pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))], names=["id", "terms", "times"])


def _merge(k: int):
    def merge(table: pa.Table) -> pa.Table:
        query, text, score = (table[c].combine_chunks().flatten().to_numpy() for c in ("query", "text", "score"))
        order = np.lexsort((text, -score, query))
        query, text, score = query[order], text[order], score[order]
        first = np.searchsorted(query, query)
        rank = np.arange(len(query)) - first + 1
        kept = rank <= k
        return pa.table({"query_id": query[kept], "rank": pa.array(rank[kept], pa.int32()), "doc_id": text[kept],
                         "score": score[kept]})

    return merge


def search(docs: DataFrame, is_query: Column, k: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(query_id, rank, doc_id, score)``: for the rows that ``is_query`` marks, the ``k`` best other rows.

    A query is a whole text, and each of its words counts as often as it
    occurs there. Scores are rounded to nine decimals; equal ones rank by id.
    Rows that share no word with a query, and rows with the query's own id,
    are no results, so a NULL or empty text has none. Ids must be whole
    numbers; rows without one take no part. Repeated rows rank side by side.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"),
                                                        F.col(text_col).alias("text"), is_query.alias("asks"))
    index = rows.select("id", "text").mapInArrow(_index, _INDEX).checkpoint()
    queries = rows.where("asks").select("id", "text").mapInArrow(
        _query_terms, "id long, terms array<long>, times array<int>").checkpoint()
    out = new_run_dir(spark, "search")
    rounds = max(1, -(-queries.count() // QUERIES_AT_ONCE))

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column(0)]
            yield pa.record_batch([pa.array([len(x) for x in lengths], pa.int64()),
                                   pa.array([int(x.sum()) for x in lengths], pa.int64())], names=["texts", "words"])

    total = index.select("lengths").mapInArrow(sizes, "texts long, words long").agg(
        F.coalesce(F.sum("texts"), F.lit(0)).alias("texts"), F.coalesce(F.sum("words"), F.lit(0)).alias("words")).first()
    for turn in range(rounds):
        asked = _take_queries(queries.where(F.pmod(F.xxhash64("id"), F.lit(rounds)) == turn).toArrow())
        asked.weight *= _rarity(index, asked.terms, total["texts"])[asked.place]
        _search_all(index, asked, k, total["words"] / max(total["texts"], 1)).write.mode("append").parquet(out)
    return spark.read.parquet(out)


def _rarity(index: DataFrame, terms: np.ndarray, texts: int) -> np.ndarray:
    """Inverse document frequency of each term over all shards."""
    shared = index.sparkSession.sparkContext.broadcast(terms)  # those of one round of queries

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(shared.value), dtype=np.int64)
        for batch in batches:
            for at in range(batch.num_rows):
                shard = _Shard.read(batch, at)
                place = shard.find(shared.value)
                found[place >= 0] += np.diff(shard.begin)[place[place >= 0]]
        at = np.arange(0, len(found), 65536)
        yield pa.record_batch([pa.array(at), pa.array([found[a:a + 65536] for a in at], pa.list_(pa.int64()))],
                              names=["first", "counts"])

    def add(table: pa.Table) -> pa.Table:
        counts = table["counts"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1).sum(axis=0)
        return pa.table([table["first"][:1], pa.array([counts], pa.list_(pa.int64()))], names=["first", "counts"])

    schema = "first long, counts array<long>"
    parts = index.mapInArrow(count, schema).groupBy("first").applyInArrow(add, schema).toArrow().sort_by("first")
    having = parts["counts"].combine_chunks().flatten().to_numpy() if len(terms) else np.zeros(0)
    return np.log(1 + (texts - having + 0.5) / (having + 0.5))


def _search_all(index: DataFrame, asked: _Queries, k: int, mean_length: float) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast(asked)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        for batch in batches:
            for at in range(batch.num_rows):
                shard = _Shard.read(batch, at)
                found = list(shard.search(queries, k, mean_length))
                chunks = range(0, len(found), MERGED)
                parts = [found[c:c + MERGED] for c in chunks]
                yield pa.record_batch([
                    pa.array(np.arange(len(parts), dtype=np.int32)),
                    pa.array([np.repeat(queries.ids[c:c + MERGED], [len(t) for t, _ in p]) for c, p in zip(chunks, parts)],
                             pa.list_(pa.int64())),
                    pa.array([shard.ids[np.concatenate([t for t, _ in p])] for p in parts], pa.list_(pa.int64())),
                    pa.array([np.concatenate([v for _, v in p]) for p in parts], pa.list_(pa.float64())),
                ], names=["chunk", "query", "text", "score"])

    return index.mapInArrow(best, "chunk int, query array<long>, text array<long>, score array<double>").groupBy(
        "chunk").applyInArrow(_merge(k), "query_id long, rank int, doc_id long, score double")
