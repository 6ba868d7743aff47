"""Secrets, source mixing, search, vectors, revisits and the pipeline, against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicklens.llm import bm25, mixing, multi_index, revisits, secret_scan
from tests.llm.conftest import DOCUMENTS, words

# Credentials made up for the test.
KEY, BARE = "AKIA" + "Q7" * 8, "aB3" + "xY9z" * 9 + "k"


@pytest.mark.parametrize("text, spans", [
    (None, ""), ("", ""), ("nothing here", ""),
    ("é password = hunter2hunter x", "assign:2:26"),
    ("api_key=token:abcdefghijk", ""),  # the short value is dropped together with what it covers
    ("TOKEN: 'abcdefgh'", "assign:0:16"),
    ("0123456789abcdef" * 2 + "0", "hex:0:33"),
    (f"{BARE}", ""), (f"{KEY} {BARE}", f"access:0:{len(KEY)},bare_key:{len(KEY) + 1}:{len(KEY) + 41}"),
    (f"{KEY}{' ' * 300}{BARE}", f"access:0:{len(KEY)}"),
    (f"token={'x' * 300} user=anna", "assign:0:306,account:307:316"),
    (f"user={'x' * 300} token=abcdefgh", "account:0:305,assign:306:320"),
    (f"token={'x' * 300}{' ' * 201}user=anna", "assign:0:306"),
    ("user=anna", ""), ("user=anna password=longenough", "account:0:9,assign:10:29"),
])
def test_secret_spans(spark, text, spans):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert secret_scan.find_secrets(docs).select(secret_scan.listed(F.col("spans"))).first()[0] == spans


def test_texts_with_many_secrets(spark):
    # Credentials made up for the test; they fill several blocks and pieces of a text.
    rng = random.Random(8)
    secrets = [KEY, BARE, "password=longenough", "user=anna", "0123456789abcdef" * 2]
    parts = [(rng.choice(secrets), " é\n" * rng.choice([1, 30, 700])) for _ in range(1500)]
    docs = spark.createDataFrame([(1, "".join(s + gap for s, gap in parts), 2)], "doc_id long, text string, parts int")
    found = secret_scan.find_secrets(docs).select("parts", secret_scan.listed(F.col("spans"))).first()
    at, placed = 0, []
    for secret, gap in parts:
        placed.append((at, at + len(secret), secrets.index(secret)))
        at += len(secret) + len(gap)
    linked = {0: (), 1: (0,), 2: (), 3: (2,), 4: ()}  # a bare key needs an identifier, a user name a password
    kinds = ["access", "bare_key", "assign", "account", "hex"]
    kept = [(start, end, kind) for i, (start, end, kind) in enumerate(placed) if not linked[kind] or any(
        other in linked[kind] and max(start - b, a - end) <= secret_scan.SCOPE for a, b, other in placed[max(0, i - 80):i + 80])]
    assert tuple(found) == (2, ",".join(f"{kinds[kind]}:{start}:{end}" for start, end, kind in kept))
    text, masked, at = docs.first().text, "", 0
    for start, end, _ in kept:
        masked, at = masked + text[at:start] + secret_scan.REPLACEMENT, end
    assert tuple(secret_scan.redact(docs).first()) == (1, masked + text[at:], 2)


def test_masked_texts(spark, odd_documents):
    docs = spark.createDataFrame([(1, f"a {KEY} b secret=abcdefghij", "x")], "doc_id long, text string, spans string")
    assert secret_scan.redact(docs).collect() == [(1, "a [secret] b [secret]", "x")]
    assert secret_scan.redact(odd_documents).exceptAll(odd_documents).count() == 0


def test_targets_are_capped_and_shared(spark):
    sizes = [("a", 100), ("b", 10), ("c", 10), ("d", 400), (None, 0)]
    frame = spark.createDataFrame(sizes, "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(frame).collect()}
    weight, size = dict(zip(["a", "b", "c", "d", None], [1, 2, 3, 1, 2])), dict(sizes)
    capped = set()
    while True:
        left = 520 - sum(3 * size[s] for s in capped)
        share = {s: left * w / sum(weight[x] for x in weight if x not in capped) for s, w in weight.items() if s not in capped}
        over = {s for s, t in share.items() if t > 3 * size[s]}
        if not over:
            break
        capped |= over
    assert found == pytest.approx({**share, **{s: 3 * size[s] for s in capped}})


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(1, 60), "en", rng.choice(["a", "a", "a", "b", "c", None]), 0) for i in range(2000)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    found = mixing.mix(docs).collect()
    assert sorted(found, key=lambda r: r.doc_id) == sorted(mixing.mix(docs.repartition(7)).collect(), key=lambda r: r.doc_id)
    for source in ("a", "b", "c", None):
        own = [r for r in found if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=60)
        assert max(r.copies for r in own) - min(r.copies for r in own) <= 1 and max(r.copies for r in own) <= 3
    assert mixing.repeat_documents(docs).count() == sum(r.copies for r in found)


def test_longer_documents_are_likelier_in_the_mix(spark):
    # Two sources of equal size; the second wants a third more than it has, the first a third less.
    texts = ["a" * 8, "a" * 80, "a" * 800]
    docs = spark.range(24_000).selectExpr("id AS doc_id", f"element_at(array('{"', '".join(texts)}'), int(id % 3) + 1) AS text",
                                          "if(id < 12000, 'a', 'b') AS source")
    rows = mixing.mix(docs).groupBy("source", (F.col("doc_id") % 3).alias("kind")).agg(
        F.avg(F.col("copies") - F.floor(F.col("target") / F.col("source_size"))).alias("rate"), F.first("target").alias("target")).collect()
    for source in "ab":
        rates = [r.rate for r in sorted((r for r in rows if r.source == source), key=lambda r: r.kind)]
        share = next(r.target for r in rows if r.source == source) / 12_000 % 1
        weights = [math.sqrt(1 + len(t)) for t in texts]
        low, high = 0.0, 1e6
        for _ in range(100):  # the common factor at which the expected words are those that the source lacks
            factor = (low + high) / 2
            chances = [factor * w / (1 + factor * w) for w in weights]
            low, high = (factor, high) if sum(chances) / 3 < share else (low, factor)
        assert rates == pytest.approx(chances, abs=0.03)


def test_mix_of_odd_documents(spark, odd_documents):
    found = mixing.mix(odd_documents)
    assert found.count() == 9 and found.where("size IS NULL OR taken > 3 * size").count() == 0
    assert mixing.repeat_documents(odd_documents).columns == odd_documents.columns
    assert mixing.mix(odd_documents.limit(0)).count() == 0


def test_search_matches_plain_bm25(spark, monkeypatch):
    monkeypatch.setattr(bm25, "SHARD_TEXTS", 50)
    monkeypatch.setattr(bm25, "BLOCK_TEXTS", 4)
    monkeypatch.setattr(bm25, "OPENED", 2)
    rng = random.Random(6)
    texts = {i: " ".join(f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(rng.randint(0, 40))) for i in range(230)}
    texts |= {500: texts[20], 501: texts[20], 502: None, 510: "only here"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = bm25.search(docs, F.col("doc_id") % 10 == 0, k=5).collect()
    times = {i: Counter(words(t)) for i, t in texts.items()}
    having = Counter(w for c in times.values() for w in c)
    mean = sum(c.total() for c in times.values()) / len(times)

    def score(q, d):
        return sum(n * math.log(1 + (len(times) - having[w] + 0.5) / (having[w] + 0.5)) * times[d][w] * 2.2
                   / (times[d][w] + 1.2 * (0.25 + 0.75 * times[d].total() / mean)) for w, n in times[q].items() if w in times[d])

    for q in (i for i in texts if i % 10 == 0):
        best = sorted((-round(s, 9), d) for d in texts if d != q and (s := score(q, d)) > 0)[:5]
        own = sorted((r.rank, r.doc_id, r.score) for r in found if r.query_id == q)
        assert [d for _, d, _ in own] == [d for _, d in best]
        assert [s for *_, s in own] == pytest.approx([-s for s, _ in best])


def test_search_adds_up_each_term_in_either_way(spark, monkeypatch):
    """A term counts the same whether it is added up for many queries at once or for one."""
    rng = random.Random(7)
    texts = [(i, " ".join(f"w{int(rng.paretovariate(0.7)) % 90}" for _ in range(rng.randint(1, 60)))) for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = []
    for most, at_once in ((0, 1), (3, 7), (512, 256)):
        monkeypatch.setattr(bm25, "FREQUENT_TERMS", most)
        monkeypatch.setattr(bm25, "SUMMED", at_once)
        found.append(sorted(bm25.search(docs, F.col("doc_id") % 5 == 0).collect()))
    assert len(found[0]) == 600 and found[0] == found[1] == found[2]


def test_search_of_odd_documents(spark, odd_documents):
    found = {(r.query_id, r.doc_id) for r in bm25.search(odd_documents, F.lit(True)).collect()}
    assert found == {(5, 6), (6, 5)}
    assert bm25.search(odd_documents.limit(0), F.lit(True)).count() == 0


def test_nearest_vectors_recall_and_scores(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(3000, 16)) + 4 * rng.integers(0, 3, size=(3000, 1))
    x[100:110] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(4000, None), (4001, [0.0] * 16), (4002, [math.nan] * 16), (4003, [math.inf, *[1.0] * 15]), (4004, [1.0, 2.0]), (4100, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = multi_index.nearest(vectors, F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for q in range(0, 3000, 100):
        far = np.sqrt(((x - x[q]) ** 2).sum(1))
        far[q] = np.inf
        best = np.lexsort((np.arange(3000), far))[:10]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r for r, *_ in own] == list(range(1, 11))
        assert [s for *_, s in own] == pytest.approx(far[[v for _, v, _ in own]].tolist())
        hits += len(set(best) & {v for _, v, _ in own})
        if q == 0:
            assert [v for _, v, _ in own] == list(range(100, 110))
    assert len(found) == 300 and hits >= 0.9 * 300


def test_vector_search_holds_few_queries_at_once(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "SHARD_ROWS", 500)
    monkeypatch.setattr(multi_index, "BLOCK_QUERIES", 100, raising=False)
    plain = multi_index._search_shard

    def watched(k):
        search = plain(k)

        def checked(entries, probes):
            cells = {c for own in probes["cells"].to_pylist() for c in own}
            # The first and the last cell may have all their entries in the neighbouring shard.
            assert probes.num_rows < 200 and len(cells - set(entries["cell"].to_pylist())) <= 2
            return search(entries, probes)

        return checked

    monkeypatch.setattr(multi_index, "_search_shard", watched)
    x = np.random.default_rng(2).normal(size=(2000, 4))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = multi_index.nearest(vectors, F.col("vec_id") < 1000, k=1, visited=1.0).collect()
    far = np.sqrt(((x[:1000, None] - x) ** 2).sum(2))
    far[np.arange(1000), np.arange(1000)] = np.inf
    assert {r.query_id: r.vec_id for r in found} == dict(enumerate(far.argmin(1).tolist()))


def test_nearest_of_numbers_and_repeated_queries(spark):
    rows = [(i, [float((i * 7) % 101 + 1)]) for i in range(100)]
    vectors = spark.createDataFrame(rows + rows[:1] * 3, "vec_id long, embedding array<float>")
    found = multi_index.nearest(vectors, F.col("vec_id") % 50 == 0, k=4).orderBy("query_id", "rank").collect()
    for q in (0, 50):
        best = sorted((abs(v[0] - rows[q][1][0]), i) for i, v in rows if i != q)[:4]
        assert [(r.score, r.vec_id) for r in found if r.query_id == q] == best


def test_nearest_of_few_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<float>")
    found = multi_index.nearest(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in found] == [(1, 2), (2, 1)]
    assert multi_index.nearest(vectors.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("url, page", [
    ("HTTPS://www.Example.org:443/a/?b=2&a=1&utm_source=x#top", "example.org/a?a=1&b=2"),
    ("http://example.org", "example.org"), ("example.org/", "example.org"), (None, None), ("", ""),
])
def test_canonical_url(spark, url, page):
    row = spark.createDataFrame([(url,)], "url string").select(revisits.canonical_url(F.col("url"))).first()
    assert row[0] == page


def test_revisits_refer_to_the_latest_earlier_response(spark):
    rng = random.Random(9)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(400):
        full = rng.random() < 0.3
        headers = [("ETag", f'"{rng.randint(1, 2)}"'), ("Date", str(i)), ("Content-Length", str(i))]
        rows.append((f"r{i:03d}", rng.choice(["http://a.org/x", "https://www.a.org/x#y", "b.org", None]),
                     start + dt.timedelta(hours=rng.randint(0, 400)), 200 if full else 304, headers))
    frame = spark.createDataFrame(rows, "record_id string, url string, fetched_at timestamp, status int, "
                                        "headers array<struct<name:string,value:string>>")
    found = {r.record_id: r for r in revisits.resolve(frame).collect()}
    page = {"http://a.org/x": "a.org/x", "https://www.a.org/x#y": "a.org/x", "b.org": "b.org"}
    assert len(found) == sum(r[3] == 304 for r in rows)
    for name, url, at, status, headers in rows:
        if status == 304:
            before = max(((t, n, h) for n, u, t, s, h in rows if s == 200 and t < at and url and page.get(u) == page[url]), default=None)
            own = found[name]
            if before is None:
                assert (own.outcome, own.refers_to, own.headers) == ("missing", None, None)
            elif before[2][0] != headers[0]:
                assert (own.outcome, own.refers_to) == ("changed", None)
            else:
                assert (own.outcome, own.refers_to) == ("resolved", before[1])
                assert {h.name: h.value for h in own.headers} == dict(headers) | {"Content-Length": before[2][2][1]}


def test_pipeline_on_odd_documents(spark, odd_documents, tmp_path):
    import corpus_pipeline

    docs = odd_documents.select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(5, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "token_ids"] and {r.doc_id for r in result.collect()} <= {1, 4, 5, 7, 8}
