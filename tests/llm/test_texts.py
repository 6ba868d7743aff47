"""Near duplicates, tokens, toxicity, page texts and the language model, against plain versions."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from clicklens.llm import bpe, html_text, kneser_ney, simhash, toxicity
from clicklens.llm.components import connected_components
from clicklens.llm.text import slices, word_hashes, word_spans
from tests.llm.conftest import words


def test_words_and_hashes_of_a_batch():
    texts = ["Ab  cd", None, "", "ab", " x y\x1fz ", "CD\tab"]
    column = pa.array(["unused", *texts]).slice(1)
    found = []
    for part in slices(column, max_bytes=4):
        starts, ends, counts = word_spans(part)
        hashes = iter(word_hashes(part, starts, ends).tolist())
        found += [[next(hashes) for _ in range(n)] for n in counts]
    names = {}
    for text, own in zip(texts, found):
        assert len(own) == len(words(text))
        for word, code in zip(words(text), own):
            assert names.setdefault(word, code) == code
    assert len(set(names.values())) == len(names)


def plain_fingerprint(text):
    w = [x.encode() for x in words(text)]
    parts = [b" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if parts and 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one TWO", "a b c d a b c d", "é è ê ß"])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("tree_size", [20_000, 7])
def test_links_within_three_bits(spark, tree_size):
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(60)]
    for v in values[:40]:  # near ones at two to four bits, and chains of them
        for _ in range(3):
            near = v
            for bit in rng.sample(range(64), rng.randint(2, 4)):
                near ^= 1 << bit
            values.append(near)
    signed = [v - 2 ** 64 if v >= 2 ** 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long").distinct()
    links = simhash._shards(frame, tree_size).repartition("shard", "parts").sortWithinPartitions(
        "shard", "parts").mapInArrow(simhash._link_shards(3), "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    group = {v: v for v in signed}
    for _ in values:
        for a, x in zip(values, signed):
            group[x] = min(group[y] for b, y in zip(values, signed) if (a ^ b).bit_count() <= 3)
    assert {v: roots.get(v, v) for v in signed} == group


def test_components_of_a_long_chain_and_odd_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100), (None, 3), (7, None), (60, 50), (50, 60)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.root for r in found.collect()} == {**{i: 0 for i in range(41)}, 50: 50, 60: 50}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_of_odd_documents(spark, odd_documents):
    found = simhash.near_duplicates(odd_documents).collect()
    assert len(found) == 9
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 7, 8: 8}
    kept = simhash.keep_one_each(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 7, 8]
    assert simhash.near_duplicates(odd_documents.limit(0)).count() == 0


def test_rows_without_an_id_or_with_a_shared_one_are_kept(spark):
    texts = ["a first text about the sea", "quite another one on mountains", "and this is on neither of them"]
    rows = [(None, texts[0]), (None, texts[0]), (1, texts[1]), (1, texts[2]), (None, texts[2])]
    kept = simhash.keep_one_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, texts[0]), (1, texts[1]), (1, texts[2])], key=str)


def test_tokens_equal_those_of_the_whole_text(spark, odd_documents):
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = bpe.ReusingEncoder(bpe.load_encoding(os.environ["TOKENIZER_DIR"]))
    rng = random.Random(5)
    pieces = ["word", " ", "  ", "\n", "'s", "'", "<|endoftext|>", "é", "東京", " ", "123", "...", "ing the", "\U0001f600", "\t "]
    shared = "".join(rng.choice(pieces) for _ in range(3000))
    for _ in range(30):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 900))) + shared[rng.randint(0, 2000):]
        ids = encoder.encode(np.frombuffer(text.encode(), np.uint8)).tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids
    # White space so long that the vocabulary's pattern alone would fail.
    many = " " * 1_000_000
    for text in (many, f"two{many}words", f"{many}\n<|endoftext|>{many}x", "a \n" * 3 + "\n\t " * 300_000 + "東京"):
        ids = encoder.encode(np.frombuffer(text.encode(), np.uint8)).tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids
    both = bpe.decode(bpe.encode(odd_documents)).join(odd_documents.select("doc_id", "text").distinct(), "doc_id").collect()
    assert len(both) == 9 and all(r.decoded == (r.text or "") for r in both)
    assert bpe.decode(bpe.encode(odd_documents.limit(0))).count() == 0


def made_up_texts(count, seed):
    """Clean and toxic texts made up for the test; the insults are invented words."""
    rng = random.Random(seed)
    syllables = ["ta", "ren", "mi", "sol", "der", "an", "ko", "li", "ne", "ush"]
    out = []
    for k in range(count):
        text = ["".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(5, 80))]
        if k % 4 == 0:
            text.insert(rng.randrange(len(text)), rng.choice(["grubwox", "fyzzpok", "blixqua"]))
        out.append((" ".join(text), k % 4 == 0))
    return out


def test_toxicity_of_held_out_texts_and_disguised_insults(spark, odd_documents):
    model = toxicity.fit(*map(list, zip(*made_up_texts(400, 1))))
    held = made_up_texts(400, 2)

    def scores(texts):
        return np.concatenate([model.score(p) for p in slices(pa.array(texts, pa.string()))])

    right = (scores([t for t, _ in held]) >= 0.5) == [toxic for _, toxic in held]
    assert right.mean() > 0.98
    assert (scores(["tami grub*wox dersol", "tami g r u b w o x dersol", "TAMI GRUBWOX", "mi grubbwox ta"]) >= 0.5).all()
    # An invented insult with a letter or digit after each of its letters.
    spread = [f"tami {''.join(c + x for c in insult)} dersol" for insult in ("grubwox", "fyzzpok", "blixqua") for x in "x17e"]
    assert (scores(spread) >= 0.5).all()
    assert (scores([None, "", "tami dersol"]) < 0.5).all()
    found = toxicity.score(odd_documents, model).collect()
    assert len(found) == 9 and all(0 <= r.score <= 1 for r in found)
    kept = toxicity.keep_clean(odd_documents, model)
    assert kept.columns == odd_documents.columns and kept.count() == 9
    assert toxicity.score(odd_documents.limit(0), model).count() == 0


def test_toxicity_among_long_texts_with_many_rare_words():
    """Most strings of a long text are rare by chance, and must not crowd out the insults."""
    rng = random.Random(4)
    syllables = "ta ren mi sol der an ko li ne ush ach lich bo men te gru fy zz pok bli".split()
    insults = ["grubwox", "fyzzpok", "blixqua", "drumpelt", "skanivor", "wortheck", "plonkert", "mizzgrap"]
    texts, toxic = [], []
    for k in range(1500):
        text = ["".join(rng.choices(syllables, k=rng.randint(1, 6))) for _ in range(int(10 * 2 ** rng.uniform(0, 6)))]
        toxic.append(k % 5 == 0)
        if toxic[-1]:
            text[rng.randrange(len(text))] = rng.choice(insults)
        texts.append(" ".join(text))
    model = toxicity.fit(texts[:1000], toxic[:1000])
    found = np.concatenate([model.score(p) for p in slices(pa.array(texts[1000:], pa.string()))]) >= 0.5
    truth = np.array(toxic[1000:])
    assert found[truth].mean() >= 0.95 and found[~truth].mean() <= 0.01


def test_toxicity_counts_an_id_once(spark):
    texts = made_up_texts(300, 1)
    docs = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(texts)] + [(0, texts[0][0])] * 50, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(y)) for k, (_, y) in enumerate(texts)], "doc_id long, toxic int")
    model, again = toxicity.train(docs.distinct(), labels), toxicity.train(docs, labels)
    assert (model.weights == again.weights).all() and model.cut == again.cut


def test_toxicity_without_labels_rejects_nothing(spark, odd_documents):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.keep_clean(odd_documents, toxicity.train(odd_documents, none)).count() == 9


def plain_model(texts):
    """A text's log10 probability by the textbook formula, and the sum of all words' probabilities after two words."""
    rows = [["<s>", *words(t), "</s>"] for t in texts]
    triples = Counter(x for r in rows for x in zip(r, r[1:], r[2:]))
    pairs = Counter(x[1:] for x in triples) + Counter(tuple(r[:2]) for r in rows)
    before = Counter(w for _, w in pairs)

    def discounted(counts):
        take = kneser_ney.discounts([sum(v == k for v in counts.values()) for k in (1, 2, 3, 4)])
        size, spare = Counter(), Counter()
        for key, n in counts.items():
            size[key[:-1]] += n
            spare[key[:-1]] += take[min(n, 3)]
        return lambda key, lower: lower if key[:-1] not in size else (
            max(counts[key] - take[min(counts[key], 3)], 0) + spare[key[:-1]] * lower) / size[key[:-1]]

    one, two, three = discounted(Counter({(w,): n for w, n in before.items()})), discounted(pairs), discounted(triples)

    def chance(*key):
        lower = two(key[-2:], one(key[-1:], 1 / (len(before) + 1)))
        return three(key, lower) if len(key) == 3 else lower

    def score(text):
        row = ["<s>", *words(text), "</s>"]
        return sum(math.log10(chance(*row[max(i - 2, 0):i + 1])) for i in range(1, len(row)))

    return score, sum(chance("ta", "ta", w) for w in [*before, "never seen"])


def test_language_model_matches_the_formula(spark):
    texts = [t for t, _ in made_up_texts(150, 3)] + [None, "", "ta ta ta ta", "ta ta ta ta"]
    docs = spark.createDataFrame(list(enumerate(texts + ["new words here", "ta new"])), "doc_id long, text string")
    model = kneser_ney.fit(docs.where(f"doc_id < {len(texts)}"), shards=5)
    score, total = plain_model(texts)
    assert total == pytest.approx(1)
    for row in kneser_ney.score(docs, model).join(docs, "doc_id").collect():
        assert row.score == pytest.approx(score(row.text)), row.text
        assert row.n_tokens == len(words(row.text)) + 1


def test_language_model_looks_two_words_back(spark):
    texts = ["red cat sleeps", "blue cat runs"] * 20
    docs = spark.createDataFrame(list(enumerate([*texts, "red cat runs"])), "doc_id long, text string")
    found = {r.doc_id: r.score for r in kneser_ney.score(docs, kneser_ney.fit(docs.where("doc_id < 40"))).collect()}
    assert found[0] > found[40] + 0.5


def test_language_model_of_nothing(spark, odd_documents):
    found = kneser_ney.score(odd_documents, kneser_ney.fit(odd_documents.limit(0))).collect()
    assert len(found) == 9 and all(math.isfinite(r.score) for r in found)


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain words", "plain words"),
    ("<nav><a href=x>Home</a></nav><article><h1>Title</h1><p>One &amp; <b>two</b>\n three<br>four</p><p>Five"
     "</article><footer>Ours</footer>", "Title\nOne & two three four\nFive"),
    ("<div class='menu'><a href=1>a</a></div><div><p>" + "Long enough text for an article. " * 9 + "</p><p>Short.</p></div>"
     "<div id=comments><p>First!</p></div><script>var x = '<p>no</p>'</script>",
     ("Long enough text for an article. " * 9).strip() + "\nShort."),
    ("<form><p>All of the page lies in a form.</p></form>", "All of the page lies in a form."),
    ("<div class=no-sidebar><p>A layout's name says little.</p></div>", "A layout's name says little."),
    ("<div id=menu><p>Neither does that of the only wrapper.</p></div>", "Neither does that of the only wrapper."),
    ("<html><head><title>T</title><body><p>The head is never closed.</p>", "The head is never closed."),
    ("<head><title>T</title><p>Nor does a body begin.</p>", "Nor does a body begin."),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


LONG = "The farmers of the valley brought in their apples before the first frost of the year arrived. " * 4
ARTICLE = f"<h1>Title</h1><p>Lead.</p><div class=s><p>{LONG}</p><p>{LONG}</p></div><div class=s><p>Short end.</p></div>"
NOTE = f"<p>{LONG[:93]}</p>"


@pytest.mark.parametrize("page", [
    "<div class=top><a href=1>Home</a> <a href=2>News</a></div><div id=page>{a}</div><div class=footer>Ours</div>",
    "<div class=cookie-banner>{n}</div><article>{a}</article>", "<div id=cookieConsent>{n}</div><div id=content>{a}</div>",
    "<div class=has-sidebar>{a}</div><div class=sidebar-left>{n}</div>", "<div class='content-sidebar-wrap'>{a}</div>",
    "{a}", "<header><h2>Site</h2></header>{a}<footer>Ours</footer>", "<div id=main>{a}</div><div class=comments-area>{n}</div>",
    "<main>{a}</main><article class='comment-body'>{n}</article>", "<section>{a}<div class='ad-slot'>{n}</div></section>",
    "<table><tr><td><a href=1>Home</a><td>{a}</table>", "<form id=f><div class=no-nav>{a}</div><div class='share_buttons'>{n}</div></form>",
    "<div><div><div class=entry>{a}</div></div></div><div class='newsletter-signup'>{n}</div>",
])
def test_whole_articles_of_many_layouts(page):
    text = "\n".join(["Title", "Lead.", LONG.strip(), LONG.strip(), "Short end."])
    assert html_text.main_text(f"<html><head><title>T</title></head><body>{page.format(a=ARTICLE, n=NOTE)}</body></html>") == text


def test_main_text_of_several_articles():
    texts = [f"Report {k} tells at length what happened on that day." for k in range(4)]
    page = "".join(f"<article><p>{t}</p><p>{t}</p></article>" for t in texts)
    assert html_text.main_text(f"<div>{page}</div><div><a href=x>More</a> <a href=y>Less</a></div>") == "\n".join(
        t for t in texts for _ in range(2))


def test_main_text_of_deep_nesting():
    assert html_text.main_text("<div>" * 20_000 + "deep") == "deep"


def test_pages_keep_their_columns(spark):
    pages = spark.createDataFrame([(1, None, "u", "old"), (1, "<p>new</p>", None, "old")], "page_id long, html string, url string, text string")
    assert sorted(r.text for r in html_text.extract(pages).collect()) == ["", "new"]
    assert html_text.extract(pages.limit(0)).columns == ["page_id", "url", "text"]
