"""Toxic texts by a support vector machine over a subsequence string kernel.

Two strings are alike under the kernel if they share many subsequences of
three and four letters, where a subsequence may skip one letter after each of
its own, at a discount for every letter skipped. An insult with a letter or
digit inserted here and there, or with punctuation or spaces between its
letters, therefore stays close to the plain one. Where one follows every letter,
the discounts add up, so every other letter of a string is judged on its own too.

Only whole texts carry labels, while an insult is a single word. Training
treats a text as the set of its strings: a clean text has only clean ones, a
toxic text at least one toxic one. Suspects are those strings of toxic texts
that clean texts lack by more than chance can explain. They are set against
strings of clean texts, and a linear machine is fitted in the space that a few
landmark strings span (Nyström's approximation). Each further round adds the
clean strings that the last one found most suspect, and the round that tells
the texts apart best is kept. A text's score follows from its most suspect
string, to which the next two add a little, so length doesn't dilute it.

The kernel is a sum over subsequences, and so is the fitted decision value:
scoring adds up weights from one table and never compares strings in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.text import Slice, slices, word_spans

#: Labelled rows of each class that training reads at most, chosen by a hash of their ids.
SAMPLE_PER_CLASS = 1500
ROUNDS = 4
LANDMARKS = 240
#: Strings of clean texts in the first round, and the most suspect ones added by each later round.
CLEAN_STRINGS = 8_000
#: Suspects of a toxic row, and the least deviation from chance, in standard deviations, that makes one.
SUSPECTS = 3
UNLIKELY = 3.5
#: What a row's second and third most suspect strings count beside the first, where they are suspect at all.
FURTHER = 0.5
GAP_DISCOUNT = 0.6
PENALTY = 1e-4
#: How fast the score moves from 0 to 1 around the decision value at which texts count as toxic.
STEEPNESS = 4.0

#: Relative places of the letters of a subsequence, and how many letters lie between them.
_SHAPES = [((0, *accumulate(steps)), sum(steps) - len(steps)) for n in (3, 2) for steps in product((1, 2), repeat=n)]
_FEATURES = (1 << 20) + (1 << 15)

#: a-z 1 to 26, digits 27; the bytes that tell letters beyond ASCII apart fall into four classes, all else is skipped.
_LETTER = np.zeros(256, dtype=np.int32)
_LETTER[97:123] = _LETTER[65:91] = np.arange(1, 27)
_LETTER[48:58] = 27
_LETTER[128:192] = 28 + np.arange(64) % 4


@dataclass
class Strings:
    """Strings of letters laid end to end: ``owner`` numbers the string of each letter, ``row`` the row of each string."""

    letters: np.ndarray
    owner: np.ndarray
    row: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.bincount(self.owner, minlength=len(self.row))


def strings_of(part: Slice) -> Strings:
    """The words of each row, reduced to their letters; a run of single letters forms one string."""
    starts, _, counts = word_spans(part)
    letters = _LETTER[part.data]
    if not len(starts):
        return Strings(letters[:0], letters[:0], np.zeros(0, np.int64))
    size = np.add.reduceat(letters > 0, starts, dtype=np.int64)
    row = np.repeat(np.arange(part.rows), counts)[size > 0]
    size = size[size > 0]
    joined = np.zeros(len(size), dtype=bool)
    joined[1:] = (size[1:] == 1) & (size[:-1] == 1) & (row[1:] == row[:-1])
    owner = np.cumsum(~joined) - 1
    return Strings(letters[letters > 0], np.repeat(owner, size).astype(np.int32), row[~joined])


def _subsequences(strings: Strings) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Per shape: the first letters' positions, the subsequences' numbers, and the discount."""
    letters, owner = strings.letters, strings.owner
    for places, gaps in _SHAPES:
        reach = places[-1]
        n = len(letters) - reach
        if n <= 0:
            continue
        number = letters[:n]
        for place in places[1:]:
            number = (number << 5) | letters[place:place + n]
        if len(places) == 3:
            number = number + (1 << 20)
        own = np.flatnonzero(owner[:n] == owner[reach:])
        yield own, number[own], GAP_DISCOUNT ** gaps


def _scale(lengths: np.ndarray) -> np.ndarray:
    return 1 / np.sqrt(np.clip(lengths, 4, 16))


@dataclass
class ToxicityModel:
    """Weights of all subsequences, the offset of the decision value, and the value at which a text counts as toxic."""

    weights: np.ndarray
    offset: float
    cut: float

    def decide(self, strings: Strings) -> np.ndarray:
        """The highest value of each string as a whole and of every other letter of it."""
        size = strings.lengths
        odd = (np.arange(len(strings.letters)) - np.repeat(np.cumsum(size) - size, size)) % 2 == 1
        parts = [Strings(strings.letters[own], strings.owner[own], strings.row) for own in (~odd, odd)]
        return np.maximum.reduce([self.value(s) for s in (strings, *parts)])

    def value(self, strings: Strings) -> np.ndarray:
        total = np.zeros(len(strings.letters), dtype=np.float32)
        for at, number, discount in _subsequences(strings):
            total[at] += discount * self.weights[number]
        return np.bincount(strings.owner, total, len(strings.row)) * _scale(strings.lengths) + self.offset

    def score(self, part: Slice) -> np.ndarray:
        """Between 0 and 1 for each row; texts without letters get the score of a string without subsequences."""
        strings = strings_of(part)
        worst = self.judge(strings.row, self.decide(strings), part.rows)
        return 1 / (1 + np.exp(-np.clip(STEEPNESS * (worst - self.cut), -50, 50)))

    def judge(self, row: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
        """The value of each row from those of its strings; repeated strings count once."""
        out = np.full(rows, self.offset)
        order = np.lexsort((-value, row))
        row, value = row[order], value[order]
        new = np.ones(len(row), dtype=bool)
        new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
        row, value = row[new], value[new]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        out[row[place == 0]] = value[place == 0]
        further = (place > 0) & (place < 3)
        np.add.at(out, row[further], FURTHER * np.maximum(value[further], 0))
        return out


def _take(strings: Strings, chosen: np.ndarray) -> Strings:
    """The chosen strings, in the order given."""
    lengths = strings.lengths
    starts = np.cumsum(lengths) - lengths
    size = lengths[chosen]
    at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(starts[chosen], size)
    return Strings(strings.letters[at], np.repeat(np.arange(len(chosen)), size).astype(np.int32), strings.row[chosen])


def _kernel(strings: Strings, features: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Kernel values of each string with the landmarks whose ``features`` are listed at ``places``."""
    out = np.zeros((len(strings.row), features.shape[1]), dtype=np.float32)
    for at, number, discount in _subsequences(strings):
        known = places[number] >= 0
        owner, rows = strings.owner[at[known]], places[number[known]]
        for first in range(0, len(rows), 50_000):
            own = owner[first:first + 50_000]
            edges = np.flatnonzero(np.diff(own, prepend=-1))
            for left in range(0, features.shape[1], 32):
                some = features[rows[first:first + 50_000], left:left + 32]
                out[own[edges], left:left + 32] += discount * np.add.reduceat(some, edges, axis=0)
    return out * _scale(strings.lengths)[:, None].astype(np.float32)


def _fit_machine(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Squared-hinge support vector machine by Newton steps, both classes with equal weight; the last value is the offset."""
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    sign = np.where(toxic, 1.0, -1.0)
    weight = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1))
    v, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], PENALTY)
    ridge[-1] = 1e-6
    for _ in range(30):
        active = sign * (x @ v) < 1
        held = x[active].astype(np.float64)
        scaled = held * weight[active, None]
        step = np.linalg.solve(scaled.T @ held + np.diag(ridge), scaled.T @ sign[active])
        if np.allclose(step, v, atol=1e-5):
            break
        v = step
    return v


def _unlikely(toxic: np.ndarray, clean: np.ndarray, rows: tuple[int, int]) -> np.ndarray:
    """How far, in standard deviations, strings are more frequent in toxic rows than chance explains."""
    share = np.clip((toxic + clean + 1) / sum(rows), 0, 0.5)
    return (toxic / rows[0] - clean / rows[1]) / np.sqrt(share * (1 - share) * (1 / rows[0] + 1 / rows[1]))


def _distinct(texts: list[str | None]) -> tuple[Strings, np.ndarray, np.ndarray]:
    """The distinct strings of all texts, and pairs of a text and a string that it holds, sorted by text."""
    letters, sizes, codes, rows, places, n = [], [], [], [], [], 0
    for part in slices(pa.array(texts, pa.string()), 1 << 20):  # small slices, as this runs in the driver's memory
        own = strings_of(part)
        if len(own.row):
            size = own.lengths
            starts = np.cumsum(size) - size
            place = (np.arange(len(own.letters)) - np.repeat(starts, size)).astype(np.uint64)
            mixed = (own.letters.astype(np.uint64) + (place << np.uint64(5))) * np.uint64(0x9E3779B97F4A7C15)
            code = np.add.reduceat((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9), starts)
            code, first, string = np.unique(code, return_index=True, return_inverse=True)
            codes.append(code)
            letters.append(_take(own, first).letters)
            sizes.append(size[first])
            pairs = np.unique(own.row * len(code) + string)
            rows.append(pairs // len(code) + part.first)
            places.append(pairs % len(code) + n)
            n += len(code)
    if not codes:
        none = np.zeros(0, np.int64)
        return Strings(none.astype(np.int32), none.astype(np.int32), none), none, none
    size = np.concatenate(sizes)
    _, first, string = np.unique(np.concatenate(codes), return_index=True, return_inverse=True)
    every = Strings(np.concatenate(letters), np.repeat(np.arange(len(size)), size).astype(np.int32), np.arange(len(size)))
    pairs = np.unique(np.concatenate(rows) * len(first) + string[np.concatenate(places)])
    return _take(every, first), pairs // len(first), pairs % len(first)


def fit(texts: list[str | None], toxic: list[bool]) -> ToxicityModel:
    """Learn from labelled texts; without both classes, no text will count as toxic."""
    toxic = np.array(toxic, dtype=bool)
    strings, row, string = _distinct(texts)
    toxic_rows = np.bincount(string[toxic[row]], minlength=len(strings.row))
    clean_rows = np.bincount(string[~toxic[row]], minlength=len(strings.row))
    clean = np.flatnonzero(clean_rows)
    if not toxic_rows.any() or not len(clean):
        return ToxicityModel(np.zeros(_FEATURES, np.float32), -1.0, 1.0)
    random = np.random.default_rng(0)
    negative = random.choice(clean, min(CLEAN_STRINGS, len(clean)), replace=False)
    unlikely = _unlikely(toxic_rows, clean_rows, (int(toxic.sum()), int((~toxic).sum())))
    order = np.lexsort((-unlikely[string], row))
    place = np.arange(len(row)) - np.searchsorted(row, row)
    suspects = string[order[(place < SUSPECTS) & toxic[row]]]
    # Where too few rows are labelled for any string to stand out, those that no clean row has are suspect.
    standing_out = unlikely[suspects] >= UNLIKELY
    suspects = suspects[standing_out if standing_out.any() else clean_rows[suspects] == 0]
    if not len(suspects):
        return ToxicityModel(np.zeros(_FEATURES, np.float32), -1.0, 1.0)
    kinds, times = np.unique(suspects, return_counts=True)
    best, least = None, len(toxic) + 1
    for _ in range(ROUNDS):
        landmarks = _take(strings, np.unique(np.concatenate([
            kinds[np.argsort(-times, kind="stable")[:LANDMARKS // 2]], negative[-LANDMARKS // 4:],
            random.choice(clean, min(LANDMARKS // 4, len(clean)), replace=False)])))
        model = _fit_round(strings, suspects, np.setdiff1d(negative, suspects), landmarks)
        value = model.decide(strings)
        text = model.judge(row, value[string], len(toxic))
        model.cut = _best_cut(text, toxic)
        errors = np.count_nonzero((text >= model.cut) != toxic)
        if errors < least:
            best, least = model, errors
        hard = clean[np.argsort(value[clean], kind="stable")[-CLEAN_STRINGS // 4:]]
        negative = np.concatenate([np.setdiff1d(negative, hard), hard])
    return best


def _fit_round(strings: Strings, witness: np.ndarray, negative: np.ndarray, landmarks: Strings) -> ToxicityModel:
    places = np.full(_FEATURES, -1, dtype=np.int32)
    used = np.unique(np.concatenate([number for _, number, _ in _subsequences(landmarks)] or [np.zeros(0, np.int32)]))
    places[used] = np.arange(len(used))
    features = np.zeros((len(used), len(landmarks.row)), dtype=np.float32)
    scale = _scale(landmarks.lengths)
    for at, number, discount in _subsequences(landmarks):
        owner = landmarks.owner[at]
        np.add.at(features, (places[number], owner), discount * scale[owner])
    power, basis = np.linalg.eigh(_kernel(landmarks, features, places).astype(np.float64))
    kept = power > 1e-4 * power.max()
    root = basis[:, kept] / np.sqrt(power[kept])
    chosen = np.concatenate([witness, negative])
    x = _kernel(_take(strings, chosen), features, places) @ root.astype(np.float32)
    v = _fit_machine(x, np.arange(len(chosen)) < len(witness))
    weights = np.zeros(_FEATURES, dtype=np.float32)
    weights[used] = features @ (root @ v[:-1])
    return ToxicityModel(weights, float(v[-1]), 0.0)


def _best_cut(value: np.ndarray, toxic: np.ndarray) -> float:
    """The decision value that errs least often on the texts learned from, in the middle of its gap."""
    order = np.argsort(value, kind="stable")
    value, toxic = value[order], toxic[order]
    errors = np.concatenate(([0], np.cumsum(toxic))) + np.concatenate((np.cumsum(~toxic[::-1])[::-1], [0]))
    edges = np.concatenate(([value[0] - 1], value, [value[-1] + 1]))
    gaps = np.diff(edges)
    best = np.flatnonzero(errors == errors.min())
    k = best[np.argmax(gaps[best])]
    return float(edges[k] + gaps[k] / 2)


def train(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit a model on at most ``sample_per_class`` labelled rows of each class.

    Rows without a label, or whose label is NULL, take no part; an id that is
    labelled both ways counts as toxic.
    """
    marks = labels.groupBy(F.col(id_col).alias("id")).agg((F.max(label_col) > 0).alias("toxic")).where(
        "toxic IS NOT NULL")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = marks.join(rows.select("id").distinct(), "id", "left_semi")
    chosen = None
    for kind in (True, False):
        own = known.where(F.col("toxic") == kind).orderBy(F.xxhash64("id"), "id").limit(sample_per_class)
        chosen = own if chosen is None else chosen.union(own)
    # Twice the sample size bounds what is broadcast and, as an id counts once, what reaches the driver.
    sample = rows.join(F.broadcast(chosen), "id").groupBy("id").agg(
        F.min("text").alias("text"), F.first("toxic").alias("toxic")).toArrow().sort_by("id")
    return fit(sample["text"].to_pylist(), sample["toxic"].to_pylist())


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, score)`` of every row's whole text; at 0.5 and above a text counts as toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a table of fixed size

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.score(part) for part in slices(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(np.concatenate(found) if found else [], pa.float64())],
                                  names=["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(per_batch, f"id {kind}, score double").withColumnRenamed("id", id_col)


def keep_clean(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text doesn't count as toxic, unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(at)):
                yield batch.slice(part.first, part.rows).filter(pa.array(shared.value.score(part) < 0.5))

    return docs.mapInArrow(per_batch, docs.schema)
