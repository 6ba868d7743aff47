"""Hard negatives: rows that resemble an anchor nearly as much as its positives do, but bear another label.

Similarity is an exact whole-number inner product of scaled vectors. Anchors
and candidates meet in tiles of bounded size. A tile's scores come from
Strassen's recursive multiplication: seven half-size products instead of
eight, with sums and differences of whole numbers, so nothing is rounded. Each
tile keeps a short heap for every anchor, and heaps of different tiles merge
into those of all candidates: first the nearest rows of the anchor's own
label, then, with their scores known, the best of the other labels within a
window below each.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.llm.stages import written
from clicklens.sources.workspace import new_run_dir

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: Per cent of a positive's score that a negative's score must reach, and may reach at most.
WINDOW = (50, 95)
ANCHORS_A_TILE = 1024
CANDIDATES_A_TILE = 16_384
#: Candidates whose scores with a tile's anchors are held at once.
SCORES_AT_ONCE = 2048
#: Smallest side that is still divided.
LEAF = 32
_NONE = np.iinfo(np.int64).min


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The exact product of two int64 matrices, as long as its values fit 64 bits."""
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) <= leaf:
        return _small_product(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    m, k, n = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    p1 = strassen(a11 + a22, b11 + b22, leaf)
    p2 = strassen(a21 + a22, b11, leaf)
    p3 = strassen(a11, b12 - b22, leaf)
    p4 = strassen(a22, b21 - b11, leaf)
    p5 = strassen(a11 + a12, b22, leaf)
    p6 = strassen(a21 - a11, b11 + b12, leaf)
    p7 = strassen(a12 - a22, b21 + b22, leaf)
    out = np.empty((2 * m, 2 * n), dtype=np.int64)
    out[:m, :n] = p1 + p4 - p5 + p7
    out[:m, n:] = p3 + p5
    out[m:, :n] = p2 + p4
    out[m:, n:] = p1 - p2 + p3 + p6
    return out[:rows, :columns]


def _small_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In double precision where every partial sum is a whole number that doubles hold exactly, else in int64."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, shorter ones filled up with zeros."""
    column = column.combine_chunks()
    size = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(size), width), dtype=np.int64)
    at = np.arange(width) < size[:, None]
    out[at] = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    return out


def _best(score: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``n`` highest scores, ties to smaller ids; what isn't a candidate scores lowest."""
    least = np.partition(score, -n, axis=1)[:, -n] if score.shape[1] > n else np.full(len(score), _NONE)
    row, column = np.nonzero((score >= least[:, None]) & (score != _NONE))
    order = np.lexsort((ids[column], -score[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < n], column[place < n]


def _merged(found: list[tuple[np.ndarray, ...]], n: int) -> tuple[np.ndarray, ...]:
    """Heaps ``(owner, id, score)`` of several tiles merged into those of all."""
    owner, ids, score = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((ids, -score, owner))
    owner, ids, score = owner[order], ids[order], score[order]
    kept = np.arange(len(owner)) - np.searchsorted(owner, owner) < n
    return owner[kept], ids[kept], score[kept]


def _heaps(anchors: pa.Table, candidates: pa.Table, windows: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Owner, id and score of a tile's best candidates.

    Without ``windows``, those of an anchor's label, and the owner is the
    anchor's row. With the scores of each anchor's positives, a row of them for
    each anchor, those of other labels in the window below each; the owner
    then numbers the anchor's positives, ``POSITIVES`` to a row.
    """
    order = np.lexsort((candidates["label"].to_numpy(), candidates["id"].to_numpy()))
    ids, first = np.unique(candidates["id"].to_numpy()[order], return_index=True)
    label = candidates["label"].to_numpy()[order[first]]
    width = max(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max()) for t in (anchors, candidates))
    own, every = _matrix(anchors["vector"], width), _matrix(candidates["vector"], width)[order[first]]
    anchor_id, anchor_label = anchors["id"].to_numpy()[:, None], anchors["label"].to_numpy()[:, None]
    found = []
    for at in range(0, len(ids), SCORES_AT_ONCE):
        some = slice(at, at + SCORES_AT_ONCE)
        score = strassen(own, every[some].T)
        same = anchor_label == label[some]
        if windows is None:
            row, column = _best(np.where(same & (anchor_id != ids[some]), score, _NONE), ids[some], POSITIVES)
            found.append((row, ids[some][column], score[row, column]))
            continue
        for k, positive in enumerate(windows.T[:, :, None]):
            fits = ~same & (positive != _NONE) & (100 * score >= WINDOW[0] * positive) & (100 * score <= WINDOW[1] * positive)
            row, column = _best(np.where(fits, score, _NONE), ids[some], NEGATIVES)
            found.append((row * POSITIVES + k, ids[some][column], score[row, column]))
    return _merged(found, POSITIVES if windows is None else NEGATIVES)


def _in_tiles(anchors: DataFrame, candidates: DataFrame, tiles: tuple[int, int],
              search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``search`` to every tile of anchors and candidates."""
    def dealt(rows: DataFrame, own: int, other: int) -> DataFrame:
        return rows.withColumn("own", F.pmod(F.xxhash64("id"), F.lit(tiles[own]))).withColumn(
            "other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles[other] - 1).cast("long"))))

    def per_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        return search(left, right) if left.num_rows and right.num_rows else empty

    empty = pa.table({c.split()[0]: pa.array([], pa.int64()) for c in schema.split(", ")})
    return dealt(anchors, 0, 1).groupBy("own", "other").cogroup(
        dealt(candidates, 1, 0).groupBy("other", "own")).applyInArrow(per_tile, schema)


def _ranked(heaps: DataFrame, owner: list[str], found: str, score: str, n: int) -> DataFrame:
    """The first ``n`` of each owner over all tiles, with their ``rank``."""
    order = Window.partitionBy(*owner).orderBy(F.desc(score), found)
    return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(rows: DataFrame, is_anchor: F.Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows that ``is_anchor`` marks.

    An anchor's positives are the ``POSITIVES`` best other rows of its label;
    each gets the ``NEGATIVES`` best rows of other labels within ``WINDOW`` per
    cent of its score, or as many as there are. Ties go to the smaller id.

    Rows without an id or label, and vectors that are NULL or hold NULL or
    non-finite values, take no part. Shorter vectors count as filled up with
    zeros. Rows that share an id count once. Scores are exact while they stay
    below 2^56.
    """
    value = F.col(vector_col)
    sound = value.isNotNull() & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    folder = new_run_dir(rows.sparkSession, "negatives")
    every = rows.where(sound & F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), value.alias("vector"),
        is_anchor.alias("chosen"))
    anchors = written(every.where("chosen").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select(
        "id", "row.label", "row.vector"), f"{folder}/anchors")
    every = every.drop("chosen")
    tiles = anchors.count() // ANCHORS_A_TILE + 1, every.count() // CANDIDATES_A_TILE + 1

    def positives(own: pa.Table, other: pa.Table) -> pa.Table:
        row, ids, score = _heaps(own, other)
        return pa.table({"id": own["id"].to_numpy()[row], "positive_id": ids, "positive_score": score})

    def negatives(own: pa.Table, other: pa.Table) -> pa.Table:
        known = own["positives"].combine_chunks()
        at = np.arange(POSITIVES) < np.diff(known.offsets.to_numpy())[:, None]
        of, windows = (np.full(at.shape, _NONE) for _ in range(2))
        of[at], windows[at] = (known.flatten().field(k).to_numpy() for k in range(2))
        owner, ids, score = _heaps(own, other, windows)
        return pa.table({"anchor_id": own["id"].to_numpy()[owner // POSITIVES], "positive_id": of.ravel()[owner],
                         "positive_score": windows.ravel()[owner], "negative_id": ids, "negative_score": score})

    found = _in_tiles(anchors, every, tiles, positives, "id long, positive_id long, positive_score long")
    nearest = _ranked(found, ["id"], "positive_id", "positive_score", POSITIVES).groupBy("id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    windows = written(anchors.join(nearest, "id"), f"{folder}/positives")
    found = _in_tiles(windows, every, tiles, negatives, "anchor_id long, positive_id long, positive_score long, "
                                                        "negative_id long, negative_score long")
    return _ranked(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", NEGATIVES).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
