"""Mix sources to target weights by Pareto order sampling.

Each source gets a share of all words by its weight. A source whose target is
r times its own size contributes floor(r) certain copies of every document,
and a sample of its documents fills the rest. Documents differ in how likely
they are to be in it: the odds grow with the square root of their length, as
longer texts hold more context. Every document gets a uniform random number u
and is ranked by u / (1 - u) divided by the odds of its inclusion; the lowest
ranks are taken until the words that the source still lacks are reached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.sources.workspace import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
SEED = 17
#: Rank intervals whose words are summed before any single document is looked at, and how often that is repeated.
INTERVALS = 1024
REFINEMENTS = 3
#: Sources whose targets are broadcast; a row of them takes under 100 bytes besides the name.
BROADCAST_SOURCES = 50_000


def word_count(text: Column) -> Column:
    """Words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``(source, source_size, target)`` for ``sizes(source, source_size)``, one row per source.

    Sources take the weights in turn, by code point with NULL last, and share
    the sum of all sizes. No target exceeds ``max_copies`` times its source's
    size: what lies above is shared among the others by weight until none is.
    A source is at its cap if its size per weight is small, so one cumulative
    pass over the sources in that order settles all targets at once.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source")))
    weighted = sizes.withColumn("w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                  (F.pmod(turn - 1, F.lit(len(weights))) + 1).cast("int")))
    need = Window.orderBy(F.col("source_size") / F.col("w"), F.col("source").isNull(), F.col("source"))
    capped_words = max_copies * F.coalesce(F.sum("source_size").over(need.rowsBetween(Window.unboundedPreceding, -1)),
                                           F.lit(0))
    left_weight = F.sum("w").over(need.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    every = Window.partitionBy()
    levels = weighted.select("*", F.row_number().over(need).alias("at"), (
        (F.sum("source_size").over(every) - capped_words) / left_weight).alias("level")).withColumn(
        "capped", F.col("w") * F.col("level") > max_copies * F.col("source_size"))
    first_free = F.min(F.when(~F.col("capped"), F.struct("at", "level"))).over(every)
    return levels.withColumn("free", first_free).select(
        "source", "source_size",
        F.when(F.coalesce(F.col("at") < F.col("free.at"), F.lit(True)), (max_copies * F.col("source_size")).cast("double")
               ).otherwise(F.col("w") * F.col("free.level")).alias("target"))


def _with_source(rows: DataFrame, by_source: DataFrame) -> DataFrame:
    """Join what is known of each source; NULL is a source as well.

    The table of sources is broadcast if it is small, which its checkpointed
    rows tell, so that hot sources need no shuffle. A larger one is joined as
    Spark sees fit.
    """
    named = by_source.withColumnRenamed("source", "_source")
    if by_source.count() <= BROADCAST_SOURCES:
        named = F.broadcast(named)
    return rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _crossing(ranked: DataFrame, state: DataFrame) -> DataFrame:
    """Where the words of each source, added up by rank, reach what it lacks.

    ``state(source, lack, low, width, below)`` names the ranks to search and
    the words known to lie below them. The result has the same columns for an
    interval narrow enough for one document, and ``upto``, the words with it.
    The words of each interval are summed first, and only the one in which
    the sum is reached is divided further, so the ranks of a source are never
    sorted or gathered in one task.
    """
    for _ in range(REFINEMENTS):
        at = F.floor((F.col("rank") - F.col("low")) / F.col("width") * INTERVALS)
        sums = _with_source(ranked, state).withColumn("at", at).where(F.col("at").between(0, INTERVALS - 1)).groupBy(
            "source", "lack", "low", "width", "below", "at").agg(F.sum("size").alias("words"))
        so_far = F.sum("words").over(Window.partitionBy("source").orderBy("at"))
        reached = sums.withColumn("upto", F.col("below") + so_far).groupBy("source", "lack", "low", "width").agg(
            F.min(F.when(F.col("upto") >= F.col("lack"), F.struct("at", "words", "upto"))).alias("hit"))
        step = F.col("width") / INTERVALS
        state = reached.where("hit IS NOT NULL").select(
            "source", "lack", (F.col("low") + F.col("hit.at") * step).alias("low"), step.alias("width"),
            (F.col("hit.upto") - F.col("hit.words")).alias("below"), F.col("hit.upto").alias("upto")).checkpoint()
    return state


def _cuts(ranked: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(source, cut, again, until)``: ranks below ``cut``, and from ``again`` to ``until``, hold the words wanted.

    The document at which the sum is reached may be long, so it is passed
    over and the next ones fill the gap. It is taken or left, whichever comes
    nearer, if none of them can.
    """
    zero = F.lit(0).cast("long")
    first = _crossing(ranked, wanted.select(
        "source", "lack", F.lit(0.0).alias("low"), F.lit(1.0).alias("width"), zero.alias("below")).checkpoint())
    high = F.col("low") + F.col("width")
    nearest = F.when(F.col("upto") - F.col("lack") < F.col("lack") - F.col("below"), high).otherwise(F.col("low"))
    second = _crossing(ranked, first.select(
        "source", (F.col("lack") - F.col("below")).alias("lack"), high.alias("low"), (1 - high).alias("width"),
        zero.alias("below")).checkpoint()).select(F.col("source").alias("_source"), nearest.alias("until"))
    return first.join(second, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", F.when(F.col("until").isNull(), nearest).otherwise(F.col("low")).alias("cut"),
        F.when(F.col("until").isNotNull(), high).alias("again"), "until")


def _uniform(id_col: str, text_col: str, seed: int) -> Column:
    """A number between 0 and 1 that depends on a row's id and text only."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.xxhash64(text_col)), 11)
    return (bits + F.lit(0.5)) / F.lit(float(1 << 53))


def _likelier(text_col: str) -> Column:
    """How much a document's length raises its odds."""
    return F.sqrt(1 + F.coalesce(F.length(text_col), F.lit(0)))


def _rank() -> Column:
    """Between 0 and 1. What all odds of a source have in common doesn't change the order, so ``p`` needn't be exact."""
    odds = F.col("_u") / (1 - F.col("_u")) / (F.col("p") / (1 - F.col("p")) * F.col("_likelier"))
    return F.when(F.col("p") > 0, odds / (1 + odds))


def _plan(sized: DataFrame, weights: Sequence[float], max_copies: int) -> DataFrame:
    """Per source: its size and target, the copies all its documents get, and the rank below which one more is taken."""
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_copies)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("sure", F.floor(ratio + 1e-9).cast("long")).withColumn(
        "p", F.greatest(ratio - F.col("sure"), F.lit(0.0))).checkpoint()
    lacking = targets.where("p > 0").select(
        "source", (F.col("target") - F.col("sure") * F.col("source_size")).alias("lack"))
    ranked = _with_source(sized, targets.where("p > 0").select("source", "p")).select(
        "source", _rank().alias("rank"), "size")
    cuts = _cuts(ranked, lacking).withColumnRenamed("source", "_source")
    return targets.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").checkpoint()


def _copies() -> Column:
    taken = (_rank() < F.col("cut")) | (_rank() >= F.col("again")) & (_rank() < F.col("until"))
    return F.col("sure") + F.when(taken, 1).otherwise(0)


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = SEED,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each row: its id, ``source``, ``size``, ``source_size``, ``target``, ``copies``, ``taken``.

    ``size`` counts the words of the text and ``taken`` is ``copies`` times
    ``size``. A NULL or empty text has size 0; its copies follow the same
    rule. The choice depends on ids and texts only, so reruns agree, and rows
    equal in both are treated alike. Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size"), _uniform(id_col, text_col, seed).alias("_u"),
                        _likelier(text_col).alias("_likelier")).checkpoint()
    return _with_source(sized, _plan(sized, weights, max_copies)).select(
        F.col("_id").alias(id_col), "source", "size", "source_size", "target", _copies().alias("copies"),
        (_copies() * F.col("size")).alias("taken"))


def repeat_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES,
                     seed: int = SEED, id_col: str = "doc_id", text_col: str = "text",
                     source_col: str = "source") -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it. Texts are never shuffled."""
    ensure_checkpoint_dir(docs.sparkSession)
    chances = [_uniform(id_col, text_col, seed).alias("_u"), _likelier(text_col).alias("_likelier")]
    sized = docs.select(F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), *chances).checkpoint()
    whole = docs.select(F.struct(*docs.columns).alias("_row"), F.col(source_col).alias("source"), *chances)
    taken = _with_source(whole, _plan(sized, weights, max_copies)).withColumn("_copies", _copies().cast("int"))
    return taken.where("_copies > 0").select("_row", F.explode(F.sequence(F.lit(1), "_copies")).alias("_n")).select("_row.*")
