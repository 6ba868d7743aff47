"""Purchase baskets, frequent category sets and association rules.

A basket is the set of categories one shopper ever bought. Itemsets and
rules are mined with Spark MLlib's parallel FP-Growth; baskets are persisted
before mining because fitting scans them several times.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.functions.category import CATEGORY_BUCKETS, folded_category
from clicklens.functions.numeric import round_half_up
from clicklens.operators.sessions import long_sessions

DEFAULT_MIN_SUPPORT = 0.01
DEFAULT_MIN_CONFIDENCE = 0.3
# Below this many baskets no rules are mined.
MIN_BASKETS = 10
TOP_RULES = 20

RULE_SCHEMA = T.StructType([
    T.StructField("antecedent", T.StringType()),
    T.StructField("consequent", T.StringType()),
    T.StructField("support", T.DoubleType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("lift", T.DoubleType()),
])
# As mined, with the left side as an array.
MINED_RULE_SCHEMA = T.StructType([T.StructField("antecedent", T.ArrayType(T.StringType())), *RULE_SCHEMA.fields[1:]])

ITEMSET_SCHEMA = T.StructType([
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("freq", T.LongType()),
])


def purchase_baskets(events: DataFrame, min_items: int = 2,
                     category_buckets: int = CATEGORY_BUCKETS) -> DataFrame:
    """Per shopper, the sorted set of categories bought; smaller baskets dropped.

    (user, category) pairs are de-duplicated first, with map-side combining,
    so a shopper's repeated purchases shrink before the per-user shuffle;
    a basket is bounded by the number of categories, which does not grow.
    """
    bought = (events.where((F.col("event_type") == F.lit("purchase")) & F.col("user_id").isNotNull())
              .select("user_id", folded_category("category_code", "category_id", category_buckets).alias("item"))
              .distinct())
    baskets = bought.groupBy("user_id").agg(F.array_sort(F.collect_list("item")).alias("items"))
    return baskets.where(F.size("items") >= F.lit(min_items))


def _fit(baskets: DataFrame, min_support: float, min_confidence: float):
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(
        baskets.select("items"))
    return model


def frequent_itemsets(baskets: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Every itemset in at least ``ceil(min_support * N)`` baskets, items sorted, with its count."""
    spark = baskets.sparkSession
    kept = baskets.select("items").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if kept.isEmpty():
            return spark.createDataFrame([], ITEMSET_SCHEMA)
        model = _fit(kept, min_support, 1.0)
        rows = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))
        return _materialize(rows)
    finally:
        kept.unpersist()


def _materialize(df: DataFrame) -> DataFrame:
    """Compute a mined result once and cut its lineage, so later use never re-mines.

    Checkpoints into the cluster's shared checkpoint folder when the session
    names one; otherwise the result is persisted and left to the caller.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def mined_rules(baskets: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT,
                min_confidence: float = DEFAULT_MIN_CONFIDENCE, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Rules X => y with support n(X+y)/N, confidence n(X+y)/n(X) and lift confidence/(n(y)/N).

    The antecedent X is a sorted array. Fewer than ``min_baskets`` baskets
    gives an empty, typed result.
    """
    spark = baskets.sparkSession
    kept = baskets.select("items").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if kept.count() < min_baskets:
            return spark.createDataFrame([], MINED_RULE_SCHEMA)
        model = _fit(kept, min_support, min_confidence)
        rules = model.associationRules.select(
            F.array_sort("antecedent").alias("antecedent"),
            F.element_at("consequent", 1).alias("consequent"),
            F.col("support").cast("double"),
            F.col("confidence").cast("double"),
            F.col("lift").cast("double"),
        ).where(F.col("confidence") >= F.lit(min_confidence))
        return _materialize(rules)
    finally:
        kept.unpersist()


def association_rules(baskets: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT,
                      min_confidence: float = DEFAULT_MIN_CONFIDENCE,
                      min_baskets: int = MIN_BASKETS) -> DataFrame:
    """The rules of :func:`mined_rules` with comma-joined antecedents, as reports and stored results show them."""
    return mined_rules(baskets, min_support, min_confidence, min_baskets).withColumn(
        "antecedent", F.array_join("antecedent", ","))


def _rule_order() -> list[F.Column]:
    return [F.col("confidence").desc(), F.col("lift").desc(), F.col("antecedent").asc(),
            F.col("consequent").asc()]


def top_rules(rules: DataFrame, k: int = TOP_RULES, max_len: int | None = None) -> DataFrame:
    """The ``k`` strongest rules by confidence, then lift, then text; numbered from 1.

    Rule text is kept whole unless ``max_len`` asks for a cut (for stores
    with a column width limit).
    """
    top = rules.orderBy(*_rule_order()).limit(k)
    ranked = top.select(F.row_number().over(Window.orderBy(*_rule_order())).cast("int").alias("rank"),
                        "antecedent", "consequent", "support", "confidence", "lift")
    if max_len is not None:
        ranked = ranked.select("rank", F.substring("antecedent", 1, max_len).alias("antecedent"),
                               F.substring("consequent", 1, max_len).alias("consequent"),
                               "support", "confidence", "lift")
    return ranked


def recommend(bought: DataFrame, rules: DataFrame) -> DataFrame:
    """Per buyer of ``bought(user_id, items)``, the categories that a mined rule suggests and they haven't bought, best first.

    A rule is looked up by the first category of its left side, so only
    buyers who have that one meet it; then all of the left side must be
    there. Of several rules for a category the highest confidence and lift
    count.
    """
    sides = rules.select(F.col("antecedent").alias("needs"), "consequent", "confidence", "lift")
    keyed = sides.withColumn("item", F.get("needs", F.lit(0)))
    met = bought.select("user_id", "items", F.explode("items").alias("item")).join(keyed, "item").where(
        (F.size(F.array_except("needs", "items")) == 0) & ~F.array_contains("items", F.col("consequent")))
    best = met.groupBy("user_id", F.col("consequent").alias("category")).agg(
        F.max("confidence").alias("confidence"), F.max("lift").alias("lift"))
    # A buyer has at most one row for each category.
    order = Window.partitionBy("user_id").orderBy(F.desc("confidence"), F.desc("lift"), "category")
    return best.select("user_id", F.row_number().over(order).alias("rank"), "category", "confidence", "lift")


def rule_report(top: DataFrame) -> DataFrame:
    """Dashboard table: confidence % to 1 place, lift to 2, support % to 2, half up; NULL as 0."""
    def metric(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0.0))

    return top.select(
        F.col("rank").cast("int"), "antecedent", "consequent",
        (F.floor(metric("confidence") * F.lit(1000.0) + F.lit(0.5)) / F.lit(10.0)).cast("double")
        .alias("confidence_percent"),
        round_half_up(metric("lift"), 2).alias("lift_rounded"),
        (F.floor(metric("support") * F.lit(10000.0) + F.lit(0.5)) / F.lit(100.0)).cast("double")
        .alias("support_percent"),
    )


def bought_together_pairs(baskets: DataFrame) -> DataFrame:
    """Baskets per unordered pair of distinct categories bought together.

    Pairs are generated inside each basket, whose size is bounded by the
    number of categories (which does not grow with the data), then counted
    with a map-side combined aggregate.
    """
    items = F.col("items")
    pairs = F.flatten(F.transform(
        items,
        lambda x, i: F.transform(F.slice(items, i + 2, F.size(items)),
                                 lambda y: F.struct(x.alias("item_a"), y.alias("item_b"))),
    ))
    exploded = baskets.select(F.inline(pairs))
    return exploded.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).cast("bigint").alias("baskets"))


def related_products(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products most often viewed in the same sessions as each product, ties to the smaller id.

    Crawler-like sessions are left out, so a session holds at most as many
    products as :func:`long_sessions` allows it rows, and its pairs are made
    in place. Each pair is counted once and listed for both of its products.
    """
    viewed = events.where((F.col("event_type") == "view") & F.col("product_id").isNotNull() & F.col("user_session").isNotNull())
    seen = viewed.select("user_session", "product_id").distinct().join(
        long_sessions(events).select("user_session"), "user_session", "left_anti")
    pairs = bought_together_pairs(seen.groupBy("user_session").agg(F.sort_array(F.collect_set("product_id")).alias("items")))
    both = pairs.select(F.inline(F.array(
        F.struct(F.col("item_a").alias("product_id"), F.col("item_b").alias("related_id"), F.col("baskets").alias("sessions")),
        F.struct(F.col("item_b").alias("product_id"), F.col("item_a").alias("related_id"), F.col("baskets").alias("sessions")))))
    order = Window.partitionBy("product_id").orderBy(F.col("sessions").desc(), "related_id")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "product_id", "rank", "related_id", "sessions")


# ---------------------------------------------------------------------------
# DuckDB twins over the clean shop events ``events``; used by the tests as
# independent oracles.

PURCHASE_BASKETS_SQL = """SELECT user_id, list_sort(list(DISTINCT item)) AS items
FROM (SELECT user_id, coalesce(category_code, CAST(abs(coalesce(category_id, 0) % 50) + 1 AS VARCHAR)) AS item
      FROM events WHERE event_type = 'purchase' AND user_id IS NOT NULL) p
GROUP BY user_id HAVING count(DISTINCT item) >= 2"""

RELATED_PRODUCTS_SQL = """WITH seen AS (
  SELECT DISTINCT user_session, product_id FROM events
  WHERE event_type = 'view' AND product_id IS NOT NULL AND user_session IN (
    SELECT user_session FROM events GROUP BY user_session HAVING count(*) <= 1000))
SELECT product_id, CAST(rank AS INTEGER) AS rank, related_id, sessions FROM (
  SELECT x.product_id, y.product_id AS related_id, count(*)::BIGINT AS sessions,
         row_number() OVER (PARTITION BY x.product_id ORDER BY count(*) DESC, y.product_id) AS rank
  FROM seen x JOIN seen y ON x.user_session = y.user_session AND x.product_id <> y.product_id
  GROUP BY x.product_id, y.product_id) r
WHERE rank <= 10"""

BOUGHT_TOGETHER_PAIRS_SQL = """WITH e AS (SELECT user_id, unnest(items) AS item FROM ({baskets}) b)
SELECT x.item AS item_a, y.item AS item_b, count(*)::BIGINT AS baskets
FROM e x JOIN e y ON x.user_id = y.user_id AND x.item < y.item
GROUP BY x.item, y.item"""


def frequent_itemsets_sql(baskets_sql: str, min_support: float = DEFAULT_MIN_SUPPORT) -> str:
    """SQL of the frequent itemsets of ``baskets_sql`` (columns user_id, items), Apriori style.

    Itemsets grow one larger item at a time and stop when their support
    falls below ``ceil(min_support * N)``; every subset of a frequent set is
    frequent, so nothing is missed.
    """
    return f"""WITH RECURSIVE b AS (SELECT items FROM ({baskets_sql}) x),
need AS (SELECT ceil({float(min_support)!r} * count(*)) AS k FROM b),
singles AS (SELECT i, count(*) AS f FROM (SELECT unnest(items) AS i FROM b) u GROUP BY i),
sets(items) AS (
  SELECT [i] FROM singles WHERE f >= (SELECT k FROM need)
  UNION ALL
  SELECT list_append(s.items, g.i) FROM sets s JOIN singles g ON g.i > s.items[len(s.items)]
  WHERE (SELECT count(*) FROM b WHERE list_has_all(b.items, list_append(s.items, g.i))) >= (SELECT k FROM need)
)
SELECT items, (SELECT count(*) FROM b WHERE list_has_all(b.items, sets.items))::BIGINT AS freq
FROM sets WHERE (SELECT count(*) FROM b) > 0"""


def association_rules_sql(baskets_sql: str, min_support: float = DEFAULT_MIN_SUPPORT,
                          min_confidence: float = DEFAULT_MIN_CONFIDENCE, min_baskets: int = MIN_BASKETS) -> str:
    """SQL of the rules X => y over the frequent itemsets of ``baskets_sql``."""
    return f"""WITH f AS ({frequent_itemsets_sql(baskets_sql, min_support)}),
n AS (SELECT count(*) AS n FROM ({baskets_sql}) x),
keyed AS (SELECT array_to_string(items, ',') AS k, items, freq FROM f),
pairs AS (
  SELECT s.freq AS f_all, y AS consequent, list_filter(s.items, lambda e: e <> y) AS ante
  FROM (SELECT items, freq, unnest(items) AS y FROM f WHERE len(items) >= 2) s)
SELECT array_to_string(p.ante, ',') AS antecedent, p.consequent,
       p.f_all / (SELECT n FROM n) AS support,
       p.f_all / a.freq AS confidence,
       (p.f_all / a.freq) / (c.freq / (SELECT n FROM n)) AS lift
FROM pairs p
JOIN keyed a ON a.k = array_to_string(p.ante, ',')
JOIN keyed c ON c.k = p.consequent
WHERE (SELECT n FROM n) >= {int(min_baskets)} AND p.f_all / a.freq >= {float(min_confidence)!r}"""


TOP_RULES_SQL = """SELECT CAST(row_number() OVER (ORDER BY confidence DESC, lift DESC, antecedent, consequent) AS INTEGER)
         AS rank, antecedent, consequent, support, confidence, lift
FROM ({rules}) r ORDER BY rank LIMIT 20"""

RULE_REPORT_SQL = """SELECT rank, antecedent, consequent,
       floor(coalesce(confidence, 0) * 1000.0 + 0.5) / 10.0 AS confidence_percent,
       floor(coalesce(lift, 0) * 100.0 + 0.5) / 100.0 AS lift_rounded,
       floor(coalesce(support, 0) * 10000.0 + 0.5) / 100.0 AS support_percent
FROM ({top}) t"""
