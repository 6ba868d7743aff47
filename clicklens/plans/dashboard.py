"""The dashboard's charts, built from what task runs have stored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.operators import baskets, categories, paths, sessions
from clicklens.plans.tasks import ranked_top_categories
from clicklens.sources.results import ResultStore


def charts(store: ResultStore, session_task: int, profile_task: int, association_task: int) -> DataFrame:
    """All charts as ``chart``, ``series``, ``position``, ``label`` and ``value``.

    Nothing is computed again: every value comes from the rows that the three
    tasks stored. A task that stored nothing has no rows here. All inputs are
    small: a task stores at most some dozens of rows in these tables.
    """
    def chart(name: str, rows: DataFrame, position: str, label: Column, value: str, series: Column) -> DataFrame:
        return rows.select(F.lit(name).alias("chart"), series.alias("series"), F.col(position).cast("int").alias("position"),
                           label.alias("label"), F.col(value).cast("double").alias("value"))

    only = F.lit("")
    stats = store.read("session_aggr_stat", session_task)
    top = categories.category_series(ranked_top_categories(store.read("top_category_results", session_task)))
    rates = store.read("page_rate_results", session_task).join(
        store.read("page_flow_order", session_task).drop("task_id"), "page_flow")
    tiers = store.read("user_level_stat", profile_task).withColumn(
        "position", F.row_number().over(Window.orderBy(F.desc("user_count"), "user_level")))
    rules = baskets.rule_report(store.read("product_association", association_task)).withColumn(
        "label", F.concat("antecedent", F.lit(" => "), "consequent"))
    found = [
        chart("duration", sessions.duration_distribution(stats), "position", F.col("bucket"), "sessions", only),
        chart("steps", sessions.step_distribution(stats), "position", F.col("bucket"), "sessions", only),
        chart("categories", top, "rank", F.col("category_id"), "value", F.col("series")),
        chart("conversion", paths.conversion_report(rates), "position", F.col("page_flow"), "rate_percent", only),
        chart("tiers", tiers, "position", F.col("user_level"), "user_count", only),
        *[chart("rules", rules, "rank", F.col("label"), column, F.lit(series)) for series, column in (
            ("confidence", "confidence_percent"), ("lift", "lift_rounded"), ("support", "support_percent"))],
    ]
    return reduce(DataFrame.unionByName, found)
