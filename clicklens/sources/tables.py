"""The exported tables of one delivery folder, loaded and typed on demand.

Loading is lazy: each accessor returns a DataFrame whose typing projection
fuses into the Parquet scan, so downstream column pruning and filters still
reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklens.operators.feed import derive_users, events_to_actions
from clicklens.sources import readers
from clicklens.sources.loaders import load_shop_events, load_user_profiles, load_visit_actions, raw_date_prefilter


#: Session setting that names the format of exported tables where none is given: parquet or csv.
INPUT_FORMAT = "spark.clicklens.inputFormat"


class Tables:
    """Typed views of the tables in ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str, fmt: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.fmt = fmt or spark.conf.get(INPUT_FORMAT, "parquet")

    def path(self, name: str) -> str:
        return readers.table_path(self.tables_dir, name, self.fmt)

    def raw_shop_events(self) -> DataFrame:
        return readers.read_raw_shop_events(self.spark, self.path("shop_events"), self.fmt)

    def raw_visit_actions(self, start=None, end=None) -> DataFrame:
        raw = readers.read_raw_visit_actions(self.spark, self.path("visit_actions"), self.fmt)
        pre = raw_date_prefilter(start, end)
        return raw if pre is None else raw.where(pre)

    def raw_user_profiles(self) -> DataFrame:
        return readers.read_raw_user_profiles(self.spark, self.path("user_profiles"), self.fmt)

    def shop_events(self) -> DataFrame:
        """Clean shop events."""
        return load_shop_events(self.raw_shop_events())

    def visit_actions(self) -> DataFrame:
        """Typed action log."""
        return load_visit_actions(self.raw_visit_actions())

    def visit_actions_between(self, start=None, end=None) -> DataFrame:
        """Typed actions dated within the inclusive bounds (each bound alone; NULL dates fail).

        A pre-filter on the raw date text reaches the Parquet scan, so row
        groups outside the range are skipped.
        """
        from clicklens.operators.sessions import filter_dates

        return filter_dates(load_visit_actions(self.raw_visit_actions(start, end)), start, end)

    def user_profiles(self) -> DataFrame:
        """One typed row per user."""
        return load_user_profiles(self.raw_user_profiles())

    def feed_actions(self) -> DataFrame:
        """The shop feed reshaped into the action-log layout."""
        return events_to_actions(self.shop_events())

    def feed_users(self) -> DataFrame:
        """Users derived from the shop feed."""
        return derive_users(self.shop_events())

    def analysis_tasks(self) -> DataFrame:
        return readers.read_analysis_tasks(self.spark, self.path("analysis_tasks"), self.fmt)

    def top_category_results(self) -> DataFrame:
        return readers.read_top_category_results(self.spark, self.path("top_category_results"), self.fmt)

    def page_rate_results(self) -> DataFrame:
        return readers.read_page_rate_results(self.spark, self.path("page_rate_results"), self.fmt)
