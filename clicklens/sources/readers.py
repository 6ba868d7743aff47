"""Readers for the exported tables, always with a declared schema.

Tables live in one folder as ``<name>.parquet`` (a file or a folder of part
files). The shop exports CSV as well, as ``<name>.csv``, so every reader also
accepts ``fmt="csv"`` (UTF-8, header line, quotes doubled inside quoted text).
Quoted text may hold line breaks, so a CSV file is read by one task. For exports
without such breaks, set ``spark.clicklens.csvMultiLine`` to false in the session, and
Spark splits large files over tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clicklens import schemas

#: Session setting: whether quoted text in CSV files may hold line breaks.
CSV_MULTI_LINE = "spark.clicklens.csvMultiLine"


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` inside a folder of exported tables (``<name>.parquet`` or ``<name>.csv``)."""
    return os.path.join(tables_dir, f"{name}.{fmt}")


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read one table with a declared schema."""
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        breaks = spark.conf.get(CSV_MULTI_LINE, "true")
        return reader.option("header", True).option("encoding", "UTF-8").option("multiLine", breaks).option("escape", '"').csv(path)
    raise ValueError(f"unsupported format: {fmt}")


def read_raw_shop_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw shop event feed, all text columns as exported."""
    return read_table(spark, path, schemas.RAW_SHOP_EVENTS, fmt)


def read_raw_visit_actions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw action log, dates, times and id lists as text."""
    return read_table(spark, path, schemas.RAW_VISIT_ACTIONS, fmt)


def read_raw_user_profiles(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw user table."""
    return read_table(spark, path, schemas.USER_PROFILES, fmt)


def read_analysis_tasks(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The task table that drives the analyses."""
    return read_table(spark, path, schemas.ANALYSIS_TASKS, fmt)


def read_top_category_results(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stored top-category rows of earlier runs."""
    return read_table(spark, path, schemas.TOP_CATEGORY_RESULTS, fmt)


def read_page_rate_results(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stored page conversion rates of earlier runs."""
    return read_table(spark, path, schemas.PAGE_RATE_RESULTS, fmt)
