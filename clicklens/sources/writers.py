"""Writing typed tables: the clean shop events with their quarantine, the typed
action log, the user table and derived outputs.

Each write produces a complete table in its own folder; it never appends.
By default a write refuses an existing target, so nothing a caller points
at is removed; jobs write every run into a fresh folder. ``replace=True``
is for a writer replacing a folder it owns, such as a stream batch rewritten
on replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens import schemas
from clicklens.functions.time import utc_day
from clicklens.sources.loaders import typed_shop_events

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
STATUS = "load_status"
CLEAN, REJECTED = "clean", "rejected"

# Layout of the written shop events: typed columns, the raw time text and
# the reject reason (both NULL on clean rows), partitioned by load status.
SHOP_EVENT_FILE_SCHEMA = T.StructType([
    *schemas.SHOP_EVENTS.fields,
    T.StructField("raw_event_time", T.StringType()),
    T.StructField("reject_reason", T.StringType()),
    T.StructField(STATUS, T.StringType()),
])


def _mode(replace: bool) -> str:
    return "overwrite" if replace else "errorifexists"


def write_shop_events(raw: DataFrame, out_dir: str, replace: bool = False, by_day: bool = False) -> None:
    """Validate raw events and write clean and rejected rows in one pass over the input.

    Rows are routed by a ``load_status`` partition column, so one scan and
    one write job produce both the clean table and the quarantine. ``by_day``
    also splits them by the UTC day of the event.
    """
    typed = typed_shop_events(raw)
    status = F.when(F.col("reject_reason").isNull(), F.lit(CLEAN)).otherwise(F.lit(REJECTED))
    out = typed.select(
        *schemas.SHOP_EVENT_COLUMNS,
        F.when(F.col("reject_reason").isNotNull(), F.col("raw_event_time")).alias("raw_event_time"),
        "reject_reason",
        status.alias(STATUS),
    )
    if by_day:
        out = out.withColumn("day", utc_day("event_time")).hint("rebalance", STATUS, "day")
    write_table(out, out_dir, [STATUS, "day"] if by_day else [STATUS], replace)


def _written_events(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(SHOP_EVENT_FILE_SCHEMA).option("basePath", out_dir).parquet(out_dir)


def read_clean_shop_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean shop events written by :func:`write_shop_events` (partition-pruned read)."""
    return _written_events(spark, out_dir).where(F.col(STATUS) == F.lit(CLEAN)).select(*schemas.SHOP_EVENT_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected shop events with their raw time text and reason."""
    rejected = _written_events(spark, out_dir).where(F.col(STATUS) == F.lit(REJECTED))
    return rejected.select(
        F.col("raw_event_time").alias("event_time"),
        *[c for c in schemas.SHOP_EVENT_COLUMNS if c != "event_time"],
        "reject_reason",
    )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, replace: bool = False) -> None:
    """Write ``df`` as a complete Parquet table at ``path`` (an existing one only with ``replace``).

    Split by load status alone, a task keeps a file open for each status, and
    so needn't hold and sort all its rows first.
    """
    writer = df.write.mode(_mode(replace))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if partition_by != [STATUS]:
        writer.parquet(path)
        return
    conf = df.sparkSession.conf
    before = conf.get(_OPEN_FILES)
    conf.set(_OPEN_FILES, "4")
    try:
        writer.parquet(path)
    finally:
        conf.set(_OPEN_FILES, before)


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a table written by :func:`write_table`, with its declared schema."""
    return spark.read.schema(schema).parquet(path)
