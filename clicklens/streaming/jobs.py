"""Streaming versions of the loaders and counters.

Every stream keeps its progress and state in a checkpoint folder, so a
stopped query resumes where it left off. Sinks written from
``foreachBatch`` go to one folder per micro-batch id under the stream's own
output folder; a batch replayed after a failure replaces only the folder that
batch itself writes, with exactly the same files: nothing is lost or written
twice. Aggregating streams keep per-key state in Spark's
state store. The session histogram and the tier counts use a stateful step
that emits each touched key's old and new values, so their small stored
results change by deltas per batch; the hourly and daily counters log each
batch's own counts per shopper by day and sum up only the days a batch touched.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from typing import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clicklens import schemas
from clicklens.functions.category import folded_category
from clicklens.functions.numeric import exact_money
from clicklens.operators import categories, sessions, tiers
from clicklens.sources import writers
from clicklens.sources.loaders import load_shop_events, load_visit_actions

# The per-key state functions below run in Python workers on the executors.
# They depend only on pandas, so they are shipped by value: executors need
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH = "batch_id"
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
# Files that one batch writes for a day at most.
DAY_FILES = 8
# How long after a cart a purchase counts as its outcome.
CART_SECONDS = 24 * 3600


@dataclass
class StreamRun:
    """A started streaming query and a reader of its stored result."""

    query: StreamingQuery
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to end (an available-now trigger ends on its own) and read the result."""
        self.query.awaitTermination()
        return self.result()


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table, in arrival order, with a declared schema.

    ``path`` is a folder that files keep arriving in, or a single file, in
    which case its folder is watched for that file name alone.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not _is_dir(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = parent
    return reader.parquet(path)


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, so per-key state larger than memory spills to local disk.

    Spark fixes the provider in a query's checkpoint when it first starts;
    call this before starting new queries.
    """
    spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_STATE)


def _start(df: DataFrame, checkpoint: str, available_now: bool, handler=None, mode: str = "append",
           sink_path: str | None = None) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    if handler is not None:
        return writer.foreachBatch(handler).start()
    return writer.format("parquet").option("path", sink_path).start()


def _batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    if not _is_dir(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", path).parquet(path)


# ---------------------------------------------------------------- ingest and dedupe

def ingest_shop_events(raw: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamRun:
    """Validate streamed raw events; write clean rows and the quarantine, exactly once per batch."""
    spark = raw.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        writers.write_shop_events(batch, f"{out_dir}/{BATCH}={batch_id}", replace=True)

    def result() -> DataFrame:
        return _ingested(spark, out_dir, writers.CLEAN)

    return StreamRun(_start(raw, checkpoint, available_now, handle), result)


def _ingested(spark: SparkSession, out_dir: str, status: str) -> DataFrame:
    file_schema = T.StructType([*schemas.SHOP_EVENTS.fields,
                                T.StructField("raw_event_time", T.StringType()),
                                T.StructField("reject_reason", T.StringType()),
                                T.StructField(writers.STATUS, T.StringType())])
    rows = _batches(spark, out_dir, file_schema).where(F.col(writers.STATUS) == F.lit(status))
    if status == writers.CLEAN:
        return rows.select(*schemas.SHOP_EVENT_COLUMNS)
    return rows.select(F.col("raw_event_time").alias("event_time"),
                       *[c for c in schemas.SHOP_EVENT_COLUMNS if c != "event_time"], "reject_reason")


def ingested_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rejected rows written by :func:`ingest_shop_events`, with their reason."""
    return _ingested(spark, out_dir, writers.REJECTED)


def dedupe_shop_events(raw: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamRun:
    """Write each distinct clean event once, however much later a copy arrives.

    The set of rows already seen lives in the state store (all nine columns,
    NULL equal to NULL); the Parquet file sink commits each batch once.
    """
    spark = raw.sparkSession
    distinct = load_shop_events(raw).dropDuplicates(schemas.SHOP_EVENT_COLUMNS)
    query = _start(distinct, checkpoint, available_now, sink_path=out_dir)
    return StreamRun(query, lambda: spark.read.schema(schemas.SHOP_EVENTS).parquet(out_dir))


# ---------------------------------------------------------------- running counters

def category_stats(raw_actions: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamRun:
    """Per-category click, order and payment counts kept current as actions arrive.

    The counts are a streaming aggregate; each batch stores the full table,
    which holds one row per category and does not grow with the data.
    """
    spark = raw_actions.sparkSession
    counts = categories.category_stats(load_visit_actions(raw_actions))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/{BATCH}={batch_id}")

    def result() -> DataFrame:
        schema = T.StructType([T.StructField("category_id", T.StringType()),
                               *[T.StructField(c, T.LongType()) for c in categories.STAT_COLUMNS[1:]]])
        snaps = _batches(spark, out_dir, schema)
        last = snaps.agg(F.max(BATCH)).scalar()
        return snaps.where(F.col(BATCH) == last).select(*categories.STAT_COLUMNS)

    return StreamRun(_start(counts, checkpoint, available_now, handle, mode="complete"), result)


# The stateful steps keep their keys in groups, so a batch makes one Python call
# for each group it touches, however many sessions or shoppers those hold.
STATE_GROUPS = 2048
_GROUP = "state_group"
_GROUP_STATE = "held binary"


def _state_group(key: str) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(STATE_GROUPS)).alias(_GROUP)


def _fold_group(batches, state, key, fold):
    """Fold a batch's rows of one group of keys into its state.

    ``fold`` sums up rows, and also rows that it has summed up before. Returns
    those of the keys that the batch touched, as they were and as they are.
    """
    import pandas as pd
    import pyarrow as pa

    fresh = fold(pd.concat([fold(pdf) for pdf in batches]))
    held = pa.deserialize_pandas(bytes(state.get[0])) if state.exists else fresh.iloc[:0]
    after = fold(pd.concat([held, fresh]))
    state.update((pa.serialize_pandas(after, preserve_index=False).to_pybytes(),))
    touched = fresh[key].unique()
    return held[held[key].isin(touched)], after[after[key].isin(touched)]


# What the stateful step emits for each session a batch touched: its
# measures before (NULL for a new session) and after the batch.
_SESSION_CHANGE = "session_id string, old_length long, old_steps long, new_length long, new_steps long"
# Rows without a time start after every time and end before it.
_NO_START, _NO_END = (1 << 62), -(1 << 62)


def _session_changes(key, batches, state):
    """Fold a batch's rows of a group of sessions into its state; emit old and new measures of those it touched."""
    def fold(rows):
        return rows.groupby(["session_id", "has_page", "page_id"], as_index=False, sort=False).agg(
            {"start": "min", "end": "max"})

    def measures(rows, prefix):
        found = rows.groupby("session_id").agg({"start": "min", "end": "max", "has_page": "sum"})
        length = (found["end"] - found["start"]).where(found["end"] >= found["start"], 0)
        return found.assign(length=length, steps=found["has_page"])[["length", "steps"]].astype("Int64").add_prefix(prefix)

    old, new = _fold_group(batches, state, "session_id", fold)
    yield measures(new, "new_").join(measures(old, "old_")).reset_index()[
        ["session_id", "old_length", "old_steps", "new_length", "new_steps"]]


def _histogram_delta(changes: DataFrame) -> DataFrame:
    """Change of the sixteen histogram counts caused by a batch of session changes."""
    def bucket(c: str, lo: int, hi: int | None) -> F.Column:
        col = F.col(c)
        cond = col >= F.lit(lo)
        if hi is not None:
            cond = cond & (col <= F.lit(hi))
        return F.coalesce(cond, F.lit(False)).cast("bigint")

    cols = [F.sum(F.col("old_length").isNull().cast("bigint")).alias("session_count")]
    cols += [F.sum(bucket("new_length", lo, hi) - bucket("old_length", lo, hi)).alias(f"visit_length_{n}")
             for n, lo, hi in sessions.DURATION_BUCKETS]
    cols += [F.sum(bucket("new_steps", lo, hi) - bucket("old_steps", lo, hi)).alias(f"step_length_{n}")
             for n, lo, hi in sessions.STEP_BUCKETS]
    return changes.agg(*cols)


def _previous_snapshot(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The snapshot stored by the batch before ``batch_id`` (empty before the first).

    Batches are numbered without gaps and each stores its snapshot before the next starts.
    """
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{BATCH}={batch_id - 1}")


def session_stats(raw_actions: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamRun:
    """The session histogram kept current as actions arrive, late rows extending their sessions.

    Per-session pages with their first and last time live in the state store
    (a stateful ``applyInPandasWithState`` step keyed by groups of sessions). Each batch
    emits the old and new measures of the sessions it touched; the stored
    histogram, sixteen numbers, is the previous one plus this batch's change,
    written under the batch id so a replayed batch rewrites the same snapshot.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    spark = raw_actions.sparkSession
    time = F.unix_seconds("action_time")
    rows = load_visit_actions(raw_actions).where(F.col("session_id").isNotNull()).select(
        _state_group("session_id"), "session_id", F.col("page_id").isNotNull().cast("bigint").alias("has_page"),
        F.coalesce("page_id", F.lit(0)).cast("bigint").alias("page_id"),
        F.coalesce(time, F.lit(_NO_START)).alias("start"), F.coalesce(time, F.lit(_NO_END)).alias("end"))
    changes = rows.groupBy(_GROUP).applyInPandasWithState(
        _session_changes, _SESSION_CHANGE, _GROUP_STATE, "update", GroupStateTimeout.NoTimeout)
    stats_dir = f"{out_dir}/stats"
    stats_schema = T.StructType([T.StructField(c, T.LongType()) for c in sessions.STATS_COLUMNS])

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = _previous_snapshot(spark, stats_dir, stats_schema, batch_id)
        both = previous.unionByName(_histogram_delta(batch))
        total = both.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in sessions.STATS_COLUMNS])
        total.coalesce(1).write.mode("overwrite").parquet(f"{stats_dir}/{BATCH}={batch_id}")

    def current() -> DataFrame:
        snaps = _batches(spark, stats_dir, stats_schema)
        last = snaps.agg(F.max(BATCH)).scalar()
        latest = snaps.where(F.col(BATCH) == last).select(*sessions.STATS_COLUMNS)
        # Before any batch the histogram is one row of zeros.
        zeros = spark.createDataFrame([tuple(0 for _ in sessions.STATS_COLUMNS)], stats_schema)
        return latest.unionByName(zeros).agg(
            *[F.max(c).cast("bigint").alias(c) for c in sessions.STATS_COLUMNS])

    return StreamRun(_start(changes, checkpoint, available_now, handle, mode="update"), current)


_DAY_KEY = "day_key"


def _recount_days(updates: DataFrame, batch_id: int, out_dir: str, summary: Callable[[DataFrame], DataFrame],
                  ahead: int = 0) -> None:
    """Log a batch's updates by UTC day, and summarise the days it touched again from the whole log.

    ``updates`` has a ``day_key`` (days since 1970) and a ``user_id``;
    ``summary`` turns logged updates into result rows with their
    ``day_key``. A day's results may depend on updates of up to ``ahead`` days
    after it. A batch that runs again replaces its own part of the log.
    """
    spark = updates.sparkSession
    keyed = updates.withColumn(BATCH, F.lit(batch_id).cast("bigint")).persist()
    # Shoppers of a day are dealt over a few tasks.
    (keyed.repartition(_DAY_KEY, F.pmod(F.hash("user_id"), F.lit(DAY_FILES))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(_DAY_KEY, BATCH).parquet(f"{out_dir}/updates"))
    touched = [r[_DAY_KEY] for r in keyed.select(_DAY_KEY).distinct().collect()]  # one for each day
    keyed.unpersist()
    if touched:
        log = spark.read.schema(keyed.schema).option("basePath", f"{out_dir}/updates").parquet(f"{out_dir}/updates")
        again = {day - k for day in touched for k in range(ahead + 1)}
        results = summary(log.where(F.col(_DAY_KEY).isin({day + k for day in again for k in range(ahead + 1)})))
        (results.where(F.col(_DAY_KEY).isin(again)).repartition(_DAY_KEY).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(_DAY_KEY).parquet(f"{out_dir}/days"))


def _counted_days(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The result rows of all days."""
    wanted = T.StructType.fromDDL(schema)
    if not _is_dir(spark, f"{out_dir}/days"):
        return spark.createDataFrame([], wanted)
    full = T.StructType([*wanted.fields, T.StructField(_DAY_KEY, T.LongType())])
    return spark.read.schema(full).option("basePath", f"{out_dir}/days").parquet(f"{out_dir}/days").select(*wanted.names)


def _day_key(time: str) -> F.Column:
    return F.floor(F.unix_seconds(time) / F.lit(86400)).cast("bigint").alias(_DAY_KEY)


def hourly_active_users(raw: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamRun:
    """Events and distinct shoppers per UTC hour, updated as late rows arrive.

    Every row counts in its hour, however late it arrives. Each batch appends
    its own counts per (hour, shopper) to a log partitioned by UTC day, sums up
    only the days it touched from that log, and replaces those days in the
    result table. The stream itself keeps no state, and a batch that runs again
    replaces its own part of the log.
    """
    spark = raw.sparkSession
    rows = load_shop_events(raw).select(F.date_trunc("hour", "event_time").alias("hour_start"), "user_id")

    def per_hour(log: DataFrame) -> DataFrame:
        summed = log.groupBy(_DAY_KEY, "hour_start", "user_id").agg(F.sum("events").alias("events"))
        return summed.groupBy(_DAY_KEY, "hour_start").agg(F.sum("events").alias("events"),
                                                          F.count("user_id").alias("active_users"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(_day_key("hour_start"), "hour_start", "user_id").agg(F.count(F.lit(1)).alias("events"))
        _recount_days(counts, batch_id, out_dir, per_hour)

    return StreamRun(_start(rows, checkpoint, available_now, handle), lambda: _counted_days(
        spark, out_dir, "hour_start timestamp, events bigint, active_users bigint"))


def daily_active_users(raw: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamRun:
    """Distinct shoppers, distinct buyers and exact revenue per UTC day, updated as late rows arrive.

    Works like :func:`hourly_active_users`, with one logged row for each day
    and shopper of a batch.
    """
    spark = raw.sparkSession
    bought = F.coalesce(F.col("event_type") == F.lit("purchase"), F.lit(False))
    rows = load_shop_events(raw).select("event_time", "user_id", bought.alias("bought"),
                                        F.when(bought, exact_money("price")).alias("spent"))

    def per_day(log: DataFrame) -> DataFrame:
        shoppers = log.groupBy(_DAY_KEY, "user_id").agg(F.bool_or("bought").alias("bought"), F.sum("spent").alias("spent"))
        return shoppers.groupBy(_DAY_KEY).agg(
            F.count("user_id").alias("active_users"), F.count_if("bought").alias("buyers"),
            F.coalesce(F.sum("spent"), F.lit(0)).cast("double").alias("revenue")).select(
            F.date_from_unix_date(F.col(_DAY_KEY).cast("int")).alias("day"), "active_users", "buyers", "revenue", _DAY_KEY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        shoppers = batch.groupBy(_day_key("event_time"), "user_id").agg(
            F.bool_or("bought").alias("bought"), F.sum("spent").alias("spent"))
        _recount_days(shoppers, batch_id, out_dir, per_day)

    return StreamRun(_start(rows, checkpoint, available_now, handle), lambda: _counted_days(
        spark, out_dir, "day date, active_users bigint, buyers bigint, revenue double"))


def cart_outcomes(raw: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamRun:
    """Every cart with the first purchase of its category within 24 hours, corrected when late rows arrive.

    Carts and purchases come in one stream in any order. Works like
    :func:`hourly_active_users`: a batch logs the seconds in which a shopper
    put something of a category in the cart or bought it, then matches the
    carts of the days it touched, and of the days before them, once more.
    """
    spark = raw.sparkSession
    rows = load_shop_events(raw).where(F.col("event_type").isin("cart", "purchase")).select(
        "user_id", folded_category().alias("category"), "event_time", "event_type")
    key = ["user_id", "category"]

    def outcomes(log: DataFrame) -> DataFrame:
        seconds = log.groupBy(_DAY_KEY, *key, "event_time").agg(F.bool_or("carted").alias("carted"), F.bool_or("bought").alias("bought"))
        # Read backwards, the last purchase seen is the next one in time.
        onwards = Window.partitionBy(*key).orderBy(F.desc("event_time"))
        bought = F.last(F.when(F.col("bought"), F.col("event_time")), ignorenulls=True).over(onwards)
        in_time = F.unix_seconds("bought_at") - F.unix_seconds("event_time") <= CART_SECONDS
        return seconds.withColumn("bought_at", bought).where("carted").select(
            *key, F.col("event_time").alias("cart_time"), F.when(in_time, F.col("bought_at")).alias("purchase_time"), _DAY_KEY)

    def handle(batch: DataFrame, batch_id: int) -> None:
        seconds = batch.groupBy(_day_key("event_time"), *key, "event_time").agg(
            F.bool_or(F.col("event_type") == "cart").alias("carted"), F.bool_or(F.col("event_type") == "purchase").alias("bought"))
        _recount_days(seconds, batch_id, out_dir, outcomes, ahead=1)

    return StreamRun(_start(rows, checkpoint, available_now, handle), lambda: _counted_days(
        spark, out_dir, "user_id bigint, category string, cart_time timestamp, purchase_time timestamp"))


# What a shopper's tier follows from: event counts and purchase spend in cents.
_SHOPPER_SUMS = ("views", "carts", "purchases", "cents")
_SHOPPER_CHANGE = ("user_id long, old_views long, old_carts long, old_purchases long, old_cents long, "
                   "new_views long, new_carts long, new_purchases long, new_cents long")
_TIER_SNAPSHOT = T.StructType([T.StructField("user_level", T.StringType()), T.StructField("users", T.LongType()),
                               T.StructField("cents", T.LongType())])


def _shopper_changes(key, batches, state):
    """Fold a batch's events of a group of shoppers into its state; emit old and new features of those it touched."""
    def fold(rows):
        return rows.groupby("user_id", as_index=False, sort=False)[list(_SHOPPER_SUMS)].sum()

    old, new = (rows.set_index("user_id").astype("Int64") for rows in _fold_group(batches, state, "user_id", fold))
    yield new.add_prefix("new_").join(old.add_prefix("old_")).reset_index()[
        ["user_id", *[f"old_{c}" for c in _SHOPPER_SUMS], *[f"new_{c}" for c in _SHOPPER_SUMS]]]


def _tier_delta(changes: DataFrame) -> DataFrame:
    """Per tier: shoppers arriving (+1, their spend) and leaving (-1, their old spend) in a batch."""
    def side(prefix: str, sign: int) -> DataFrame:
        rows = changes.select(
            F.col(f"{prefix}_views").alias("views"), F.col(f"{prefix}_carts").alias("carts"),
            F.col(f"{prefix}_purchases").alias("purchases"),
            (F.col(f"{prefix}_cents") / F.lit(100.0)).alias("total_spend"), F.col(f"{prefix}_cents").alias("c"))
        if prefix == "old":
            rows = rows.where(F.col("views").isNotNull())
        return rows.select(tiers.tier_of().alias("user_level"), F.lit(sign).cast("bigint").alias("users"),
                           (F.col("c") * F.lit(sign)).cast("bigint").alias("cents"))

    return side("new", 1).unionByName(side("old", -1))


def tier_stats(raw: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamRun:
    """Shopper tier counts and mean spend kept current; a shopper counts only in their latest tier.

    Per-shopper features live in the state store (a stateful
    ``applyInPandasWithState`` step keyed by groups of shoppers); each batch moves the
    shoppers it touched from their old tier to their new one, so the stored
    per-tier counts and exact spend (in cents) change by deltas only.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    spark = raw.sparkSession
    purchase = F.coalesce(F.col("event_type") == F.lit("purchase"), F.lit(False))
    cents = F.when(purchase, (exact_money("price") * F.lit(100)).cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    kinds = [F.coalesce(F.col("event_type") == F.lit(kind), F.lit(False)).cast("bigint").alias(f"{kind}s")
             for kind in ("view", "cart", "purchase")]
    rows = load_shop_events(raw).where(F.col("user_id").isNotNull()).select(
        _state_group("user_id"), "user_id", *kinds, F.coalesce(cents, F.lit(0)).cast("bigint").alias("cents"))
    changes = rows.groupBy(_GROUP).applyInPandasWithState(
        _shopper_changes, _SHOPPER_CHANGE, _GROUP_STATE, "update", GroupStateTimeout.NoTimeout)
    snap_dir = f"{out_dir}/tiers"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read for the old and for the new tier; the stateful step must run once
        previous = _previous_snapshot(spark, snap_dir, _TIER_SNAPSHOT, batch_id)
        total = (previous.unionByName(_tier_delta(batch)).groupBy("user_level")
                 .agg(F.sum("users").cast("bigint").alias("users"), F.sum("cents").cast("bigint").alias("cents")))
        total.coalesce(1).write.mode("overwrite").parquet(f"{snap_dir}/{BATCH}={batch_id}")
        batch.unpersist()

    def current() -> DataFrame:
        snaps = _batches(spark, snap_dir, _TIER_SNAPSHOT)
        last = snaps.agg(F.max(BATCH)).scalar()
        latest = snaps.where((F.col(BATCH) == last) & (F.col("users") > 0))
        # Rounded half up once, from exact cents.
        mean = F.floor((F.col("cents").cast("decimal(36,0)") * 2 + F.col("users")) / (F.col("users") * 2)) / F.lit(100)
        return (latest.select("user_level", F.col("users").alias("user_count"),
                              mean.cast("double").alias("avg_spend"))
                .orderBy(F.col("user_count").desc(), F.col("user_level").asc()))

    return StreamRun(_start(changes, checkpoint, available_now, handle, mode="update"), current)


# ---------------------------------------------------------------------------
# DuckDB twins of the streams' final results once the whole input has
# arrived, over the clean shop events ``events``; used by the tests.

DEDUPE_STREAM_SQL = "SELECT DISTINCT * FROM events"

HOURLY_ACTIVE_USERS_SQL = """SELECT date_trunc('hour', event_time) AS hour_start, count(*)::BIGINT AS events,
       count(DISTINCT user_id)::BIGINT AS active_users
FROM events GROUP BY 1"""

DAILY_ACTIVE_USERS_SQL = "SELECT day, active_users, buyers, revenue FROM ({daily}) d"

CART_OUTCOMES_SQL = """WITH e AS (
  SELECT DISTINCT user_id, coalesce(category_code, CAST(abs(coalesce(category_id, 0) % 50) + 1 AS VARCHAR)) AS category,
         event_time, event_type FROM events)
SELECT c.user_id, c.category, c.event_time AS cart_time, min(p.event_time) AS purchase_time
FROM e c LEFT JOIN e p ON p.event_type = 'purchase' AND p.user_id = c.user_id AND p.category = c.category
  AND p.event_time >= c.event_time AND p.event_time <= c.event_time + INTERVAL 24 HOUR
WHERE c.event_type = 'cart' GROUP BY ALL"""
