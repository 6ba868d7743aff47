"""Result store: per-task result tables in Parquet with all-or-nothing replacement.

Layout under the store root::

    <table>/task_id=<T>/gen=<G>/part-*.parquet   one folder per written generation
    _commits/record=<R>/                          append-only log: (table, task_id, gen, committed_at)
    _task_status/change=<C>/                      append-only log of task status changes

A task's rows in a table are those of its latest committed generation.
Writing a result first writes a new generation folder and only then appends
its commit record, so a failed write leaves the old rows visible, readers
never see a mix of old and new rows, an empty result replaces the old rows
like any other, and writing the same result twice gives the same content.
Nothing is deleted: superseded generations simply stop being visible.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens import schemas

COMMITS = "_commits"
TASK_STATUS = "_task_status"
SEED_GENERATION = "0000000000000-seed"

_COMMIT_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("task_id", T.LongType()),
    T.StructField("gen", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])

_STATUS_SCHEMA = T.StructType([
    T.StructField("task_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("finish_time", T.TimestampType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("seq", T.StringType()),
])

# Columns (besides task_id) of the result tables the task runners fill.
RESULT_SCHEMAS: dict[str, T.StructType] = {
    "session_aggr_stat": T.StructType([T.StructField(c, T.LongType()) for c in (
        "session_count", "visit_length_1s_3s", "visit_length_4s_6s", "visit_length_7s_9s",
        "visit_length_10s_30s", "visit_length_30s_60s", "visit_length_1m_3m", "visit_length_3m_10m",
        "visit_length_10m_30m", "visit_length_30m", "step_length_1_3", "step_length_4_6", "step_length_7_9",
        "step_length_10_30", "step_length_30_60", "step_length_60")]),
    "top_category_results": T.StructType([f for f in schemas.TOP_CATEGORY_RESULTS.fields if f.name != "task_id"]),
    "page_rate_results": T.StructType([f for f in schemas.PAGE_RATE_RESULTS.fields if f.name != "task_id"]),
    # Where each hop of a task's page rates stands in the task's page flow.
    "page_flow_order": T.StructType([
        T.StructField("position", T.IntegerType()),
        T.StructField("page_flow", T.StringType()),
    ]),
    "session_random_extract": T.StructType([
        T.StructField("session_id", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("search_keywords", T.StringType()),
        T.StructField("click_category_ids", T.StringType()),
    ]),
    "session_detail": T.StructType([f for f in schemas.VISIT_ACTIONS.fields if f.name not in ("date", "city_id")]),
    "user_level_stat": T.StructType([
        T.StructField("user_level", T.StringType()),
        T.StructField("user_count", T.LongType()),
        T.StructField("avg_spend", T.DoubleType()),
    ]),
    "product_association": T.StructType([
        T.StructField("rank", T.IntegerType()),
        T.StructField("antecedent", T.StringType()),
        T.StructField("consequent", T.StringType()),
        T.StructField("support", T.DoubleType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("lift", T.DoubleType()),
    ]),
}


def _generation() -> str:
    """A new generation name; names sort in creation order."""
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"


class ResultStore:
    """Result tables of many tasks under one shared root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ------------------------------------------------------------ layout
    def _table_root(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _gen_path(self, table: str, task_id: int, gen: str) -> str:
        return f"{self._table_root(table)}/task_id={int(task_id)}/gen={gen}"

    def schema(self, table: str) -> T.StructType:
        return RESULT_SCHEMAS[table]

    # ------------------------------------------------------------ commits
    def _append_commits(self, rows: list[tuple[str, int, str]]) -> None:
        # Each record goes to its own folder: concurrent writers never share
        # a staging area, and a record is visible only once fully written.
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        data = [(t, int(k), g, now) for t, k, g in rows]
        self.spark.createDataFrame(data, _COMMIT_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
            f"{self.root}/{COMMITS}/record={_generation()}")

    def _commits(self) -> DataFrame:
        path = f"{self.root}/{COMMITS}"
        if not self._exists(path):
            return self.spark.createDataFrame([], _COMMIT_SCHEMA)
        return self.spark.read.option("basePath", path).parquet(path).select(*_COMMIT_SCHEMA.names)

    def current_generations(self, table: str) -> DataFrame:
        """(task_id, gen) of the latest committed generation of each task in ``table``."""
        commits = self._commits().where(F.col("table") == F.lit(table))
        return commits.groupBy("task_id").agg(F.max("gen").alias("gen"))

    def _current_generation(self, table: str, task_id: int) -> str | None:
        # The commit log is small control data: one row per write.
        row = (self.current_generations(table).where(F.col("task_id") == F.lit(int(task_id)))
               .select("gen").take(1))
        return row[0]["gen"] if row else None

    # ------------------------------------------------------------ writes
    def replace(self, table: str, task_id: int, rows: DataFrame) -> None:
        """Make ``rows`` the task's whole content of ``table`` (stage, then commit)."""
        schema = self.schema(table)
        gen = _generation()
        rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("errorifexists").parquet(
            self._gen_path(table, task_id, gen))
        self._append_commits([(table, task_id, gen)])

    def upsert(self, table: str, task_id: int, rows: DataFrame, keys: list[str]) -> None:
        """Merge ``rows`` into the task's rows by ``keys``: matches are overwritten, new keys added.

        Stored rows without a new counterpart stay. The merge is written as a
        new generation, never over the files it reads.
        """
        current = self.read(table, task_id).drop("task_id")
        cols = [f.name for f in self.schema(table).fields]
        new = rows.select(*cols)
        merged = current.join(new.select(*keys), keys, "left_anti").select(*cols).unionByName(new)
        self.replace(table, task_id, merged)

    def seed(self, table: str, rows: DataFrame) -> None:
        """Load rows of many tasks (with a ``task_id`` column) as their first generation."""
        schema = self.schema(table)
        out = rows.select(F.col("task_id").cast("bigint"),
                          *[F.col(f.name).cast(f.dataType) for f in schema.fields])
        out.withColumn("gen", F.lit(SEED_GENERATION)).write.mode("errorifexists").partitionBy(
            "task_id", "gen").parquet(f"{self._table_root(table)}")
        # The distinct task ids of a result table are control data, one per task.
        task_ids = [r["task_id"] for r in out.select("task_id").distinct().collect()]
        if task_ids:
            self._append_commits([(table, t, SEED_GENERATION) for t in task_ids])

    def holds_results(self) -> bool:
        """Whether anything was ever stored here."""
        return self._exists(f"{self.root}/{COMMITS}")

    # ------------------------------------------------------------ reads
    def read(self, table: str, task_id: int | None = None) -> DataFrame:
        """Current rows of one task (partition-pruned to its generation) or of all tasks."""
        schema = self.schema(table)
        if task_id is not None:
            gen = self._current_generation(table, task_id)
            if gen is None:
                return self.spark.createDataFrame([], T.StructType([T.StructField("task_id", T.LongType()),
                                                                    *schema.fields]))
            df = self.spark.read.schema(schema).parquet(self._gen_path(table, task_id, gen))
            return df.select(F.lit(int(task_id)).cast("bigint").alias("task_id"), *schema.names)
        if not self._exists(self._table_root(table)):
            return self.spark.createDataFrame([], T.StructType([T.StructField("task_id", T.LongType()),
                                                                *schema.fields]))
        full = T.StructType([*schema.fields, T.StructField("task_id", T.LongType()),
                             T.StructField("gen", T.StringType())])
        data = self.spark.read.schema(full).option("basePath", self._table_root(table)).parquet(
            self._table_root(table))
        return data.join(self.current_generations(table), ["task_id", "gen"], "left_semi").select("task_id", *schema.names)

    # ------------------------------------------------------------ task status
    def set_status(self, task_id: int, status: str, finished: bool = False) -> None:
        """Record a task's status change (and its finish time when it ends)."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        seq = _generation()
        row = [(int(task_id), status, now if finished else None, now, seq)]
        self.spark.createDataFrame(row, _STATUS_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
            f"{self.root}/{TASK_STATUS}/change={seq}")

    def tasks(self, base_tasks: DataFrame) -> DataFrame:
        """The task table with every recorded status change applied."""
        path = f"{self.root}/{TASK_STATUS}"
        changes = (self.spark.read.option("basePath", path).parquet(path).select(*_STATUS_SCHEMA.names)
                   if self._exists(path) else None)
        if changes is None:
            return base_tasks
        w = Window.partitionBy("task_id").orderBy(F.col("seq").desc())
        latest = (changes.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
                  .select("task_id", F.col("status").alias("_status"), F.col("finish_time").alias("_finish")))
        joined = base_tasks.join(latest, "task_id", "left")
        return joined.select(
            *[F.coalesce("_status", "status").alias("status") if c == "status"
              else (F.when(F.col("_status").isNotNull() & F.col("_status").isin("FINISHED", "FAILED"),
                           F.col("_finish")).when(F.col("_status").isNotNull(), F.lit(None))
                    .otherwise(F.col("finish_time")).cast("timestamp").alias("finish_time") if c == "finish_time"
                    else F.col(c))
              for c in base_tasks.columns])

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf).exists(p)
