"""Erasing shoppers from the loaded tables, as privacy law demands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens import schemas
from clicklens.sources import parts, writers
from clicklens.sources.tables import Tables

SCHEMAS = {"events": writers.SHOP_EVENT_FILE_SCHEMA, "actions": schemas.VISIT_ACTIONS, "users": schemas.USER_PROFILES}
#: Requests that every task gets whole; more are dealt over the tasks.
SENT_WHOLE = 500_000
ERASED = "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint"


class LoadedTables:
    """The loaded tables, written below ``root``: events with those set aside, actions and users.

    An erasure writes a table anew without the erased rows and then deletes
    the copy that held them. Until the new copy is complete the old one stays,
    so a failed erasure loses nothing and can be repeated. Only copies that
    this object wrote are ever deleted. Gather requests: each erasure reads
    and writes all tables once.
    """

    def __init__(self, tables: Tables, root: str):
        self._spark, self._root, self._copies = tables.spark, root, {}
        writers.write_shop_events(tables.raw_shop_events(), self._new_copy("events"))
        writers.write_table(tables.visit_actions(), self._new_copy("actions"))
        writers.write_table(tables.user_profiles(), self._new_copy("users"))

    def _new_copy(self, name: str) -> str:
        self._copies[name] = parts.new_part(f"{self._root}/{name}")
        return self._copies[name]

    def _held(self, name: str) -> DataFrame:
        copy = self._copies[name]
        return self._spark.read.schema(SCHEMAS[name]).option("basePath", copy).parquet(copy)

    def _named(self, name: str) -> DataFrame:
        """Rows of a written table with the ``table_name`` that each belongs to."""
        rejected = F.col(writers.STATUS) == writers.REJECTED if name == "events" else F.lit(False)
        return self._held(name).withColumn("table_name", F.when(rejected, "rejected_events").otherwise(name))

    def _counts(self) -> dict[str, int]:
        names = [self._named(name).select("table_name") for name in self._copies]
        counted = names[0].union(names[1]).union(names[2]).groupBy("table_name").count()
        return dict.fromkeys(("events", "rejected_events", "actions", "users"), 0) | {r[0]: r[1] for r in counted.collect()}

    def read(self, table_name: str) -> DataFrame:
        """One of ``events``, ``rejected_events``, ``actions`` and ``users``, as it is now."""
        return self._named(table_name.removeprefix("rejected_")).where(F.col("table_name") == table_name).drop("table_name")

    def erase(self, requests: DataFrame) -> DataFrame:
        """Remove all rows of the users in ``requests(user_id)``; rows without a user stay.

        Returns one row per table: its rows before, those erased, and its rows afterwards.
        """
        before = self._counts()
        asked = requests.select("user_id").hint("rebalance").persist()
        try:
            # Looked up by hash, as a sort by shopper would hold all rows of a task in memory.
            lookup = asked.hint("broadcast" if asked.count() <= SENT_WHOLE else "shuffle_hash")
            for name, old in list(self._copies.items()):
                kept = self._held(name).join(lookup, "user_id", "left_anti")
                new = parts.new_part(f"{self._root}/{name}")
                writers.write_table(kept, new, [writers.STATUS] if name == "events" else None)
                self._copies[name] = new
                self._delete(old)
        finally:
            asked.unpersist()
        after = self._counts()
        return self._spark.createDataFrame([(t, n, n - after[t], after[t]) for t, n in before.items()], ERASED)

    def _delete(self, copy: str) -> None:
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(copy)
        files = path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration())
        if not files.delete(path, True):
            raise OSError(f"could not delete the old copy {copy}")
