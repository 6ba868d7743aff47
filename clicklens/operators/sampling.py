"""Reproducible session sampling and the summaries and details of sampled sessions.

Sessions are ranked by a seeded md5 of their id, so a sample is a uniform
choice that depends only on the data and the seed, never on partitioning,
file order or the number of tasks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.operators.sessions import filter_dates

DETAIL_COLUMNS = [
    "user_id", "session_id", "page_id", "action_time", "search_keyword", "click_category_id",
    "click_product_id", "order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids",
]

# Largest sample whose id list is shipped to every task by broadcast; larger
# samples use a shuffled semi join instead.
BROADCAST_SAMPLE_LIMIT = 100_000


def sample_rank_key(session: F.Column | str, seed: int = 42) -> F.Column:
    """Seeded md5 hex digest of the session id; ordering by it shuffles ids uniformly."""
    s = F.col(session) if isinstance(session, str) else session
    return F.md5(F.concat(F.lit(f"{seed}:"), s))


def sample_sessions(actions: DataFrame, n: int = 100, start: date | str | None = None,
                    end: date | str | None = None, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, candidates)`` distinct sessions with a row dated in the range.

    Candidates are distinct non-NULL session ids; the ``n`` with the smallest
    seeded md5 (ties by id) are kept. ``orderBy`` + ``limit`` plans as a
    per-task top-n, so no task ever holds more than ``n`` ids.
    """
    dated = filter_dates(actions.where(F.col("session_id").isNotNull()), start, end)
    candidates = dated.select("session_id").distinct()
    keyed = candidates.withColumn("_k", sample_rank_key("session_id", seed))
    return keyed.orderBy("_k", "session_id").limit(max(int(n), 0)).select("session_id")


def _restrict(actions: DataFrame, session_ids: DataFrame, n: int | None) -> DataFrame:
    ids = session_ids.select("session_id")
    if n is not None and n <= BROADCAST_SAMPLE_LIMIT:
        # The sample holds at most n ids, checked against the broadcast limit.
        ids = F.broadcast(ids)
    return actions.join(ids, "session_id", "left_semi")


def session_summaries(actions: DataFrame, session_ids: DataFrame, n: int | None = None) -> DataFrame:
    """Per chosen session: start, end, distinct keywords and distinct clicked categories.

    Lists are sorted by code point and comma-joined, ``''`` when empty; all
    rows of the session count, whatever their date.
    """
    rows = _restrict(actions, session_ids, n)

    def joined_set(c: str) -> F.Column:
        return F.array_join(F.array_sort(F.collect_set(c)), ",")

    return rows.groupBy("session_id").agg(
        F.min("action_time").alias("start_time"),
        F.max("action_time").alias("end_time"),
        joined_set("search_keyword").alias("search_keywords"),
        joined_set("click_category_id").alias("click_category_ids"),
    )


def session_details(actions: DataFrame, session_ids: DataFrame, n: int | None = None) -> DataFrame:
    """Every action of the chosen sessions, repeats included, without date and city."""
    return _restrict(actions, session_ids, n).select(*DETAIL_COLUMNS)


def session_audit(actions: DataFrame, n: int = 100, start: date | str | None = None,
                  end: date | str | None = None, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """One deterministic sample feeding both the summaries and the details.

    The sample ids are a pure function of the data and the seed, so both
    outputs always name the same sessions, however often they are computed.
    """
    chosen = sample_sessions(actions, n, start, end, seed)
    return session_summaries(actions, chosen, n), session_details(actions, chosen, n)
