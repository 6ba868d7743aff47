"""Page paths: transitions, page and hop session counts, conversion along a flow.

Each session's rows in time order supply the previous page (and the one
before it, for three-page paths), computed so that very long sessions are
split across tasks. Every metric over a flow is then one de-duplication and
one small aggregate over the rows that touch the flow, so the plan does not
grow with the flow's length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.operators.ordering import session_lags

TOP_PATHS = 20

CONVERSION_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("page_flow", T.StringType()),
    T.StructField("convert_rate", T.DoubleType()),
])


def _order_cols(tiebreak: str = "page_id") -> tuple[str, ...]:
    return ("action_time",) if tiebreak == "action_time" else ("action_time", tiebreak)


def _path_rows(actions: DataFrame) -> DataFrame:
    return actions.where(F.col("session_id").isNotNull() & F.col("page_id").isNotNull()
                         & F.col("action_time").isNotNull())


def page_transitions(actions: DataFrame, tiebreak: str = "page_id") -> DataFrame:
    """Each page visit with the page visited just before it in the same session.

    Rows need a session, a page and a time. Ties in time are broken by
    ``tiebreak``; repeated rows stay, so a copy follows its original. The
    previous page comes from :func:`~clicklens.operators.ordering.session_lags`,
    which splits very long sessions across tasks.
    """
    rows = _path_rows(actions).select("session_id", "action_time", "page_id")
    lagged = session_lags(rows, "page_id", 1, order=_order_cols(tiebreak))
    return lagged.select("session_id", "action_time", "page_id", F.col("lag_1").alias("prev_page"))


def page_sessions(actions: DataFrame) -> DataFrame:
    """Distinct sessions that visited each page (rows with a session, page and time)."""
    return (_path_rows(actions).groupBy("page_id")
            .agg(F.countDistinct("session_id").cast("bigint").alias("sessions")))


def hop_sessions(actions: DataFrame, tiebreak: str = "page_id") -> DataFrame:
    """Distinct sessions in which page ``page_id`` directly follows ``prev_page``."""
    t = page_transitions(actions, tiebreak).where(F.col("prev_page").isNotNull())
    return t.groupBy("prev_page", "page_id").agg(F.countDistinct("session_id").cast("bigint").alias("sessions"))


def flow_pairs(flow: Sequence[int | None]) -> list[tuple[int, int, int]]:
    """Adjacent pairs of a flow as (position, A, B); a repeated pair keeps its first position.

    A NULL (unreadable) page drops both pairs it belongs to.
    """
    seen: dict[tuple[int, int], int] = {}
    for i in range(len(flow) - 1):
        a, b = flow[i], flow[i + 1]
        if a is None or b is None:
            continue
        seen.setdefault((int(a), int(b)), i + 1)
    return sorted(((pos, a, b) for (a, b), pos in seen.items()))


def _flow_marks(transitions: DataFrame, pairs: list[tuple[int, int, int]]) -> DataFrame:
    """One mark per (flow position, kind, session): the session visited A or hopped A to B.

    Each transition looks up, in two small literal maps, the flow positions
    whose source page is its page (a visit of A) and whose pair is its
    (previous page, page) hop; only rows that touch the flow survive.
    """
    by_source: dict[int, list[int]] = {}
    by_hop: dict[str, list[int]] = {}
    for pos, a, b in pairs:
        by_source.setdefault(a, []).append(pos)
        by_hop.setdefault(f"{a}_{b}", []).append(pos)

    def literal_map(d: dict) -> F.Column:
        return F.create_map(*[x for k, v in sorted(d.items()) for x in (F.lit(k), F.array(*[F.lit(p) for p in v]))])

    no_positions = F.array().cast("array<int>")
    hop_key = F.concat_ws("_", F.col("prev_page").cast("string"), F.col("page_id").cast("string"))
    visit_pos = F.coalesce(F.element_at(literal_map(by_source), F.col("page_id")), no_positions)
    hop_pos = F.when(F.col("prev_page").isNotNull(),
                     F.coalesce(F.element_at(literal_map(by_hop), hop_key), no_positions)).otherwise(no_positions)
    marks = F.concat(F.transform(visit_pos, lambda p: F.struct(p.alias("position"), F.lit(False).alias("hop"))),
                     F.transform(hop_pos, lambda p: F.struct(p.alias("position"), F.lit(True).alias("hop"))))
    relevant = transitions.where(F.col("page_id").isin(*sorted(by_source)) | F.col("prev_page").isin(*sorted(by_source)))
    return relevant.select("session_id", F.inline(marks))


def _rates(marks: DataFrame, pairs: list[tuple[int, int, int]], session_groups: DataFrame | None = None,
           group_cols: Sequence[str] = ()) -> DataFrame:
    """Rates per flow position from distinct session marks: hop sessions over visit sessions.

    Marks are de-duplicated per (position, kind, session) with map-side
    combining, so a session with many rows adds at most one row per task.
    ``session_groups`` (one row per session) splits the rates by its
    ``group_cols``; it is joined onto the de-duplicated marks, not onto the
    rows. A hop of A to B implies a visit of A, so every position with marks
    has visits.
    """
    flows = F.create_map(*[x for pos, a, b in pairs for x in (F.lit(pos), F.lit(f"{a}_{b}"))])
    distinct = marks.select("position", "hop", "session_id").distinct()
    if session_groups is not None:
        distinct = distinct.join(session_groups, "session_id")
    counted = distinct.groupBy(*group_cols, "position").agg(
        F.count_if(~F.col("hop")).alias("visits"), F.count_if(F.col("hop")).alias("hops"))
    return counted.where(F.col("visits") > 0).select(
        *group_cols,
        F.col("position").cast("int"),
        F.element_at(flows, F.col("position")).alias("page_flow"),
        (F.col("hops").cast("double") / F.col("visits").cast("double")).alias("convert_rate"),
    )


def page_conversion(actions: DataFrame, flow: Sequence[int | None], tiebreak: str = "page_id") -> DataFrame:
    """Single-step conversion along a flow: sessions going straight from A to B over sessions on A.

    Hops are independent (not a funnel) and count sessions, not visits. No
    row when no session visited A; 0.0 when none stepped on to B.
    """
    pairs = flow_pairs(flow)
    if not pairs:
        return actions.sparkSession.createDataFrame([], CONVERSION_SCHEMA)
    marks = _flow_marks(page_transitions(actions, tiebreak), pairs)
    return _rates(marks, pairs).select("position", "page_flow", "convert_rate")


def conversion_by_city(actions: DataFrame, flow: Sequence[int | None], tiebreak: str = "page_id") -> DataFrame:
    """Page conversion per city, each session belonging to the smallest ``city_id`` of its rows.

    The session's city is a per-session aggregate (combined map-side, so a
    long session costs one partial row per task), joined onto the
    de-duplicated flow marks rather than onto every row.
    """
    pairs = flow_pairs(flow)
    schema = T.StructType([T.StructField("city_id", T.LongType()), *CONVERSION_SCHEMA.fields])
    if not pairs:
        return actions.sparkSession.createDataFrame([], schema)
    cities = (actions.where(F.col("session_id").isNotNull())
              .groupBy("session_id").agg(F.min("city_id").alias("city_id")))
    marks = _flow_marks(page_transitions(actions, tiebreak), pairs)
    return _rates(marks, pairs, cities, ["city_id"]).select("city_id", "position", "page_flow", "convert_rate")


def top_page_paths(actions: DataFrame, k: int = TOP_PATHS, tiebreak: str = "page_id") -> DataFrame:
    """The ``k`` most common three-page paths: by sessions, then occurrences, then pages."""
    rows = _path_rows(actions).select("session_id", "action_time", "page_id")
    lagged = session_lags(rows, "page_id", 2, order=_order_cols(tiebreak))
    paths = lagged.select("session_id", F.col("lag_2").alias("page_1"), F.col("lag_1").alias("page_2"),
                          F.col("page_id").alias("page_3")).where(F.col("page_1").isNotNull())
    counted = paths.groupBy("page_1", "page_2", "page_3").agg(
        F.countDistinct("session_id").cast("bigint").alias("sessions"),
        F.count(F.lit(1)).cast("bigint").alias("occurrences"),
    )
    order = [F.col("sessions").desc(), F.col("occurrences").desc(), F.col("page_1").asc(),
             F.col("page_2").asc(), F.col("page_3").asc()]
    top = counted.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "page_1", "page_2", "page_3", "sessions", "occurrences")


def session_paths_by_tier(actions: DataFrame, tiers: DataFrame, k: int = 5,
                          tiebreak: str = "page_id") -> DataFrame:
    """Each value tier's ``k`` most common three-page paths.

    A session belongs to the tier of its smallest non-NULL ``user_id``;
    ``tiers`` has one row per user (``user_id``, ``user_level``). The
    session-to-tier table (one row per session, combined map-side) is
    joined onto the counted (session, path) rows rather than onto every row.
    Paths are ranked within each tier like :func:`top_page_paths`.
    """
    rows = _path_rows(actions).select("session_id", "action_time", "page_id")
    lagged = session_lags(rows, "page_id", 2, order=_order_cols(tiebreak))
    per_session = (lagged.where(F.col("lag_2").isNotNull())
                   .groupBy("session_id", F.col("lag_2").alias("page_1"), F.col("lag_1").alias("page_2"),
                            F.col("page_id").alias("page_3"))
                   .agg(F.count(F.lit(1)).alias("n")))
    owners = (actions.where(F.col("session_id").isNotNull() & F.col("user_id").isNotNull())
              .groupBy("session_id").agg(F.min("user_id").alias("user_id"))
              .join(tiers.select("user_id", "user_level"), "user_id"))
    tiered = per_session.join(owners.select("session_id", "user_level"), "session_id")
    counted = tiered.groupBy("user_level", "page_1", "page_2", "page_3").agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.sum("n").cast("bigint").alias("occurrences"))
    order = [F.col("sessions").desc(), F.col("occurrences").desc(), F.col("page_1").asc(),
             F.col("page_2").asc(), F.col("page_3").asc()]
    ranked = counted.withColumn("rank", F.row_number().over(Window.partitionBy("user_level").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "user_level", F.col("rank").cast("int"), "page_1", "page_2", "page_3", "sessions", "occurrences")


def conversion_report(rates: DataFrame) -> DataFrame:
    """Dashboard view: rates as percentages (half up, 2 places), best and worst hops flagged.

    The rate table holds one row per flow pair, so the unpartitioned window
    that finds the extremes sees only those few rows.
    """
    everything = Window.partitionBy()
    return rates.select(
        F.col("position").cast("int"),
        "page_flow",
        (F.floor(F.col("convert_rate") * F.lit(10000.0) + F.lit(0.5)) / F.lit(100.0)).cast("double")
        .alias("rate_percent"),
        (F.col("convert_rate") == F.max("convert_rate").over(everything)).alias("is_best"),
        (F.col("convert_rate") == F.min("convert_rate").over(everything)).alias("is_worst"),
    )


# ---------------------------------------------------------------------------
# DuckDB twins over a loaded action table named by ``{source}``; used by the
# tests as independent oracles.

PATH_ROWS_SQL = """SELECT * FROM {source}
WHERE session_id IS NOT NULL AND page_id IS NOT NULL AND action_time IS NOT NULL"""

PAGE_TRANSITIONS_SQL = """SELECT session_id, action_time, page_id,
       lag(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS prev_page
FROM ({rows}) r"""

PAGE_SESSIONS_SQL = """SELECT page_id, count(DISTINCT session_id)::BIGINT AS sessions FROM ({rows}) r GROUP BY page_id"""

HOP_SESSIONS_SQL = """SELECT prev_page, page_id, count(DISTINCT session_id)::BIGINT AS sessions
FROM ({transitions}) t WHERE prev_page IS NOT NULL GROUP BY prev_page, page_id"""


def page_conversion_sql(flow, source: str = "actions") -> str:
    """SQL of page conversion along ``flow`` over the action table ``source``."""
    pairs = ", ".join(f"({p}, {a}, {b})" for p, a, b in flow_pairs(flow))
    rows = PATH_ROWS_SQL.format(source=source)
    t = PAGE_TRANSITIONS_SQL.format(rows=rows)
    return f"""WITH t AS ({t}),
pairs(position, a, b) AS (VALUES {pairs}),
v AS (SELECT page_id AS a, count(DISTINCT session_id) AS visits FROM t GROUP BY page_id),
h AS (SELECT prev_page AS a, page_id AS b, count(DISTINCT session_id) AS hops FROM t
      WHERE prev_page IS NOT NULL GROUP BY prev_page, page_id)
SELECT CAST(p.position AS INTEGER) AS position, CAST(p.a AS VARCHAR) || '_' || CAST(p.b AS VARCHAR) AS page_flow,
       CAST(coalesce(h.hops, 0) AS DOUBLE) / v.visits AS convert_rate
FROM pairs p JOIN v ON v.a = p.a LEFT JOIN h ON h.a = p.a AND h.b = p.b"""


def conversion_by_city_sql(flow) -> str:
    """SQL of per-city page conversion along ``flow`` over the loaded action log."""
    pairs = ", ".join(f"({p}, {a}, {b})" for p, a, b in flow_pairs(flow))
    rows = PATH_ROWS_SQL.format(source="actions")
    return f"""WITH c AS (SELECT session_id, min(city_id) AS city_id FROM actions
           WHERE session_id IS NOT NULL GROUP BY session_id),
t AS (
  SELECT r.session_id, r.page_id,
         lag(r.page_id) OVER (PARTITION BY r.session_id ORDER BY r.action_time, r.page_id) AS prev_page,
         c.city_id
  FROM ({rows}) r JOIN c ON c.session_id = r.session_id),
pairs(position, a, b) AS (VALUES {pairs}),
v AS (SELECT city_id, page_id AS a, count(DISTINCT session_id) AS visits FROM t GROUP BY city_id, page_id),
h AS (SELECT city_id, prev_page AS a, page_id AS b, count(DISTINCT session_id) AS hops FROM t
      WHERE prev_page IS NOT NULL GROUP BY city_id, prev_page, page_id)
SELECT v.city_id, CAST(p.position AS INTEGER) AS position,
       CAST(p.a AS VARCHAR) || '_' || CAST(p.b AS VARCHAR) AS page_flow,
       CAST(coalesce(h.hops, 0) AS DOUBLE) / v.visits AS convert_rate
FROM pairs p JOIN v ON v.a = p.a LEFT JOIN h ON h.city_id = v.city_id AND h.a = p.a AND h.b = p.b"""


CONVERSION_REPORT_SQL = """SELECT position, page_flow, floor(convert_rate * 10000.0 + 0.5) / 100.0 AS rate_percent,
       convert_rate = max(convert_rate) OVER () AS is_best, convert_rate = min(convert_rate) OVER () AS is_worst
FROM ({rates}) r"""

TOP_PAGE_PATHS_SQL = """SELECT CAST(row_number() OVER (ORDER BY sessions DESC, occurrences DESC, page_1, page_2, page_3)
                 AS INTEGER) AS rank, page_1, page_2, page_3, sessions, occurrences
FROM (
  SELECT page_1, page_2, page_3, count(DISTINCT session_id)::BIGINT AS sessions, count(*)::BIGINT AS occurrences
  FROM (SELECT session_id,
               lag(page_id, 2) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS page_1,
               lag(page_id, 1) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS page_2,
               page_id AS page_3
        FROM ({rows}) r) p
  WHERE page_1 IS NOT NULL GROUP BY page_1, page_2, page_3) c
ORDER BY rank LIMIT 20"""

SESSION_PATHS_BY_TIER_SQL = """SELECT user_level, rank, page_1, page_2, page_3, sessions, occurrences FROM (
  SELECT user_level, page_1, page_2, page_3, sessions, occurrences,
         CAST(row_number() OVER (PARTITION BY user_level
                                 ORDER BY sessions DESC, occurrences DESC, page_1, page_2, page_3) AS INTEGER) AS rank
  FROM (SELECT o.user_level, p.page_1, p.page_2, p.page_3, count(DISTINCT p.session_id)::BIGINT AS sessions,
               count(*)::BIGINT AS occurrences
        FROM (SELECT session_id,
                     lag(page_id, 2) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS page_1,
                     lag(page_id, 1) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS page_2,
                     page_id AS page_3
              FROM ({rows}) r) p
        JOIN (SELECT s.session_id, t.user_level
              FROM (SELECT session_id, min(user_id) AS user_id FROM actions
                    WHERE session_id IS NOT NULL AND user_id IS NOT NULL GROUP BY session_id) s
              JOIN ({tiers}) t ON t.user_id = s.user_id) o ON o.session_id = p.session_id
        WHERE p.page_1 IS NOT NULL
        GROUP BY o.user_level, p.page_1, p.page_2, p.page_3) c) r
WHERE rank <= 5"""
