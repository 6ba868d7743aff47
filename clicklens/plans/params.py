"""Task parameters: from each task's JSON text to typed settings.

Parsing is a Spark projection over the task table (``get_json_object``
returns every scalar as text, whether it was written as a number or a
string), so the same rules apply to one task or to a whole table of them.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.text import clean_text, split_id_list
from clicklens.functions.time import parse_date

TASK_TYPES = ["SESSION", "TOP10", "RANDOM", "PROFILE", "ASSOCIATION"]
FALLBACK_TYPE = "SESSION"
DEFAULT_MIN_AGE = 0
DEFAULT_MAX_AGE = 999
DEFAULT_EXTRACT_NUMBER = 100
DEFAULT_MIN_SUPPORT = 0.01
DEFAULT_MIN_CONFIDENCE = 0.3

PARAM_COLUMNS = [
    "task_id", "run_as", "start_date", "end_date", "min_age", "max_age", "sex", "professions", "cities",
    "keywords", "category_ids", "page_flow", "extract_number", "min_support", "min_confidence",
]


def _field(name: str) -> F.Column:
    return F.get_json_object(F.col("task_param"), f"$.{name}")


def _whole_number(name: str, default: int) -> F.Column:
    return F.coalesce(clean_text(_field(name)).try_cast("int"), F.lit(default))


def _fraction(name: str, default: float) -> F.Column:
    return F.coalesce(clean_text(_field(name)).try_cast("double"), F.lit(default))


def parse_task_params(tasks: DataFrame) -> DataFrame:
    """One row of typed settings per task, defaults applied for missing, blank or bad values."""
    run_as = F.when(F.col("task_type").isin(*TASK_TYPES), F.col("task_type")).otherwise(F.lit(FALLBACK_TYPE))
    flow = F.transform(split_id_list(_field("targetPageFlow")), lambda x: x.try_cast("bigint"))
    return tasks.select(
        F.col("task_id"),
        run_as.alias("run_as"),
        parse_date(_field("startDate")).alias("start_date"),
        parse_date(_field("endDate")).alias("end_date"),
        _whole_number("minAge", DEFAULT_MIN_AGE).alias("min_age"),
        _whole_number("maxAge", DEFAULT_MAX_AGE).alias("max_age"),
        clean_text(_field("sex")).alias("sex"),
        split_id_list(_field("professions")).alias("professions"),
        split_id_list(_field("cities")).alias("cities"),
        split_id_list(_field("keywords")).alias("keywords"),
        split_id_list(_field("categoryIds")).alias("category_ids"),
        flow.alias("page_flow"),
        _whole_number("extractNumber", DEFAULT_EXTRACT_NUMBER).alias("extract_number"),
        _fraction("minSupport", DEFAULT_MIN_SUPPORT).alias("min_support"),
        _fraction("minConfidence", DEFAULT_MIN_CONFIDENCE).alias("min_confidence"),
    )


@dataclass(frozen=True)
class TaskSettings:
    """Typed settings of one task, as the task runners consume them."""

    task_id: int
    run_as: str = FALLBACK_TYPE
    start_date: date | None = None
    end_date: date | None = None
    min_age: int = DEFAULT_MIN_AGE
    max_age: int = DEFAULT_MAX_AGE
    sex: str | None = None
    professions: list[str] = field(default_factory=list)
    cities: list[str] = field(default_factory=list)
    keywords: list[str] = field(default_factory=list)
    category_ids: list[str] = field(default_factory=list)
    page_flow: list[int | None] = field(default_factory=list)
    extract_number: int = DEFAULT_EXTRACT_NUMBER
    min_support: float = DEFAULT_MIN_SUPPORT
    min_confidence: float = DEFAULT_MIN_CONFIDENCE

    @classmethod
    def from_row(cls, row) -> "TaskSettings":
        d = row.asDict()
        return cls(**{k: (list(v) if isinstance(v, list) else v) for k, v in d.items() if k in PARAM_COLUMNS})


def task_settings(tasks: DataFrame, task_id: int) -> TaskSettings:
    """Settings of one task. The task table is small control data; one row reaches the driver."""
    rows = parse_task_params(tasks.where(F.col("task_id") == F.lit(task_id))).take(1)
    if not rows:
        raise KeyError(f"no task {task_id}")
    return TaskSettings.from_row(rows[0])


# ---------------------------------------------------------------------------
# DuckDB twin of the parameter parsing, over the raw ``analysis_tasks`` table;
# used by the tests as an independent oracle.

def _sql_field(name: str) -> str:
    from clicklens.sources.loaders import sql_clean

    return sql_clean(f"json_extract_string(task_param, '$.{name}')")


def _sql_whole(name: str, default: int) -> str:
    f = _sql_field(name)
    return f"coalesce(CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS INTEGER) END, {default})"


def _sql_list(name: str) -> str:
    from clicklens.sources.loaders import sql_split_ids

    return sql_split_ids(f"json_extract_string(task_param, '$.{name}')")


PARSE_TASK_PARAMS_SQL = f"""SELECT task_id,
  CASE WHEN task_type IN ('SESSION', 'TOP10', 'RANDOM', 'PROFILE', 'ASSOCIATION') THEN task_type ELSE 'SESSION' END
    AS run_as,
  CAST(try_strptime({_sql_field('startDate')}, '%Y-%m-%d') AS DATE) AS start_date,
  CAST(try_strptime({_sql_field('endDate')}, '%Y-%m-%d') AS DATE) AS end_date,
  {_sql_whole('minAge', DEFAULT_MIN_AGE)} AS min_age,
  {_sql_whole('maxAge', DEFAULT_MAX_AGE)} AS max_age,
  {_sql_field('sex')} AS sex,
  {_sql_list('professions')} AS professions,
  {_sql_list('cities')} AS cities,
  {_sql_list('keywords')} AS keywords,
  {_sql_list('categoryIds')} AS category_ids,
  list_transform({_sql_list('targetPageFlow')},
                 lambda e: CASE WHEN regexp_full_match(e, '[+-]?[0-9]+') THEN TRY_CAST(e AS BIGINT) END) AS page_flow,
  {_sql_whole('extractNumber', DEFAULT_EXTRACT_NUMBER)} AS extract_number,
  coalesce(TRY_CAST({_sql_field('minSupport')} AS DOUBLE), {DEFAULT_MIN_SUPPORT}) AS min_support,
  coalesce(TRY_CAST({_sql_field('minConfidence')} AS DOUBLE), {DEFAULT_MIN_CONFIDENCE}) AS min_confidence
FROM analysis_tasks"""
