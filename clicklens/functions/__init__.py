"""Column expressions shared by the operators.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so the expressions stay inside whole-stage code generation and
never call back into Python.
"""

from clicklens.functions.text import clean_text, split_id_list, split_long_list, normalized
from clicklens.functions.time import (
    parse_utc_timestamp,
    parse_date,
    utc_day,
    utc_hour_of_day,
    utc_hour_start,
    seconds_between,
)
from clicklens.functions.category import folded_category, product_slot, city_slot
from clicklens.functions.numeric import exact_money, round_half_up, safe_ratio

__all__ = [
    "clean_text",
    "split_id_list",
    "split_long_list",
    "normalized",
    "parse_utc_timestamp",
    "parse_date",
    "utc_day",
    "utc_hour_of_day",
    "utc_hour_start",
    "seconds_between",
    "folded_category",
    "product_slot",
    "city_slot",
    "exact_money",
    "round_half_up",
    "safe_ratio",
]
