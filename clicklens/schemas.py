"""Declared schemas: the raw layouts as exported and the typed tables the jobs use.

Inputs are always read with these schemas, never inferred, so a malformed
delivery fails loudly or yields NULLs instead of silently changing types.
"""

from pyspark.sql import types as T

# Raw shop events, as the shop exports them (event time is text).
RAW_SHOP_EVENTS = T.StructType([
    T.StructField("event_time", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_session", T.StringType()),
])

# Typed shop events after validation.
SHOP_EVENTS = T.StructType([
    T.StructField("event_time", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_session", T.StringType()),
])

SHOP_EVENT_COLUMNS = [f.name for f in SHOP_EVENTS.fields]

# Raw action log: dates, times and id lists arrive as text.
RAW_VISIT_ACTIONS = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.StringType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.StringType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", T.StringType()),
    T.StructField("order_product_ids", T.StringType()),
    T.StructField("pay_category_ids", T.StringType()),
    T.StructField("pay_product_ids", T.StringType()),
    T.StructField("city_id", T.LongType()),
])

# Typed action log.
VISIT_ACTIONS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.TimestampType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.StringType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", T.ArrayType(T.StringType())),
    T.StructField("order_product_ids", T.ArrayType(T.LongType())),
    T.StructField("pay_category_ids", T.ArrayType(T.StringType())),
    T.StructField("pay_product_ids", T.ArrayType(T.LongType())),
    T.StructField("city_id", T.LongType()),
])

VISIT_ACTION_COLUMNS = [f.name for f in VISIT_ACTIONS.fields]

USER_PROFILES = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("professional", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("sex", T.StringType()),
])

USER_COLUMNS = [f.name for f in USER_PROFILES.fields]

ANALYSIS_TASKS = T.StructType([
    T.StructField("task_id", T.LongType()),
    T.StructField("task_name", T.StringType()),
    T.StructField("task_type", T.StringType()),
    T.StructField("task_param", T.StringType()),
    T.StructField("create_time", T.TimestampType()),
    T.StructField("finish_time", T.TimestampType()),
    T.StructField("status", T.StringType()),
])

TOP_CATEGORY_RESULTS = T.StructType([
    T.StructField("task_id", T.LongType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("click_count", T.LongType()),
    T.StructField("order_count", T.LongType()),
    T.StructField("pay_count", T.LongType()),
])

PAGE_RATE_RESULTS = T.StructType([
    T.StructField("task_id", T.LongType()),
    T.StructField("page_flow", T.StringType()),
    T.StructField("convert_rate", T.DoubleType()),
])
