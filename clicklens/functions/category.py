"""Category and slot folding used when the shop feed is read as an action log.

The shop feed has no page ids, and many rows carry no category code. The
loader folds numeric ids into a fixed number of slots. ``abs(x % n)`` equals
``abs(x) % n`` for Spark's truncating remainder and cannot overflow, unlike
``abs`` of the smallest long.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Slot counts: categories without a code fold into 50 numbered categories,
# products into 200 page slots, users into 10 city ids.
CATEGORY_BUCKETS = 50
PAGE_BUCKETS = 200
CITY_BUCKETS = 10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: Column | str, buckets: int) -> Column:
    """``(|c| mod buckets) + 1``, a NULL read as 0."""
    return F.abs(F.coalesce(_col(c), F.lit(0)) % F.lit(buckets)) + F.lit(1)


def folded_category(code: Column | str = "category_code", category_id: Column | str = "category_id",
                    buckets: int = CATEGORY_BUCKETS) -> Column:
    """The category of a shop event: its code, else its folded numeric id as text."""
    return F.coalesce(_col(code), fold(category_id, buckets).cast("string"))


def product_slot(product_id: Column | str = "product_id", buckets: int | None = PAGE_BUCKETS) -> Column:
    """The page slot of a product; ``buckets=None`` keeps the product id itself."""
    if buckets is None:
        return _col(product_id)
    return fold(product_id, buckets)


def city_slot(user_id: Column | str = "user_id", buckets: int = CITY_BUCKETS) -> Column:
    """The city id assigned to a shop user."""
    return fold(user_id, buckets)
