"""Row sampling and the action log's headline figures."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clicklens.operators import feed
from clicklens.sources.tables import Tables


def test_row_sampling_is_seeded(spark, data_root):
    events = Tables(spark, os.path.join(data_root, "sf0.01")).shop_events()
    a = feed.sample_events(events, 0.2, 7, session_col=None).count()
    b = feed.sample_events(events, 0.2, 7, session_col=None).count()
    total = events.count()
    assert a == b and 0.15 * total < a < 0.25 * total


def test_action_counts(spark, data_root):
    actions = Tables(spark, os.path.join(data_root, "sf0.01")).visit_actions()
    row = feed.action_counts(actions).first()
    assert row.rows == actions.count()
    assert row.users == actions.where(F.col("user_id").isNotNull()).select("user_id").distinct().count()
    assert row.sessions == actions.where(F.col("session_id").isNotNull()).select("session_id").distinct().count()
