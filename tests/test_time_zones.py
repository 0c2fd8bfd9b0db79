"""Reports whose days and hours come from instants or written text do not depend on the session time zone."""

from __future__ import annotations

import pytest

from martlake.plans import reports
from martlake.plans.reference_sql import BY_REPORT
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for

ZONE_SENSITIVE = {
    "late_arrivals": reports.late_arrivals,
    "hourly_purchase_profile": reports.hourly_purchase_profile,
    "delivery_performance_by_state": reports.delivery_performance_by_state,
    "order_status_funnel": reports.order_status_funnel,
}


@pytest.mark.parametrize("name", sorted(ZONE_SENSITIVE))
def test_same_rows_in_another_session_time_zone(spark, name):
    root = data_dir("sf0.001")
    result = duck_for(root).execute(BY_REPORT[name])
    columns = [d[0] for d in result.description]
    expected = result.fetchall()
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        assert_same_rows(ZONE_SENSITIVE[name](spark, root), expected, columns)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
