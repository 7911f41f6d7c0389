"""Every query with a SQL statement returns the same rows as DuckDB at sf0.01."""

from __future__ import annotations

import pytest

from feedpulse.plans import alerting, behaviour, daily, experimenting, ingest, reporting
from feedpulse.plans.sql import sql_statements

from compare import diff, duckdb_rows

MODULES = (behaviour, daily, ingest, reporting, alerting, experimenting)
SQL = sql_statements()


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_sql(spark, sf001, name):
    result = job(name)(spark, sf001)
    names, expected = duckdb_rows(sf001, SQL[name])
    assert result.columns == names, f"{name}: columns {result.columns} != {names}"
    extra, missing = diff(result.collect(), expected)
    assert not extra and not missing, f"{name}: {sum(extra.values())} extra rows e.g. {list(extra)[:2]}, {sum(missing.values())} missing e.g. {list(missing)[:2]}"


ODD_CASES = [
    "reply_times",
    "feed_return_after_message",
    "feed_sessions",
    "attribute_history",
    "message_flow",
    "activation_funnel",
    "contact_triangles",
    "dominant_accounts",
    "dimension_slices",
    "dimension_slices_any",
    "message_user_daily",
    "feed_actions_dedup",
    "feed_ingest_validate",
    "message_ingest_validate",
    "audience_segments",
    "bucket_metrics_filled",
    "detect_alerts_filled",
    "group_ctr_by_os",
]
