"""Plans against the DuckDB statements kept beside them."""

import duckdb
import pytest

from eventlake.plans import telemetry, topic
from eventlake.plans.reference_sql import REFERENCE_SQL

PLANS = {
    "consumer_metrics": telemetry.consumer_metrics,
    "retry_outcomes": telemetry.retry_outcomes,
    "offset_gap_audit": topic.offset_gap_audit,
    "producer_metrics": telemetry.producer_metrics,
    "commit_regressions": topic.commit_regressions,
}
TABLES = ["topic_records", "delivery_attempts", "offset_commits", "load_runs", "load_samples"]


def normalised(rows):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_plan_matches_sql(spark, sf001, name):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{sf001}/{table}.parquet'")
    want = normalised(con.execute(REFERENCE_SQL[name]).fetchall())
    got = normalised(PLANS[name](spark, sf001).collect())
    assert got == want
