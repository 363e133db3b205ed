"""Test that results are independent of the caller's SparkSession configuration."""

import pytest

from cachetally.plans import clients, ingest, upkeep
from tests.comparing import assert_matches_sql

_NON_DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


@pytest.mark.parametrize(
    ("plan", "sql"),
    [
        (clients.client_sessions, clients.CLIENT_SESSIONS_SQL),
        (ingest.ingest_raw_lines, ingest.INGEST_RAW_LINES_SQL),
        (upkeep.refresh_changed_days, upkeep.REFRESH_CHANGED_DAYS_SQL),
    ],
    ids=["salting", "parsing", "upserts"],
)
def test_plan_matches_sql_with_non_default_config(spark, awkward_folder, plan, sql):
    session = spark.newSession()
    for key, value in _NON_DEFAULT_SETTINGS.items():
        session.conf.set(key, value)
    assert_matches_sql(plan(session, awkward_folder), sql, awkward_folder)
