"""Clean, convert, summarise and rotate scratch copies of a data folder's tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cachetally.jobs import conversion
from cachetally.jobs.command_rotation import rotate_on_commands, build_rotation_report
from cachetally.jobs.daily_totals import refresh_daily_totals, initialise_daily_totals
from cachetally.jobs.log_table import DEFAULT_LOG_TABLE
from cachetally.jobs.rotation import DEFAULT_SUMMARY_TABLE, rotate, write_rollup
from cachetally.operators import cleaning
from cachetally.plans.shared_sql import DOMAIN_OF_URL_SQL, VALID_LINES_SQL
from cachetally.schema import LOG_SCHEMA, SUMMARY_SCHEMA, SUMMARY_KEY
from cachetally.sources.datasets import access_log, daily_summary, legacy_log, raw_lines
from cachetally.sources.warehouse import create_scratch_warehouse

# Earliest date retained in the log after rotation.
CUTOFF = date(2024, 3, 18)

SITE_TIME_ZONE = "America/New_York"

_KEY = ", ".join(SUMMARY_KEY)


def drop_auth_challenges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the log without proxy authentication challenges (TCP_DENIED/407)."""
    return cleaning.drop_auth_challenges(access_log(spark, folder))


DROP_AUTH_CHALLENGES_SQL = """
    FROM access_log
    EXCEPT FROM access_log WHERE request_status = 'TCP_DENIED' AND http_status_code = '407'
"""


def migrate_full_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate the legacy log to a table that stores domains instead of full URLs."""
    log = create_scratch_warehouse(spark).table(DEFAULT_LOG_TABLE)
    return (
        conversion.migrate_full_urls(legacy_log(spark, folder), log)
        .read()
        .select(LOG_SCHEMA.names)
    )


MIGRATE_FULL_URLS_SQL = f"""
    SELECT * EXCLUDE (url) REPLACE ({DOMAIN_OF_URL_SQL} AS request_url)
    FROM (SELECT *, request_url AS url FROM legacy_log)
"""


def rederive_days_in_zone(
    spark: SparkSession, folder: str, time_zone: str = SITE_TIME_ZONE
) -> DataFrame:
    """Rewrite the log with dates and times in `time_zone`, flagging rows whose date changed."""
    log = create_scratch_warehouse(spark).table(DEFAULT_LOG_TABLE)
    conversion.convert_time_zone(access_log(spark, folder), log, time_zone)
    return log.read().select(
        "id", "time_since_epoch", "date_day", "date_time", "day_changed"
    )


REDERIVE_DAYS_IN_ZONE_SQL = f"""
    SELECT id, time_since_epoch, wall_clock::DATE AS date_day,
        strftime(wall_clock, '%H:%M:%S') AS date_time,
        wall_clock::DATE IS DISTINCT FROM stored_day AS day_changed
    FROM (
        SELECT id, time_since_epoch, date_day AS stored_day,
            timezone('{SITE_TIME_ZONE}', to_timestamp(
                if(time_since_epoch BETWEEN 0 AND 250000000000, floor(time_since_epoch), NULL)
            )) AS wall_clock
        FROM access_log)
"""


def daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the log into an additive table that answers 26 of the 27 standard reports."""
    rollup = create_scratch_warehouse(spark).table("daily_rollup")
    return (
        write_rollup(access_log(spark, folder), rollup)
        .read()
        .select(SUMMARY_SCHEMA.names)
    )


DAILY_ROLLUP_SQL = f"SELECT {_KEY}, count(*) AS n, sum(reply_size)::BIGINT AS bytes FROM access_log GROUP BY ALL"


def rotate_to_summary(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Rotate rows dated before `cutoff` into the summary table and return the summary."""
    warehouse = create_scratch_warehouse(spark)
    log = conversion.copy_log(
        access_log(spark, folder), warehouse.table(DEFAULT_LOG_TABLE)
    )
    summary = warehouse.table(DEFAULT_SUMMARY_TABLE)
    rotate(log, conversion.copy_summary(daily_summary(spark, folder), summary), cutoff)
    return summary.read().select(SUMMARY_SCHEMA.names)


ROTATE_TO_SUMMARY_SQL = f"""
    SELECT {_KEY}, sum(n)::BIGINT AS n, sum(bytes)::BIGINT AS bytes
    FROM (
        FROM daily_summary
        UNION ALL BY NAME FROM ({DAILY_ROLLUP_SQL}) WHERE date_day < DATE '{CUTOFF}')
    GROUP BY ALL
"""


def purge_summarised_days(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Summarise and delete rows dated before `cutoff`, then return the remaining log rows."""
    warehouse = create_scratch_warehouse(spark)
    log = conversion.copy_log(
        access_log(spark, folder), warehouse.table(DEFAULT_LOG_TABLE)
    )
    rotate(log, warehouse.table(DEFAULT_SUMMARY_TABLE), cutoff)
    return log.read().select(LOG_SCHEMA.names)


PURGE_SUMMARISED_DAYS_SQL = (
    f"FROM access_log WHERE (date_day < DATE '{CUTOFF}') IS NOT TRUE"
)


def rotate_on_command(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each proxy's lines on its rotate commands, keeping only later lines as detail."""
    detail_table = create_scratch_warehouse(spark).table(DEFAULT_LOG_TABLE)
    rotate_on_commands(raw_lines(spark, folder), detail_table)
    return build_rotation_report(detail_table)


ROTATE_ON_COMMAND_SQL = f"""
    SELECT proxy, rotation_id, date_day,
        count(*) AS total_requests, sum(reply_size)::BIGINT AS total_traffic,
        count(*) FILTER (hit) AS hit_requests, sum(if(hit, reply_size, 0))::BIGINT AS hit_traffic
    FROM (
        SELECT *, ends_with(request_status, 'HIT') AS hit, (
            SELECT min(r.line_id) FROM raw_lines r
            WHERE starts_with(r.line, 'R') AND r.proxy = v.proxy AND r.line_id > v.line_id
        ) AS rotation_id
        FROM ({VALID_LINES_SQL}) v)
    GROUP BY ALL
"""


def refresh_changed_days(spark: SparkSession, folder: str) -> DataFrame:
    """Write the log's daily totals, then upsert only the days affected by the raw lines."""
    totals_table = create_scratch_warehouse(spark).table("daily_totals")
    initialise_daily_totals(access_log(spark, folder), totals_table)
    return refresh_daily_totals(raw_lines(spark, folder), totals_table)


REFRESH_CHANGED_DAYS_SQL = f"""
    SELECT date_day, count(*) AS total_requests,
        count(*) FILTER (ends_with(request_status, 'HIT')) AS hit_requests,
        coalesce(sum(reply_size), 0)::BIGINT AS total_traffic,
        coalesce(sum(reply_size) FILTER (ends_with(request_status, 'HIT')), 0)::BIGINT
            AS hit_traffic,
        CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'kept' END AS action
    FROM (
        SELECT date_day, request_status, reply_size, false AS is_new FROM access_log
        UNION ALL
        SELECT date_day, request_status, reply_size, true FROM ({VALID_LINES_SQL}))
    GROUP BY date_day
"""
