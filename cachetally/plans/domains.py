"""Reports on the domains in a data folder's access log."""

from pyspark.sql import DataFrame, SparkSession

from cachetally.plans.shared_sql import HISTORY_SQL
from cachetally.reports import domains
from cachetally.sources.datasets import access_log, daily_summary, read_full_history


def domains_ignoring_case(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate requests, hits and traffic per domain, as a case-insensitive database would."""
    return domains.domains_ignoring_case(access_log(spark, folder))


DOMAINS_IGNORING_CASE_SQL = """
    SELECT translate(request_url, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS domain,
        count(*) AS num_requests,
        count(*) FILTER (request_status GLOB '*[Hh][Ii][Tt]') AS hit_requests,
        sum(reply_size)::BIGINT AS traffic_bytes,
        count(DISTINCT request_url) AS spellings
    FROM access_log GROUP BY ALL
"""


def domain_cache_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all domains by cache-miss traffic to show where better caching would save the most."""
    return domains.domain_cache_efficiency(access_log(spark, folder))


DOMAIN_CACHE_EFFICIENCY_SQL = """
    SELECT *, rank() OVER worst_first AS miss_rank,
        sum(miss_traffic) OVER worst_first / nullif(sum(miss_traffic) OVER (), 0) * 100
            AS cumulative_percent
    FROM (
        SELECT request_url, count(*) AS num_requests,
            avg(if(ends_with(request_status, 'HIT'), 1, 0)) * 100 AS request_hit_ratio,
            coalesce(sum(reply_size) FILTER (ends_with(request_status, 'MISS')), 0)::BIGINT
                AS miss_traffic
        FROM access_log WHERE request_url IS NOT NULL GROUP BY ALL)
    WINDOW worst_first AS (ORDER BY miss_traffic DESC, request_url)
"""


def monthly_top_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly top 20 domains by traffic over the full history, with prior-month rank."""
    return domains.monthly_top_domains(read_full_history(spark, folder))


MONTHLY_TOP_DOMAINS_SQL = f"""
    WITH ranked AS (
        SELECT month_start,
            rank() OVER (PARTITION BY month_start ORDER BY traffic_bytes DESC, request_url)
                AS domain_rank,
            request_url, num_requests, traffic_bytes
        FROM (
            SELECT date_trunc('month', date_day)::DATE AS month_start, request_url,
                sum(n)::BIGINT AS num_requests, coalesce(sum(bytes), 0)::BIGINT AS traffic_bytes
            FROM ({HISTORY_SQL}) WHERE date_day IS NOT NULL AND request_url IS NOT NULL
            GROUP BY ALL))
    SELECT ranked.*, earlier.domain_rank AS previous_rank
    FROM ranked LEFT JOIN ranked earlier ON earlier.request_url = ranked.request_url
        AND earlier.month_start = ranked.month_start - INTERVAL 1 MONTH
    WHERE ranked.domain_rank <= 20
"""


def newly_seen_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return domains that are in the log but not in the daily summary, with their first request."""
    return domains.newly_seen_domains(
        access_log(spark, folder), daily_summary(spark, folder)
    )


NEWLY_SEEN_DOMAINS_SQL = """
    SELECT request_url,
        min(date_day) AS first_day,
        first(id ORDER BY date_day, id) AS first_id,
        first(client_src_ip_addr ORDER BY date_day, id) AS first_client,
        count(*) AS num_requests,
        count(DISTINCT client_src_ip_addr) AS clients
    FROM access_log ANTI JOIN daily_summary USING (request_url)
    WHERE request_url IS NOT NULL AND date_day IS NOT NULL
    GROUP BY request_url
"""


def domain_request_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which a domain's request count spiked relative to the previous seven days."""
    return domains.domain_request_spikes(read_full_history(spark, folder))


DOMAIN_REQUEST_SPIKES_SQL = f"""
    WITH days AS (
        SELECT date_day, request_url, sum(n)::BIGINT AS num_requests FROM ({HISTORY_SQL})
        WHERE date_day IS NOT NULL AND request_url IS NOT NULL GROUP BY ALL)
    FROM (
        SELECT *, (
            SELECT coalesce(sum(p.num_requests), 0)::BIGINT FROM days p
            WHERE p.request_url = d.request_url AND d.date_day - p.date_day BETWEEN 1 AND 7
        ) AS prior_requests
        FROM days d WHERE num_requests > 100)
    WHERE 7 * num_requests::HUGEINT > 5 * prior_requests::HUGEINT
"""


def explain_hit_ratio_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Split each day's week-over-week hit ratio change into per-domain caching and mix effects."""
    return domains.explain_hit_ratio_changes(access_log(spark, folder))


EXPLAIN_HIT_RATIO_CHANGES_SQL = """
    WITH domains AS (
        SELECT date_day, request_url, n, hits / n AS rate, n / sum(n) OVER of_day AS weight,
            sum(hits) OVER of_day / sum(n) OVER of_day AS overall
        FROM (
            SELECT date_day, request_url, count(*) AS n,
                count(*) FILTER (ends_with(request_status, 'HIT')) AS hits
            FROM access_log WHERE date_day IS NOT NULL GROUP BY ALL)
        WINDOW of_day AS (PARTITION BY date_day)),
    earlier AS (SELECT * REPLACE (date_day + 7 AS date_day) FROM domains),
    days AS (SELECT DISTINCT date_day, overall FROM earlier SEMI JOIN domains USING (date_day))
    SELECT days.date_day, coalesce(new.request_url, old.request_url) AS request_url,
        coalesce(new.n, 0) AS num_requests, coalesce(old.n, 0) AS prior_requests,
        coalesce(100 * new.weight * (new.rate - old.rate), 0) AS caching_effect,
        100 * (coalesce(new.weight, 0) - coalesce(old.weight, 0))
            * (coalesce(old.rate, new.rate) - days.overall) AS mix_effect
    FROM domains new
    FULL JOIN earlier old
        ON old.date_day = new.date_day AND old.request_url IS NOT DISTINCT FROM new.request_url
    JOIN days ON days.date_day = coalesce(new.date_day, old.date_day)
"""
