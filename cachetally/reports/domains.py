"""Domain reports: traffic, cache efficiency, rankings, new domains and request spikes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cachetally.functions.measures import (
    descending,
    zero_if_null,
    percent,
    count_requests,
    sum_traffic,
)
from cachetally.functions.status import is_hit, is_miss
from cachetally.functions.text import ascii_lower
from cachetally.operators.rollup import sum_by, with_weights
from cachetally.operators.running import with_row_number, with_running_aggregates
from cachetally.reports.standard import BUSY_REQUESTS_THRESHOLD
from cachetally.schema import ADDRESS_COLUMN
from cachetally.scratch import materialise

_HAS_DATE_AND_DOMAIN = "date_day IS NOT NULL AND request_url IS NOT NULL"


def domains_ignoring_case(rows: DataFrame) -> DataFrame:
    """Aggregate requests, hits and traffic per domain, ignoring ASCII case in domain and status.

    Rows are pre-aggregated by raw domain, so each distinct value is lowercased only once.
    """
    hit = F.right("request_status", F.lit(3)).rlike("(?i)HIT")
    return (
        with_weights(rows)
        .groupBy("request_url")
        .agg(
            count_requests().alias("n"),
            count_requests(hit).alias("hits"),
            sum_traffic().alias("bytes"),
        )
        .groupBy(ascii_lower("request_url").alias("domain"))
        .agg(
            count_requests().alias("num_requests"),
            zero_if_null(F.sum("hits")).alias("hit_requests"),
            sum_traffic().alias("traffic_bytes"),
            F.count("request_url").alias("spellings"),
        )
    )


def domain_cache_efficiency(rows: DataFrame) -> DataFrame:
    """Rank all domains by cache-miss traffic, with the cumulative percentage of that traffic."""
    domain_totals = materialise(
        with_weights(rows)
        .filter("request_url IS NOT NULL")
        .groupBy("request_url")
        .agg(
            count_requests().alias("num_requests"),
            percent(zero_if_null(count_requests(is_hit())), count_requests()).alias(
                "request_hit_ratio"
            ),
            zero_if_null(sum_traffic(is_miss())).alias("miss_traffic"),
        )
    )
    domain_count, total_miss_bytes = domain_totals.agg(
        F.count("*"), zero_if_null(F.sum("miss_traffic"))
    ).first()
    ranked = with_running_aggregates(
        domain_totals.withColumn("worst_first", descending("miss_traffic")),
        {
            "miss_rank": (F.sum, F.lit(1)),
            "missed_so_far": (F.sum, F.col("miss_traffic")),
        },
        order=["worst_first", "request_url"],
        row_count=domain_count,
    )
    share = percent("missed_so_far", F.lit(total_miss_bytes))
    return ranked.select(
        *domain_totals.columns, "miss_rank", share.alias("cumulative_percent")
    )


def monthly_top_domains(rows: DataFrame, limit: int = 20) -> DataFrame:
    """Return monthly top domains by traffic, with their prior-month rank even beyond `limit`."""
    monthly_totals = materialise(
        with_weights(rows)
        .filter(_HAS_DATE_AND_DOMAIN)
        .groupBy(F.trunc("date_day", "month").alias("month_start"), "request_url")
        .agg(
            count_requests().alias("num_requests"),
            zero_if_null(sum_traffic()).alias("traffic_bytes"),
        )
    )
    ranked = with_row_number(
        monthly_totals.withColumn("heaviest_first", descending("traffic_bytes")),
        "domain_rank",
        groups=["month_start"],
        order=["heaviest_first", "request_url"],
    )
    month_number = F.expr("12 * year(month_start) + month(month_start)")
    prior_month_window = (
        Window.partitionBy("request_url").orderBy(month_number).rangeBetween(-1, -1)
    )
    return ranked.select(
        "month_start",
        "domain_rank",
        "request_url",
        "num_requests",
        "traffic_bytes",
        F.max("domain_rank").over(prior_month_window).alias("previous_rank"),
    ).filter(F.col("domain_rank") <= limit)


def newly_seen_domains(log: DataFrame, summary: DataFrame) -> DataFrame:
    """Return domains in dated log rows but not in the summary, each with its first request."""
    first_request = F.min(F.struct("date_day", "id", ADDRESS_COLUMN))
    # The first aggregation is numeric only, so Spark can hash-aggregate without sorting the log.
    return (
        log.filter(_HAS_DATE_AND_DOMAIN)
        .groupBy("request_url", "date_day", ADDRESS_COLUMN)
        .agg(F.min("id").alias("id"), F.count("*").alias("n"))
        .groupBy("request_url")
        .agg(
            first_request["date_day"].alias("first_day"),
            first_request["id"].alias("first_id"),
            first_request[ADDRESS_COLUMN].alias("first_client"),
            count_requests().alias("num_requests"),
            F.count_distinct(ADDRESS_COLUMN).alias("clients"),
        )
        .join(summary.select("request_url").distinct(), "request_url", "left_anti")
    )


def domain_request_spikes(
    rows: DataFrame,
    more_than: int = BUSY_REQUESTS_THRESHOLD,
    factor: int = 5,
    lookback_days: int = 7,
) -> DataFrame:
    """Find days when a domain's requests exceed `more_than` and `factor` times its trailing mean."""
    lookback_window = (
        Window.partitionBy("request_url")
        .orderBy(F.unix_date("date_day"))
        .rangeBetween(-lookback_days, -1)
    )
    current = F.col("num_requests")
    prior = F.col("prior_requests")
    return (
        with_weights(rows)
        .filter(_HAS_DATE_AND_DOMAIN)
        .groupBy("date_day", "request_url")
        .agg(count_requests().alias("num_requests"))
        .withColumn(
            "prior_requests", zero_if_null(F.sum(current).over(lookback_window))
        )
        .filter((current > more_than) & (current * lookback_days > prior * factor))
    )


def explain_hit_ratio_changes(rows: DataFrame, lag_days: int = 7) -> DataFrame:
    """Decompose each day's change in request hit ratio versus `lag_days` earlier by domain.

    `caching_effect` is the contribution from a change in the domain's hit rate, and `mix_effect`
    from a change in its request share. Both are in percentage points and together sum to the total
    change. A domain missing on one of the days is assumed to have the same hit rate on both.
    """
    domain_totals = materialise(
        with_weights(rows)
        .filter("date_day IS NOT NULL")
        .groupBy("date_day", "request_url")
        .agg(
            count_requests().alias("n"),
            zero_if_null(count_requests(is_hit())).alias("hits"),
        )
    )

    def sum_current_and_prior(*keys: str) -> DataFrame:
        shifted_date = f"date_add(date_day, {lag_days})"
        stack_expr = (
            f"stack(2, date_day, n, hits, 0L, 0L, {shifted_date}, 0L, 0L, n, hits)"
        )
        stacked = domain_totals.selectExpr(
            *keys, f"{stack_expr} AS (date_day, n, hits, prior_n, prior_hits)"
        )
        return sum_by(stacked, ["date_day", *keys])

    daily_totals = (
        sum_current_and_prior()
        .filter("n > 0 AND prior_n > 0")
        .selectExpr(
            "date_day",
            "n AS day_n",
            "prior_n AS prior_day_n",
            "prior_hits / prior_n AS overall",
        )
    )
    weight = F.expr("n / day_n")
    prior_weight = F.expr("prior_n / prior_day_n")
    domain_rates = [F.try_divide("hits", "n"), F.try_divide("prior_hits", "prior_n")]
    rate = F.coalesce(*domain_rates)
    prior_rate = F.coalesce(*reversed(domain_rates))
    # Safe to broadcast: one row per calendar day, regardless of log size.
    return (
        sum_current_and_prior("request_url")
        .join(F.broadcast(daily_totals), "date_day")
        .select(
            "date_day",
            "request_url",
            F.col("n").alias("num_requests"),
            F.col("prior_n").alias("prior_requests"),
            (100 * weight * (rate - prior_rate)).alias("caching_effect"),
            (100 * (weight - prior_weight) * (prior_rate - F.col("overall"))).alias(
                "mix_effect"
            ),
        )
    )
