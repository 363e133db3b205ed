"""Reports by client IP address: cache hit ratios, activity and authentication."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cachetally.functions.clock import epoch_millis
from cachetally.functions.measures import (
    zero_if_null,
    percent,
    count_requests,
    sum_traffic,
)
from cachetally.functions.status import is_auth_challenge, is_hit, is_signed_in
from cachetally.operators.joins import (
    explode_salts,
    find_hot_keys,
    hash_salt,
    with_salt_counts,
)
from cachetally.operators.rollup import aggregate_with_daily_totals, with_weights
from cachetally.operators.running import with_running_aggregates
from cachetally.operators.sessions import (
    DEFAULT_PAUSE_SECONDS,
    spans,
    with_session_start,
)
from cachetally.schema import ADDRESS_COLUMN


def client_own_hit_ratios(rows: DataFrame) -> DataFrame:
    """Return each client's daily request and byte hit ratios, with the day's request hit ratio."""
    dated_rows = with_weights(rows).filter("date_day IS NOT NULL")
    measures = {
        "n": count_requests(),
        "hits": zero_if_null(count_requests(is_hit())),
        "byte_hit_ratio": percent(zero_if_null(sum_traffic(is_hit())), sum_traffic()),
    }
    return (
        aggregate_with_daily_totals(dated_rows, ADDRESS_COLUMN, measures)
        .filter(F.col(ADDRESS_COLUMN).isNotNull())
        .select(
            "date_day",
            ADDRESS_COLUMN,
            F.col("n").alias("total_requests"),
            percent("hits", "n").alias("request_hit_ratio"),
            "byte_hit_ratio",
            percent("day_hits", "day_n").alias("day_request_hit_ratio"),
        )
    )


def active_clients_rolling_week(rows: DataFrame) -> DataFrame:
    """Count daily active, rolling seven-day active and first-seen client addresses per day.

    Each active day counts towards the rolling total until the client's next active day, for at
    most seven days. These ranges never overlap, so a sum suffices and avoids a second distinct.
    """
    client_window = Window.partitionBy(ADDRESS_COLUMN).orderBy("date_day")
    days_to_next_visit = F.datediff(F.lead("date_day").over(client_window), "date_day")
    client_counts = (
        rows.filter(f"date_day IS NOT NULL AND {ADDRESS_COLUMN} IS NOT NULL")
        .select("date_day", ADDRESS_COLUMN)
        .distinct()
        .select(
            "date_day",
            F.least(days_to_next_visit, F.lit(7)).alias("counts_for_days"),
            F.lag("date_day").over(client_window).isNull().alias("is_first"),
        )
        .groupBy("date_day", "counts_for_days", "is_first")
        .agg(F.count("*").alias("clients"))
    )
    return (
        client_counts.selectExpr(
            "*", "explode(sequence(0, counts_for_days - 1)) AS days_later"
        )
        .groupBy(F.date_add("date_day", "days_later").alias("date_day"))
        .agg(
            F.expr("sum(IF(days_later = 0, clients, 0)) AS clients_day"),
            F.expr("sum(clients) AS clients_week"),
            F.expr("sum(IF(days_later = 0 AND is_first, clients, 0)) AS clients_new"),
        )
        .filter("clients_day > 0")
    )


def client_sessions(
    log: DataFrame, gap_seconds: int = DEFAULT_PAUSE_SECONDS
) -> DataFrame:
    """Sessionise each client's requests, splitting on inactivity longer than `gap_seconds`.

    Hot keys such as gateways are salted by domain, which keeps distinct domain counts additive.
    Their activity spans are replicated to every salt, so all salts get the same session boundaries.
    """
    requests = log.filter(
        f"{ADDRESS_COLUMN} IS NOT NULL AND time_since_epoch IS NOT NULL"
    )
    hot_keys = find_hot_keys(log, [ADDRESS_COLUMN])
    measures = {
        "total_requests": F.count("*"),
        "hit_requests": F.count_if(is_hit()),
        "total_traffic": zero_if_null(F.sum("reply_size")),
    }
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    domain_spans = spans(
        requests, [ADDRESS_COLUMN, "request_url"], gap_seconds, *agg_exprs
    )
    domain_spans = with_salt_counts(domain_spans, hot_keys).withColumn(
        "salt", hash_salt("request_url")
    )
    hot_spans = spans(
        requests.join(hot_keys, ADDRESS_COLUMN), [ADDRESS_COLUMN, "salts"], gap_seconds
    )
    salted = domain_spans.unionByName(
        hot_spans.withColumn("salt", explode_salts()), allowMissingColumns=True
    )

    sums = [F.sum(name).alias(name) for name in measures]
    return (
        with_session_start(salted, [ADDRESS_COLUMN, "salt"], gap_seconds)
        .groupBy(ADDRESS_COLUMN, "salt", "session_start")
        .agg(
            F.max("span_end").alias("end"),
            *sums,
            F.count_distinct("request_url").alias("seen"),
        )
        .groupBy(ADDRESS_COLUMN, "session_start")
        .agg(F.max("end").alias("session_end"), *sums, F.sum("seen").alias("domains"))
    )


def auth_challenge_outcomes(log: DataFrame, timeout_seconds: int = 5) -> DataFrame:
    """Count total and unanswered authentication challenges per day and client address.

    A challenge is answered by an authenticated request from the same address to the same domain
    within `timeout_seconds`. With time bucketed into slots of that length, only the last such
    request in the challenge's slot and the first in the next matter. This avoids a range join
    between individual challenges and requests.
    """
    timeout_ms = timeout_seconds * 1000
    # Wrapping the join key in a struct makes the domain comparison null-safe.
    requests = log.filter(
        f"{ADDRESS_COLUMN} IS NOT NULL AND time_since_epoch IS NOT NULL"
    ).withColumns(
        {"ms": epoch_millis(), "visit": F.struct(ADDRESS_COLUMN, "request_url")}
    )
    slot = F.floor(F.col("ms") / timeout_ms)
    authenticated_slots = (
        requests.filter(is_signed_in() & ~is_auth_challenge())
        .groupBy(slot.alias("slot"), "visit")
        .agg(F.min("ms").alias("first_ms"), F.max("ms").alias("last_ms"))
    )
    within_timeout = F.expr(
        f"(last_ms >= ms AND first_ms <= ms + {timeout_ms}) IS TRUE"
    )
    return (
        requests.filter(is_auth_challenge())
        .groupBy("ms", "visit", "date_day")
        .agg(F.count("*").alias("n"))
        .withColumn("slot", F.explode(F.array(slot, slot + 1)))
        .join(authenticated_slots, ["slot", "visit"], "left")
        .groupBy("ms", "visit", "date_day", "n")
        .agg(F.bool_or(within_timeout).alias("answered"))
        .groupBy("date_day", F.col("visit")[ADDRESS_COLUMN].alias(ADDRESS_COLUMN))
        .agg(
            count_requests().alias("challenges"),
            zero_if_null(count_requests(~F.col("answered"))).alias("unanswered"),
        )
    )


def polling_clients(
    log: DataFrame,
    min_period_seconds: int = 10,
    min_matches: int = 20,
    min_percent: float = 50,
) -> DataFrame:
    """Detect clients that poll a domain at a fixed period, such as updaters or beaconing malware.

    Intervals between requests are rounded to seconds. Those below `min_period_seconds` are treated
    as part of a burst and ignored. `beats` counts the intervals within one second of the period.
    """
    keys = [ADDRESS_COLUMN, "request_url"]
    requests = log.dropna(subset=[*keys, "time_since_epoch"])
    lagged = with_running_aggregates(
        requests.select(*keys, epoch_millis().alias("ms"), "id"),
        {"previous_ms": (F.max, F.col("ms"))},
        groups=keys,
        order=["ms", "id"],
        exclusive=True,
        row_count=log.count(),
    )
    periods = (
        lagged.selectExpr(*keys, "(ms - previous_ms + 500) div 1000 AS pause")
        .filter(F.col("pause") >= min_period_seconds)
        .selectExpr("*", "explode(array(pause - 1, pause, pause + 1)) AS period")
        .groupBy(*keys, "period")
        .agg(F.count("*").alias("beats"), F.expr("count_if(pause = period) AS exact"))
    )
    best_match = F.max(F.struct("beats", "exact", "period"))
    return (
        periods.groupBy(keys)
        .agg(
            best_match["period"].alias("period_seconds"),
            best_match["beats"].alias("beats"),
            percent(best_match["beats"], F.sum("exact")).alias("percent_of_pauses"),
        )
        .filter(
            (F.col("beats") >= min_matches)
            & (F.col("percent_of_pauses") >= min_percent)
        )
    )
