"""User reports: usage, quotas, request attribution and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cachetally.functions.measures import (
    descending,
    zero_if_null,
    percent,
    count_requests,
    sum_traffic,
)
from cachetally.functions.status import is_anonymous, is_saved, is_signed_in
from cachetally.operators.components import connected_components
from cachetally.operators.joins import look_up, with_group_aggregates
from cachetally.operators.rollup import with_weights, aggregate_with_subtotals
from cachetally.operators.running import with_running_aggregates
from cachetally.schema import ADDRESS_COLUMN
from cachetally.scratch import materialise

MONTHLY_QUOTA_BYTES = 50_000_000


def monthly_usage_by_user(rows: DataFrame) -> DataFrame:
    """Return each user's monthly requests, traffic, traffic share and rank. Ties share a rank."""
    usage = materialise(
        with_weights(rows)
        .filter("date_day IS NOT NULL")
        .groupBy(F.trunc("date_day", "month").alias("month_start"), "username")
        .agg(
            count_requests().alias("total_requests"),
            zero_if_null(sum_traffic()).alias("total_traffic"),
            zero_if_null(sum_traffic(~is_saved().eqNullSafe(True))).alias(
                "fetched_traffic"
            ),
        )
    )
    # Each count row sorts right after the users with that traffic total, so it only affects the
    # rank of users with less traffic.
    user_counts = usage.groupBy("month_start", "total_traffic").agg(
        F.count("*").alias("users")
    )
    ranked = with_running_aggregates(
        usage.unionByName(user_counts, allowMissingColumns=True).withColumn(
            "heaviest_first", descending("total_traffic")
        ),
        {"heavier_users": (F.sum, F.col("users"))},
        groups=["month_start"],
        order=["heaviest_first", "users", "username"],
        row_count=2 * usage.count(),
    )
    monthly_totals = usage.groupBy("month_start").agg(
        F.sum("total_traffic").alias("month_traffic")
    )
    # The totals are safe to broadcast: one row per month, regardless of log size.
    return (
        ranked.filter("users IS NULL")
        .join(F.broadcast(monthly_totals), "month_start")
        .select(
            *usage.columns,
            percent("total_traffic", "month_traffic").alias("traffic_percent"),
            (zero_if_null("heavier_users") + 1).alias("traffic_rank"),
        )
    )


def quota_crossings(
    log: DataFrame, quota_bytes: int = MONTHLY_QUOTA_BYTES
) -> DataFrame:
    """Find the first request in each month that took a user's traffic over the quota.

    Users who cannot have exceeded the quota are filtered out before requests are sorted by time.
    """
    group_keys = ["month_start", "username"]
    metered_requests = (
        log.filter(is_signed_in())
        .dropna(subset=["date_day", "time_since_epoch", "reply_size"])
        .withColumn("month_start", F.trunc("date_day", "month"))
        .select(*group_keys, "time_since_epoch", "id", "reply_size")
    )
    candidates = metered_requests.groupBy(group_keys).agg(
        F.sum("reply_size").alias("month_traffic"),
        F.sum(F.greatest("reply_size", F.lit(0))).alias("at_most"),
    )
    candidates = candidates.filter(F.col("at_most") > quota_bytes).drop("at_most")
    running_totals = with_running_aggregates(
        materialise(look_up(metered_requests, candidates, group_keys, spread_by="id")),
        {"traffic_by_then": (F.sum, F.col("reply_size"))},
        groups=group_keys,
        order=["time_since_epoch", "id"],
    )
    return (
        running_totals.filter(F.col("traffic_by_then") > quota_bytes)
        .filter(F.col("traffic_by_then") - F.col("reply_size") <= quota_bytes)
        .groupBy(*group_keys, "month_traffic")
        .agg(
            F.min(F.struct("time_since_epoch", "id", "traffic_by_then")).alias("first")
        )
        .select(*group_keys, "first.*", "month_traffic")
    )


def top_domains_per_user(rows: DataFrame, limit: int = 5) -> DataFrame:
    """Return each user's top domains by traffic, with their share of the user's total.

    Spark applies the per-user limit in each task before the ranking shuffle, which avoids skew
    from the anonymous user's many domains.
    """
    usage = with_weights(rows).filter(
        "username IS NOT NULL AND request_url IS NOT NULL"
    )
    measures = {
        "num_requests": count_requests(),
        "traffic_bytes": zero_if_null(sum_traffic()),
    }
    # Sort each user's subtotal row first so that the top-N filter retains it.
    rank_window = Window.partitionBy("username").orderBy(
        F.desc("is_total"), F.desc("traffic_bytes"), "request_url"
    )
    user_traffic = F.first("traffic_bytes").over(rank_window)
    return (
        aggregate_with_subtotals(usage, "username", "request_url", measures)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= limit + 1)
        .select(
            "username",
            (F.col("place") - 1).alias("domain_rank"),
            "request_url",
            *measures,
            percent("traffic_bytes", user_traffic).alias("traffic_percent"),
        )
        .filter("domain_rank > 0")
    )


def attribute_anonymous_requests(
    log: DataFrame, lookback_seconds: int = 900
) -> DataFrame:
    """Attribute each anonymous request to the user most recently signed in at its address.

    This is an as-of join with a tolerance of `lookback_seconds`, implemented as a running maximum
    per address. On equal timestamps, signed-in requests sort first and the highest id is matched.
    """
    event_time = F.col("time_since_epoch")
    is_candidate = (
        is_signed_in() & F.col(ADDRESS_COLUMN).isNotNull() & event_time.isNotNull()
    )
    timeline = log.filter(is_anonymous() | is_candidate).select(
        "id", ADDRESS_COLUMN, event_time, "username", is_anonymous().alias("anonymous")
    )
    sign_in = F.when(~F.col("anonymous"), F.struct(event_time, "id", "username"))
    with_last_sign_in = with_running_aggregates(
        timeline,
        {"source": (F.max, sign_in)},
        groups=[ADDRESS_COLUMN],
        order=["time_since_epoch", "anonymous", "id"],
        row_count=log.count(),
    )
    source = F.when(
        event_time - F.col("source.time_since_epoch") <= lookback_seconds,
        F.col("source"),
    )
    return with_last_sign_in.filter("anonymous").select(
        "id",
        ADDRESS_COLUMN,
        event_time,
        source["username"].alias("attributed_username"),
        source["id"].alias("source_id"),
    )


def linked_client_identities(rows: DataFrame, gateway_above: int = 10) -> DataFrame:
    """Group usernames into connected components, linked transitively by shared addresses.

    An address with more than `gateway_above` users is treated as a gateway and creates no edges.
    For any other address, each user is linked to the smallest username at that address, which
    connects them without generating all pairs.
    """
    sign_ins = rows.filter(is_signed_in() & F.col(ADDRESS_COLUMN).isNotNull())
    address_users = with_group_aggregates(
        sign_ins.select(ADDRESS_COLUMN, "username").distinct(),
        {"users_there": (F.sum, F.lit(1)), "least_user": (F.min, F.col("username"))},
        groups=[ADDRESS_COLUMN],
        spread_by=["username"],
    )
    linked_user = F.when(F.col("users_there") <= gateway_above, F.col("least_user"))
    edges = materialise(
        address_users.groupBy("username", linked_user.alias("partner")).count()
    )
    components = connected_components(edges.filter("partner IS NOT NULL").drop("count"))

    # Assign each address to its smallest username so that it is counted only once in its group.
    users = edges.groupBy("username").agg(
        F.expr("sum(IF(partner = username, count, 0)) AS owned")
    )
    members = users.join(components, F.expr("username = node"), "left").select(
        "username", F.coalesce("component", "username").alias("group_name"), "owned"
    )
    return with_group_aggregates(
        members,
        {"group_users": (F.sum, F.lit(1)), "group_addresses": (F.sum, F.col("owned"))},
        groups=["group_name"],
        spread_by=["username"],
    ).drop("owned")
