"""Cluster clients by behaviour and detect anomalies in their daily activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cachetally.functions import clock
from cachetally.functions.measures import (
    zero_if_null,
    percent,
    count_requests,
    sum_traffic,
)
from cachetally.functions.status import is_anonymous, is_denied, is_hit
from cachetally.operators.rollup import with_weights
from cachetally.schema import ADDRESS_COLUMN
from cachetally.scratch import materialise

_DAYTIME_HOURS = (6, 19)

# Measures monitored per client and day. Values well below a measure's floor are treated as noise.
_NOISE_FLOORS = {
    "total_requests": 20,
    "total_traffic": 5_000_000,
    "denied_requests": 10,
    "domains": 10,
}

# Minimum log-scale standard deviation. Avoids flagging tiny changes in very stable clients.
_MIN_SPREAD = 0.35


def cluster_clients(log: DataFrame, n_clusters: int = 4, seed: int = 0) -> DataFrame:
    """Cluster addresses with k-means on their hit, denied, anonymous and night request rates."""
    hour = clock.hour_of_day(clock.period(clock.HOUR))
    features = {
        "hit_share": is_hit(),
        "denied_share": is_denied(),
        "anonymous_share": is_anonymous(),
        "night_share": ~hour.between(*_DAYTIME_HOURS),
    }
    clients = materialise(
        log.filter(f"{ADDRESS_COLUMN} IS NOT NULL AND time_since_epoch IS NOT NULL")
        .groupBy(ADDRESS_COLUMN)
        .agg(
            F.count("*").alias("total_requests"),
            *[
                (F.count_if(cond) / F.count("*")).alias(name)
                for name, cond in features.items()
            ],
        )
    )
    # Spark's k-means fails unless there are at least two distinct points.
    n_clusters = clients.select(*features).distinct().limit(n_clusters).count()
    if n_clusters < 2:
        return clients.withColumn("cluster_id", F.lit(0))
    points = clients.withColumn("features", array_to_vector(F.array(*features)))
    kmeans = KMeans(
        k=n_clusters, seed=seed, initSteps=5, maxIter=50, predictionCol="cluster_id"
    )
    return kmeans.fit(points).transform(points).drop("features")


def unusual_client_days(
    rows: DataFrame,
    min_score: float = 4.0,
    history_days: int = 56,
    min_active_days: int = 7,
) -> DataFrame:
    """Return the days on which an address's requests, bytes, denials or domains were anomalous.

    The baseline is the address's own active days in the preceding `history_days`; at least
    `min_active_days` are required. Measures vary multiplicatively, so they are compared on a log
    scale. `score` is the z-score with the largest magnitude (negative for a drop), `measure` names
    the measure it belongs to, and `usual` is its baseline value. Each day is scored only against
    earlier days, so later days never change its score.

    An address that goes inactive after `min_active_days` consecutive active days is scored with
    zeros on its first inactive day, provided that other addresses were active that day.

    `flagged_percent` is the percentage of that day's scored addresses that were flagged. A high
    value suggests a common cause, such as a software update, rather than a single machine.
    """
    daily_activity = materialise(
        with_weights(rows)
        .filter(f"date_day IS NOT NULL AND {ADDRESS_COLUMN} IS NOT NULL")
        .groupBy("date_day", ADDRESS_COLUMN)
        .agg(
            count_requests().alias("total_requests"),
            zero_if_null(sum_traffic()).alias("total_traffic"),
            zero_if_null(count_requests(is_denied())).alias("denied_requests"),
            F.count_distinct("request_url").alias("domains"),
        )
    )
    days = daily_activity.unionByName(
        _find_first_inactive_days(daily_activity, min_active_days)
    )
    is_active = F.col("total_requests") > 0
    lookback = (
        Window.partitionBy(ADDRESS_COLUMN)
        .orderBy(F.unix_date("date_day"))
        .rangeBetween(-history_days, -1)
    )
    z_scores = []
    for measure, noise_floor in _NOISE_FLOORS.items():
        log_value = F.expr(f"ln(greatest(double({measure}), 0) + {noise_floor})")
        mean = F.avg(F.when(is_active, log_value)).over(lookback)
        std = F.greatest(
            F.stddev(F.when(is_active, log_value)).over(lookback), F.lit(_MIN_SPREAD)
        )
        z_scores.append(
            F.struct(
                F.abs((log_value - mean) / std).alias("size"),
                ((log_value - mean) / std).alias("score"),
                F.lit(measure).alias("measure"),
                (F.exp(mean) - noise_floor).alias("usual"),
            )
        )
    scored = materialise(
        days.withColumn("active_days", F.count_if(is_active).over(lookback))
        .withColumn("top", F.greatest(*z_scores))
        .filter(F.col("active_days") >= min_active_days)
        .select(*days.columns, "active_days", "top.measure", "top.usual", "top.score")
    )
    is_anomaly = F.abs("score") >= min_score
    flagged_percent = percent(F.count_if(is_anomaly), F.count("*")).alias(
        "flagged_percent"
    )
    # Safe to broadcast: one row per calendar day, regardless of the size of the log.
    daily_anomaly_rates = F.broadcast(scored.groupBy("date_day").agg(flagged_percent))
    return scored.filter(is_anomaly).join(daily_anomaly_rates, "date_day")


def _find_first_inactive_days(
    daily_activity: DataFrame, min_streak_days: int
) -> DataFrame:
    address_window = Window.partitionBy(ADDRESS_COLUMN).orderBy(F.unix_date("date_day"))
    recent_days = F.count("*").over(address_window.rangeBetween(1 - min_streak_days, 0))
    inactive_next = F.count("*").over(address_window.rangeBetween(1, 1)) == 0
    zeros = [F.lit(0).alias(measure) for measure in _NOISE_FLOORS]
    return (
        daily_activity.withColumn(
            "ends_a_run", (recent_days == min_streak_days) & inactive_next
        )
        .filter("ends_a_run")
        .select(F.date_add("date_day", 1).alias("date_day"), ADDRESS_COLUMN, *zeros)
        .join(
            F.broadcast(daily_activity.select("date_day").distinct()),
            "date_day",
            "semi",
        )
    )
