"""Predict cache hits from request features, as a baseline for evaluating later cache behaviour."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cachetally.functions.status import is_hit
from cachetally.operators.joins import look_up, with_group_aggregates
from cachetally.scratch import materialise

_FEATURE_COLUMNS = ["request_url", "request_method", "mime_type"]

# Smoothing pseudo-counts: a group's own data outweighs the prior above this many observations.
_PRIOR_REQUESTS = 10
_PRIOR_DOMAIN_OUTCOMES = 3


def predict_cache_hits(log: DataFrame, first_day: date) -> DataFrame:
    """Predict `hit_probability` for each request on or after `first_day`, training on earlier days.

    The probability depends only on domain, method and MIME type, so it is computed once per
    feature combination and then joined to the requests.
    """
    is_training = (F.col("date_day") < first_day) & F.col("request_status").isNotNull()
    is_scored = F.col("date_day") >= first_day
    counts = materialise(
        log.filter(is_training | is_scored)
        .groupBy(_FEATURE_COLUMNS)
        .agg(
            F.count_if(is_training).alias("n"),
            F.count_if(is_training & is_hit()).alias("hits"),
            F.bool_or(is_scored).alias("needed"),
        )
    )
    model = (
        _with_hit_probability(counts)
        .filter("needed")
        .select(*_FEATURE_COLUMNS, "hit_probability")
    )
    requests = log.filter(is_scored).select(
        "id", is_hit().alias("is_hit"), *_FEATURE_COLUMNS
    )
    return look_up(requests, model, _FEATURE_COLUMNS, spread_by="id").drop(
        *_FEATURE_COLUMNS
    )


def _with_hit_probability(counts: DataFrame) -> DataFrame:
    """Add `hit_probability` by hierarchical smoothing, shrinking each level towards the previous.

    The levels are the global rate, method and MIME type, a per-domain odds multiplier, and the full
    feature combination. A level with no training rows has no effect, which handles unseen values.
    """
    global_rate = counts.selectExpr(
        "(ifnull(sum(hits), 0) + 1) / (ifnull(sum(n), 0) + 2)"
    ).first()[0]
    hits, n = F.col("hits"), F.col("n")
    by_content = with_group_aggregates(
        counts,
        {"content_hits": (F.sum, hits), "content_n": (F.sum, n)},
        groups=["request_method", "mime_type"],
        spread_by=["request_url"],
    ).withColumn(
        "rate",
        _smoothed_hit_rate(
            F.col("content_hits"), F.col("content_n"), F.lit(global_rate)
        ),
    )

    rate = F.col("rate")
    by_domain = with_group_aggregates(
        by_content,
        {
            "domain_hits": (F.sum, hits),
            "domain_misses": (F.sum, n - hits),
            "expected_hits": (F.sum, n * rate),
            "expected_misses": (F.sum, n * (1 - rate)),
        },
        groups=["request_url"],
        spread_by=["request_method", "mime_type"],
    )
    hit_weight = rate * _observed_to_expected_ratio("hits")
    miss_weight = (1 - rate) * _observed_to_expected_ratio("misses")
    return by_domain.withColumn(
        "hit_probability",
        _smoothed_hit_rate(hits, n, hit_weight / (hit_weight + miss_weight)),
    )


def _smoothed_hit_rate(hits: Column, n: Column, prior: Column) -> Column:
    return (hits + prior * _PRIOR_REQUESTS) / (n + _PRIOR_REQUESTS)


def _observed_to_expected_ratio(outcome: str) -> Column:
    prior = _PRIOR_DOMAIN_OUTCOMES
    return F.expr(f"(domain_{outcome} + {prior}) / (expected_{outcome} + {prior})")
