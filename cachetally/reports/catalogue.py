"""Report registry: look up a report by name and run it on the inputs it requires."""

from pyspark.sql import DataFrame

from cachetally.models import behaviour, blocklist
from cachetally.operators.rollup import union_log_and_summary
from cachetally.reports import (
    bandwidth,
    clients,
    domains,
    estimates,
    load,
    quality,
    standard,
    users,
)
from cachetally.reports.standard import Report

# Reports that give the same result on summary rows as on the underlying requests.
_ADDITIVE_REPORTS: dict[str, Report] = {
    **standard.additive_reports(),
    "daily_report": standard.daily_report,
    "daily_cache_overview": load.daily_cache_overview,
    "client_own_hit_ratios": clients.client_own_hit_ratios,
    "active_clients_rolling_week": clients.active_clients_rolling_week,
    "unusual_client_days": behaviour.unusual_client_days,
    "monthly_usage_by_user": users.monthly_usage_by_user,
    "top_domains_per_user": users.top_domains_per_user,
    "linked_client_identities": users.linked_client_identities,
    "domains_ignoring_case": domains.domains_ignoring_case,
    "domain_cache_efficiency": domains.domain_cache_efficiency,
    "monthly_top_domains": domains.monthly_top_domains,
    "domain_request_spikes": domains.domain_request_spikes,
    "explain_hit_ratio_changes": domains.explain_hit_ratio_changes,
    "approx_clients_by_day": estimates.approx_clients_by_day,
}

# Reports that need request-level rows, so they only cover data retained by the last rotation.
_DETAIL_REPORTS: dict[str, Report] = {
    "last_100_queries": standard.last_queries,
    "client_sessions": clients.client_sessions,
    "auth_challenge_outcomes": clients.auth_challenge_outcomes,
    "polling_clients": clients.polling_clients,
    "cluster_client_behaviour": behaviour.cluster_clients,
    "attribute_anonymous_requests": users.attribute_anonymous_requests,
    "quota_crossings": users.quota_crossings,
    "blocklist_candidates": blocklist.blocklist_candidates,
    "traffic_breakdown": load.traffic_breakdown,
    "fetch_routes_by_day": load.fetch_routes_by_day,
    "hourly_load_profile": load.hourly_load_profile,
    "peak_load_by_day": load.peak_load_by_day,
    "response_time_percentiles": load.response_time_percentiles,
    "failing_upstream_servers": load.failing_upstream_servers,
    "uplink_bandwidth_saved": bandwidth.uplink_bandwidth_saved,
    "logging_gaps": quality.logging_gaps,
    "late_rows_by_day": quality.late_rows_by_day,
    "audit_stored_rows": quality.audit_stored_rows,
    "approx_heavy_domains": estimates.approx_heavy_domains,
    "approx_domain_percentiles": estimates.approx_domain_percentiles,
}

# Reports that compare the log with its summary.
_COMPARISON_REPORTS = {"newly_seen_domains": domains.newly_seen_domains}

REPORT_NAMES = sorted([*_ADDITIVE_REPORTS, *_DETAIL_REPORTS, *_COMPARISON_REPORTS])


def covers_purged_rows(name: str) -> bool:
    """Return whether the report can be computed from the summary table."""
    return name in _ADDITIVE_REPORTS


def run_report(
    name: str, log: DataFrame, summary: DataFrame | None = None, **thresholds: int
) -> DataFrame:
    """Run the named report on the log, including the summary of purged rows where supported.

    `thresholds` accepts `busy_requests` and `busy_bytes` for the daily domain reports.
    """
    if name in _COMPARISON_REPORTS:
        return _COMPARISON_REPORTS[name](
            log, log.limit(0) if summary is None else summary
        )
    if name in _DETAIL_REPORTS:
        return _DETAIL_REPORTS[name](log)
    report = (_ADDITIVE_REPORTS | standard.additive_reports(**thresholds))[name]
    return report(log if summary is None else union_log_and_summary(log, summary))


def register_views(
    log: DataFrame, summary: DataFrame | None = None, **thresholds: int
) -> list[str]:
    """Make the 27 standard reports temporary views, which are computed whenever SQL reads them.

    A report `x_raw` also answers to `_x`, its usual name in a relational copy of the log.
    """
    names = list(standard.standard_reports())
    for name in names:
        report = run_report(name, log, summary, **thresholds)
        report.createOrReplaceTempView(name)
        if name.endswith("_raw"):
            report.createOrReplaceTempView(f"_{name.removesuffix('_raw')}")
    return names
