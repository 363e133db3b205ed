"""SQL fragments shared by multiple plans."""

# Union of the log and its summary, with each row weighted by its request count `n`.
HISTORY_SQL = """
    SELECT date_day, client_src_ip_addr, username, request_url, request_status, n, bytes
    FROM daily_summary
    UNION ALL
    SELECT date_day, client_src_ip_addr, username, request_url, request_status, 1, reply_size
    FROM access_log
"""

OUTCOME_SQL = """
    CASE WHEN ends_with(request_status, 'HIT') THEN 'hit'
         WHEN ends_with(request_status, 'MISS') THEN 'miss'
         WHEN request_status = 'TCP_DENIED' THEN 'denied'
         ELSE 'other' END
"""

# Extracts the domain from the `url` column; the log stores only this part.
DOMAIN_OF_URL_SQL = """
    coalesce(
        nullif(nullif(regexp_extract(url, '^(?:[^:/?#]+:)?//([^/?#]*)', 1), ''), '0'),
        nullif(regexp_extract(url, '^([^:/?#]+):', 1), ''))
"""

# Regex matching one whitespace-delimited field.
FIELD_SQL = r"'[^ \t\r\n\v\f]+'"


def _cast_fields_sql(split_lines_sql: str) -> str:
    """Build SQL that casts the twelve strings in array `f` to log columns and flags valid rows."""
    return rf"""
        SELECT * EXCLUDE (f, url, moment),
            {DOMAIN_OF_URL_SQL} AS request_url,
            moment::DATE AS date_day,
            strftime(moment, '%H:%M:%S') AS date_time,
            coalesce(len(f) = 12 AND year(moment) < 10000
                AND response_time IS NOT NULL AND reply_size IS NOT NULL, false) AS valid
        FROM (
            SELECT *,
                if(regexp_full_match(f[1], '[0-9]+(\.[0-9]{{1,3}})?'),
                    try_cast(f[1] AS DECIMAL(15, 3)), NULL) AS time_since_epoch,
                make_timestamp(floor(time_since_epoch)::BIGINT * 1000000) AS moment,
                if(regexp_full_match(f[2], '-?[0-9]+'),
                    try_cast(f[2] AS INTEGER), NULL) AS response_time,
                if(regexp_full_match(f[6], '-?[0-9]+'),
                    try_cast(f[6] AS BIGINT), NULL) AS reply_size,
                f[3] AS client_src_ip_addr, f[4] AS request_status, f[5] AS http_status_code,
                f[7] AS request_method, f[8] AS url, f[9] AS username, f[10] AS hier_status,
                f[11] AS server_ip_addr, f[12] AS mime_type
            FROM ({split_lines_sql}))
    """


# All data lines in `raw_lines`, with parsed columns, `field_count` and a `valid` flag.
DATA_LINES_SQL = _cast_fields_sql(f"""
    SELECT *, regexp_extract_all(substr(line, 2), {FIELD_SQL}) AS f, len(f)::INTEGER AS field_count
    FROM raw_lines WHERE starts_with(line, 'L')
""")

VALID_LINES_SQL = (
    f"SELECT * EXCLUDE (valid, field_count) FROM ({DATA_LINES_SQL}) WHERE valid"
)

_SPLIT_STOCK_LINES = f"""
    SELECT file_name, line_no,
        g[1:3] || [split_part(g[4], '/', 1), substr(g[4], strpos(g[4], '/') + 1)] || g[5:8]
            || [split_part(g[9], '/', 1), substr(g[9], strpos(g[9], '/') + 1), g[10]] AS f
    FROM (SELECT DISTINCT *, regexp_extract_all(line, {FIELD_SQL}) AS g FROM archive_lines)
    WHERE len(g) = 10 AND contains(g[4], '/') AND contains(g[9], '/')
"""

VALID_STOCK_LINES_SQL = f"SELECT * EXCLUDE (valid) FROM ({_cast_fields_sql(_SPLIT_STOCK_LINES)}) WHERE valid"
