"""Synthetic edge-case rows for the test tables. Many are deliberately malformed."""

from datetime import date
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from cachetally import schema
from tests.building import (
    SECONDS_PER_DAY,
    START_EPOCH,
    create_arrow_table,
    build_feed_rows,
    line,
    march,
    request,
    build_stock_line,
)

# The last two strings sort in opposite orders in UTF-8 and UTF-16.
_TEXTS = [
    "",
    " ",
    "-",
    "0",
    "A",
    "a",
    "é",
    "e\u0301",
    "\u212a",
    r"CORP\tom",
    r"\N",
    "a\tb\n",
    "'",
]
_TEXTS += ["x" * 300, "\uff5e", "\U0001f600"]
_STATUSES = [
    "TCP_HIT",
    "HIT",
    "HIT\n",
    "tcp_hİt",
    "TCP_MISS",
    "TCP_DENIED",
    "TCP_DENIED ",
    None,
]
_CODES = ["200", "407", "403", "500", "503", "500\n", "5000", "5٠٠", None]
_URLS = [
    "h:443",
    "0:443",
    "[::1]:443",
    "//h/p",
    "http://0/",
    "file:///e",
    "/x",
    "-",
    "a://b?c/d",
]

# Time deltas at, and just above, each threshold used by the reports.
_TIME_DELTAS_SECONDS = [
    0,
    0,
    0.001,
    5,
    5.001,
    60,
    60.001,
    600,
    600.001,
    900,
    900.001,
    1800,
    1800.001,
]


def write_with_edge_case_rows(source_dir: Path, target_dir: Path) -> str:
    """Copy each table with edge-case rows added, shuffled and split across three files."""
    rng = Random(1)
    edge_cases = {
        "access_log": (_log_rows(rng), schema.LOG_SCHEMA),
        "legacy_log": (_legacy_rows(), schema.LOG_SCHEMA),
        "daily_summary": (_summary_rows(), schema.SUMMARY_SCHEMA),
        "stored_rollup": (_summary_rows(), schema.SUMMARY_SCHEMA),
        "dump_lines": (_dump_rows(), schema.FILE_LINES_SCHEMA),
        "raw_lines": (_feed_rows(), schema.FEED_LINES_SCHEMA),
        "archive_lines": (_archive_rows(), schema.FILE_LINES_SCHEMA),
        "proxy_settings": (_settings_rows(), schema.PROXY_SETTINGS_SCHEMA),
    }
    for name, (rows, table_schema) in edge_cases.items():
        edge_case_table = create_arrow_table(rows, table_schema)
        source_table = pq.read_table(
            source_dir / f"{name}.parquet", columns=table_schema.names
        )
        table = pa.concat_tables(
            [source_table.cast(edge_case_table.schema), edge_case_table]
        )
        shuffled_indices = rng.sample(range(len(table)), len(table))
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                table.take(shuffled_indices[part::3]), table_dir / f"{part}.parquet"
            )
    return str(target_dir)


def _log_rows(rng: Random) -> list[dict]:
    rows = [
        {"id": -(2**63)},
        request(-1, -0.5, response_time=2**31 - 1),
        request(-2, 0, response_time=-(2**31), reply_size=-(2**40)),
        request(2**62, 999_999_999_999.999, date_day=date(9999, 12, 31)),
        request(2**62 - 1, 250_000_000_000, date_day=date(1582, 10, 10)),
        request(2**62 - 2, 250_000_000_000.001, date_day=date(1, 1, 1)),
        request(-3, START_EPOCH, response_time=0),
        request(-4, START_EPOCH),
        request(-5, START_EPOCH),
        request(-6, START_EPOCH, request_url=None),
    ]
    timestamp = START_EPOCH - 40 * SECONDS_PER_DAY
    for row_id in range(-2000, -1000):
        timestamp += rng.choice(_TIME_DELTAS_SECONDS)
        row = request(
            row_id,
            timestamp - rng.choice([0, 0, 0, 0, 0, 60, SECONDS_PER_DAY]),
            response_time=rng.choice([None, -1, 0, 1, 5000, 60_000, 200_000_000]),
            client_src_ip_addr=rng.choice(["10.9.9.9"] * 30 + [None, *_TEXTS]),
            request_status=rng.choice(["TCP_DENIED"] * 4 + _STATUSES),
            http_status_code=rng.choice(["407"] * 4 + _CODES),
            reply_size=rng.choice([None, 0, 0, 7, -7, 5_000_000]),
            request_url=rng.choice([None] * 20 + _TEXTS),
            username=rng.choice(["-"] * 9 + ["bo"] * 9 + [None, *_TEXTS]),
            mime_type=rng.choice([None, "", "/x", "TEXT/a/b", "É/x"]),
        )
        rows.append(row)
    return rows


def _legacy_rows() -> list[dict]:
    urls = [None, "http://a\nb/c", " http://a/", *_URLS, *_TEXTS]
    return [request(-n, request_url=url) for n, url in enumerate(urls, 1)]


def _summary_rows() -> list[dict]:
    days = [None, date(2023, 11, 30), march(1), march(18), march(30)]
    rows = [
        {"date_day": day, "request_url": text, "n": 60}
        for day in days
        for text in _TEXTS
    ]
    return [*rows, *rows, {"n": 1}, {"date_day": date(2023, 9, 1), "n": 1, "bytes": 0}]


def _feed_rows() -> list[dict]:
    timestamps = [
        "0",
        "299.999",
        "253402300799.999",
        "253402300800",
        "0" * 50 + "1.5",
        "1.",
        "1.0001",
    ]
    numbers = [
        "-0",
        "+1",
        "1e3",
        "1.0",
        "١",
        "2147483647",
        "-2147483648",
        "2147483648",
        "9" * 19,
    ]
    lines = [
        *[
            "",
            "L",
            "R",
            "R",
            "\U0001f600",
            "\nL",
            " " + line(),
            "l" + line()[1:],
            "Rubbish",
        ],
        *[line(timestamp) for timestamp in timestamps],
        *[line(response_time=number) for number in numbers],
        "R",
        *[line(reply_size=number) for number in numbers],
        *[line(request_url=url) for url in _URLS],
        *[line(username=text) for text in _TEXTS],
        *[
            line().replace(" ", separator) + separator
            for separator in "\t\n\v\f\r\x1c\x85\xa0"
        ],
        *[
            line(request_status="TCP_DENIED", http_status_code="407"),
            f"{line()}\n{line()}",
        ],
    ]
    proxies = ["", "P", "p", "p ", "unlisted"]
    return [
        row
        for i, proxy in enumerate(proxies, 1)
        for row in build_feed_rows(*lines, first_id=-1000 * i, proxy=proxy)
    ]


def _archive_rows() -> list[dict]:
    lines = [
        *[
            "",
            " ",
            "# comment",
            "#" + build_stock_line(),
            line()[1:],
            build_stock_line().replace("/", ""),
        ],
        *[
            build_stock_line(),
            build_stock_line(f"{START_EPOCH}.000"),
            build_stock_line(request_url="-"),
        ],
        build_stock_line(request_status="", server_ip_addr=""),
        build_stock_line(http_status_code="2/0", hier_status=""),
    ]
    rows = [
        {"file_name": name, "line_no": line_no, "line": text}
        for name in ["\uff5e", "\U0001f600"]
        for line_no, text in enumerate(lines, -3)
    ]
    return rows + rows


def _dump_rows() -> list[dict]:
    overrides = [
        *[
            {"username": text}
            for text in ["\\\\\\\n", "\\\r", r"\N\N", r"\\\N", "\\\U0001f600", *_TEXTS]
        ],
        *[{"id": row_id} for row_id in ["-0", "0", r"\-\1", "+1", "9" * 19, ""]],
        *[
            {"date_day": day}
            for day in ["1582-10-10", "0999-12-31", "2024-3-01", "2024-03-01 "]
        ],
        *[{"date_time": time} for time in ["23:59:59", "24:00:00", "00:00:00\\n"]],
        *[
            {"time_since_epoch": time}
            for time in ["253402300799.999", "253402300800", "1.", r"\N"]
        ],
    ]
    records = [request(-i) | override for i, override in enumerate(overrides, 1)]
    text = "\n".join(
        "\t".join(str(row[name]) for name in schema.LOG_SCHEMA.names) for row in records
    )
    return 2 * [
        {"file_name": name, "line_no": 3 * i, "line": dump_line}
        for name in ["\uff5e", "\U0001f600"]
        for i, dump_line in enumerate([*text.split("\n"), "\\", "\\"], -3)
    ]


def _settings_rows() -> list[dict]:
    rows = [
        ("", "0", "+02:00", True),
        ("P", "ACCESS_LOG", "Pacific/Kiritimati", None),
        ("p", "../a b`'", "America/St_Johns", True),
        ("p ", "access_log__rejects", "europe/oslo", False),
    ]
    return [dict(zip(schema.PROXY_SETTINGS_SCHEMA.names, row)) for row in rows]
