"""Test log line parsing and rejection reasons. The malformed lines are synthetic."""

import re
from datetime import date, datetime
from decimal import Decimal
from random import Random
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from cachetally.functions.clock import local_date_time_columns, known_zones
from cachetally.functions.text import extract_domain
from cachetally.operators import parsing
from cachetally.schema import REQUEST_COLUMNS
from tests.building import (
    START_EPOCH,
    create_feed_df,
    create_file_lines_df,
    frame,
    line,
    request,
    build_stock_line,
)
from tests.comparing import assert_same_rows


def test_parses_all_fields(spark):
    text = (
        "L1206000000.999     42 10.0.0.1 TCP_MISS 000 3000000000 GET http://a.example:80/p?q#f"
        " - DIRECT 192.0.2.1 text/html\r"
    )
    row = (
        parsing.parse_command_lines(create_feed_df(spark, text))
        .select(REQUEST_COLUMNS)
        .first()
    )
    assert row[:4] == (Decimal("1206000000.999"), date(2008, 3, 20), "08:00:00", 42)
    assert row[4:10] == (
        "10.0.0.1",
        "TCP_MISS",
        "000",
        3_000_000_000,
        "GET",
        "a.example:80",
    )
    assert row[10:] == ("-", "DIRECT", "192.0.2.1", "text/html")


def test_command_format_rejection_reasons(spark):
    expected_reasons = {
        line(): None,
        "L \t" + line()[1:] + " \r": None,
        line(username="no\xa0break"): None,
        line(
            time="253402300799.999", response_time=-(2**31), reply_size=2**63 - 1
        ): None,
        "": "not_data",
        "R": "not_data",
        " " + line(): "not_data",
        "l" + line()[1:]: "not_data",
        "L": "arity",
        line(mime_type=""): "arity",
        line(mime_type="text/html; charset=utf-8", reply_size="-"): "arity",
        line(time="253402300800"): "number",
        line(time="-1"): "number",
        line(time="1.2345"): "number",
        line(response_time=2**31): "number",
        line(response_time="+1"): "number",
        line(reply_size="12k"): "number",
        line(reply_size="٣"): "number",
    }
    parsed_df = parsing.parse_command_lines(create_feed_df(spark, *expected_reasons))
    assert dict(parsed_df.select("line", "reason").collect()) == expected_reasons


def test_stock_format_rejection_reasons(spark):
    expected_reasons = {
        build_stock_line(): None,
        "": "not_data",
        "# started": "not_data",
        line()[1:]: "arity",
        build_stock_line().replace("DIRECT/", "DIRECT"): "slash",
        build_stock_line(reply_size="-"): "number",
    }
    parsed_df = parsing.parse_stock_lines(
        create_file_lines_df(spark, "a.log", *expected_reasons)
    )
    assert dict(parsed_df.select("line", "reason").collect()) == expected_reasons


def test_stock_format_splits_field_pairs_on_first_slash(spark):
    overrides = {"request_status": "", "http_status_code": "2/0", "server_ip_addr": ""}
    parsed_df = parsing.parse_stock_lines(
        create_file_lines_df(spark, "a.log", build_stock_line(**overrides))
    )
    expected = request(1, **overrides)
    assert parsed_df.select(REQUEST_COLUMNS).first() == tuple(
        map(expected.get, REQUEST_COLUMNS)
    )


def test_fuzzed_line_validation_matches_python_reference(spark):
    rng = Random(7)

    def generate_fuzzed_line() -> str:
        chars = list(line(f"{START_EPOCH}.25"))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(chars))
            chars[pos : pos + rng.randrange(3)] = rng.choice(" \t\n\v\x1f\xa0-+.09e/٣")
        return "".join(chars)

    def is_valid(text: str) -> bool:
        fields = text[1:].encode().split()
        if not text.startswith("L") or len(fields) != 12:
            return False
        numeric_fields = b" ".join([fields[0], fields[1], fields[5]])
        well_formed = re.fullmatch(rb"\d+(\.\d{1,3})? -?\d+ -?\d+", numeric_fields)
        return bool(well_formed) and float(fields[0]) < 253_402_300_800

    lines = [generate_fuzzed_line() for _ in range(3000)]
    parsed_df = parsing.parse_command_lines(create_feed_df(spark, *lines))
    assert_same_rows(
        parsed_df.select("line", parsing.is_valid()), [(t, is_valid(t)) for t in lines]
    )


def test_extract_domain_returns_authority_or_scheme(spark):
    expected_domains = {
        "http://a.example:80/p?q#f": "a.example:80",
        "http://A.Example": "A.Example",
        "http://a.example?next=http://b.example/": "a.example",
        "ftp://ann@a.example/": "ann@a.example",
        "//a.example/p": "a.example",
        f"http://{'a' * 8000}/": "a" * 8000,
        "a.example:443": "a.example",
        "file:///etc": "file",
        "http://0/": "http",
        "0:443": "0",
        "[::1]:443": "[",
        "/x:y": None,
        "-": None,
        "": None,
        None: None,
    }
    urls_df = frame(spark, [(url,) for url in expected_domains], "url string")
    assert (
        dict(urls_df.select("url", extract_domain("url")).collect()) == expected_domains
    )


def test_local_time_handles_midnight_and_dst_transition(spark):
    timestamps = ["1710046799.999", "1710046800", "1710053999.999", "1710054000"]
    parsed_df = parsing.parse_command_lines(
        create_feed_df(spark, *map(line, timestamps)), "America/New_York"
    )
    assert [
        f"{row.date_day} {row.date_time}"
        for row in parsed_df.orderBy("line_id").collect()
    ] == [
        "2024-03-09 23:59:59",
        "2024-03-10 00:00:00",
        "2024-03-10 01:59:59",
        "2024-03-10 03:00:00",
    ]


def test_local_time_matches_zoneinfo_for_all_iana_zones(spark):
    zones_df = frame(spark, list(known_zones().items()), "name string, zone string")
    local_columns = local_date_time_columns(F.lit(START_EPOCH), F.col("zone"))
    expected = {
        name: datetime.fromtimestamp(START_EPOCH, ZoneInfo(name))
        for name in known_zones()
    }
    assert_same_rows(
        zones_df.select("name", *local_columns.values()),
        [(name, dt.date(), f"{dt:%H:%M:%S}") for name, dt in expected.items()],
    )


@pytest.mark.parametrize("zone", ["+02:00", "europe/oslo", "Local/Office", ""])
def test_rejects_non_iana_time_zones(spark, zone):
    with pytest.raises(ValueError, match="not an IANA time zone"):
        parsing.parse_command_lines(create_feed_df(spark, line()), zone)
