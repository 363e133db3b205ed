"""End-to-end CLI tests, from input files to reports."""

import json
from datetime import datetime, timezone
from uuid import uuid4

import pytest

from cachetally.cli import main
from cachetally.cli.arguments import day_or_age
from cachetally.schema import LOG_SCHEMA, PROXY_SETTINGS_SCHEMA
from cachetally.sources.warehouse import Warehouse
from tests.building import (
    SECONDS_PER_DAY,
    START_EPOCH,
    create_feed_df,
    line,
    create_log_df,
    march,
    request,
    build_stock_line,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    yield Warehouse(spark, f"cli_{uuid4().hex}", str(tmp_path / "warehouse"))
    spark.catalog.setCurrentDatabase("default")


@pytest.fixture
def run(warehouse, tmp_path):
    """Return a CLI runner that expands ~ in the command to the test's temporary directory."""
    settings_file = tmp_path / "settings.txt"
    settings_file.write_text(f"--database={warehouse.database}\n")

    def run_command(command: str, *extra_args: str) -> None:
        main(
            [
                *command.replace("~", str(tmp_path)).split(),
                *extra_args,
                f"@{settings_file}",
            ]
        )

    return run_command


def test_reports_are_unchanged_after_log_rotation(
    spark, run, warehouse, tmp_path, capsys
):
    lines_df = create_feed_df(
        spark,
        line(request_status="TCP_HIT"),
        line(),
        line(START_EPOCH + SECONDS_PER_DAY),
    )
    lines_df.write.parquet(f"{tmp_path}/lines")
    run("ingest ~/lines --report overview")
    run("rollup --last-day 2024-03-01")
    assert warehouse.table("daily_rollup").days() == ["2024-03-01"]
    run("reconcile")
    assert "|2024-03-02|1|0|100|0|1|0|0|" in capsys.readouterr().out.replace(" ", "")
    run("rollup --first-day 2024-03-02")
    run("sketch")
    run("compact")
    run("rotate --cutoff 2024-03-02")
    run("publish --busy-requests 1")

    assert warehouse.table("access_log").read().count() == 1
    for name in ("overview", "requests_by_day"):
        daily_df = warehouse.table(name).read().select("date_day", "total_requests")
        assert_same_rows(daily_df, [(march(1), 2), (march(2), 1)])
    assert warehouse.table("most_requested_domains_by_day").read().count() == 1

    run(
        "report hit_ratios_by_day --last-day 2024-03-01 --format json --output ~/report"
    )
    report_json = "".join(part.read_text() for part in tmp_path.glob("report/*.json"))
    expected = {
        "date_day": "2024-03-01",
        "request_hit_ratio": 50.0,
        "byte_hit_ratio": 50.0,
    }
    assert json.loads(report_json) == expected

    run("sql", "SELECT sum(bytes) AS sum FROM daily_rollup")
    run("sql", "SELECT sum(total_traffic) AS sum FROM total_traffic_by_day")
    assert capsys.readouterr().out.count("|300|") == 2
    run("reach")
    assert "|2024-02-26|a.example|2|1|" in capsys.readouterr().out.replace(" ", "")
    run("report newly_seen_domains")
    assert "a.example" not in capsys.readouterr().out
    run("predict load 2024-03-02")
    assert "|2024-03-02|0|1|0.0|" in capsys.readouterr().out.replace(" ", "")


def test_report_supports_threshold_and_ignore_case_options(
    spark, run, tmp_path, capsys
):
    legacy_df = create_log_df(spark, request(1), request(2, request_url="A.example"))
    legacy_df.write.parquet(f"{tmp_path}/old")
    run("convert ~/old")
    for flag, is_listed in {"": False, "--ignore-case": True}.items():
        run(f"report most_requested_domains_by_day --busy-requests 1 {flag}")
        assert (".example" in capsys.readouterr().out) == is_listed
    with pytest.raises(SystemExit, match="standard reports"):
        run("report client_sessions --ignore-case")


def test_text_files_are_loaded_recovered_and_backfilled(run, warehouse, tmp_path):
    auth_challenge = line(request_status="TCP_DENIED", http_status_code="407")
    for folder, lines in {
        "sent": [line(), "L" + build_stock_line(START_EPOCH + 1), auth_challenge],
        "own": [
            build_stock_line(),
            build_stock_line(START_EPOCH + 1),
            build_stock_line(START_EPOCH + 2),
        ],
    }.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "a.log").write_text("\n".join(lines))
    run("load-folder ~/sent --skip-challenges --live-reports --checkpoint ~/checkpoint")
    assert warehouse.table("access_log__hit_ratios").read().first().total_requests == 1
    with pytest.raises(SystemExit, match="count rows twice"):
        run("stream hit-ratios ~/warehouse/access_log ratios --checkpoint ~/other")
    run("recover --files")
    run("backfill ~/own")
    run("import-stock ~/own --table own_log")

    for name in ("access_log", "own_log"):
        timestamps_df = warehouse.table(name).read().select("id", "time_since_epoch")
        assert_same_rows(
            timestamps_df,
            [(1, START_EPOCH), (2, START_EPOCH + 1), (3, START_EPOCH + 2)],
        )


def test_converted_legacy_log_round_trips_through_dump(spark, run, warehouse, tmp_path):
    legacy_df = create_log_df(
        spark,
        request(7, START_EPOCH + SECONDS_PER_DAY, request_url="http://a.example/page"),
    )
    legacy_df.withColumnRenamed("username", "login").write.parquet(f"{tmp_path}/old")
    run("convert ~/old --full-urls --time-zone America/Lima --rename login=username")
    run("export ~/dump")
    run("import-dump ~/dump --table restored")
    expected_df = create_log_df(
        spark,
        request(
            7, START_EPOCH + SECONDS_PER_DAY, date_day=march(1), date_time="19:00:00"
        ),
    )
    assert_same_rows(
        warehouse.table("restored").read().select(LOG_SCHEMA.names), expected_df
    )


def test_pseudonymise_copies_log_with_hashed_usernames(spark, run, warehouse, tmp_path):
    create_log_df(spark, request(7)).write.parquet(f"{tmp_path}/old")
    (tmp_path / "secret").write_text("made up for the test\n")
    run("convert ~/old")
    run(f"pseudonymise --secret-file ~/secret --into {warehouse.database}_open")
    assert (
        len(spark.table(f"{warehouse.database}_open.access_log").first().username) == 32
    )


def test_fleet_rotating_stream_and_refresh_commands_load_feed(
    spark, run, warehouse, tmp_path
):
    create_feed_df(spark, line(), "R", line()).write.parquet(f"{tmp_path}/lines")
    (tmp_path / "fleet.csv").write_text(
        f"{','.join(PROXY_SETTINGS_SCHEMA.names)}\nnorth,branch,,true\n"
    )
    run("ingest-fleet ~/lines ~/fleet.csv")
    run("ingest-rotating ~/lines --table rotating")
    run("stream ingest ~/lines live --checkpoint ~/checkpoint")
    run("refresh ~/lines --start-from rotating")

    counts = {
        name: warehouse.table(name).read().count()
        for name in ("branch", "rotating", "live")
    }
    assert counts == {"branch": 2, "rotating": 1, "live": 2}
    assert warehouse.table("daily_totals").read().first().total_requests == 3


def test_stream_fleet_applies_updated_settings(spark, run, warehouse, tmp_path):
    for line_id, table in enumerate(["before", "after"]):
        (tmp_path / "fleet.csv").write_text(
            f"{','.join(PROXY_SETTINGS_SCHEMA.names)}\nnorth,{table},,\n"
        )
        create_feed_df(spark, line(), first_id=line_id).write.mode("append").parquet(
            f"{tmp_path}/lines"
        )
        run("stream-fleet ~/lines ~/fleet.csv --checkpoint ~/checkpoint")
        assert_same_rows(warehouse.table(table).read().select("line_id"), [(line_id,)])


def test_cutoff_accepts_date_or_relative_age():
    assert day_or_age("2024-03-18") == march(18)
    assert (datetime.now(timezone.utc).date() - day_or_age("30d")).days == 30


def test_plan_runs_on_data_directory(run, data_root, capsys):
    run("plan requests_by_day", str(data_root / "sf0.001"))
    assert "total_requests" in capsys.readouterr().out
