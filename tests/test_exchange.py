"""Tests for importing malformed dumps and writing pseudonymised copies. All rows are synthetic."""

import hmac

import pytest

from cachetally.jobs.dump_import import import_dump
from cachetally.jobs.ingest import LoadReport, ingest_lines
from cachetally.jobs.log_table import get_quarantine_table
from cachetally.jobs.pseudonyms import pseudonymise_history, pseudonymised
from cachetally.operators.rollup import summarise
from cachetally.schema import LOG_SCHEMA, MissingColumnsError
from cachetally.sources.text_files import read_text_lines
from tests.building import (
    create_feed_df,
    create_file_lines_df,
    line,
    create_log_df,
    request,
)
from tests.comparing import assert_same_rows
from tests.stopping import check_crash_recovery


def _build_tsv_record(record_id: object, **overrides) -> str:
    fields = request(0) | {"id": record_id} | overrides
    return "\t".join(str(fields[name]) for name in LOG_SCHEMA.names)


def test_import_parses_both_escape_styles_and_quarantines_bad_records(
    spark, log, tmp_path
):
    records = [
        _build_tsv_record(
            7,
            date_day="0000-00-00",
            date_time=r"\N",
            request_url=r"\\N",
            username=r"CORP\\tom",
        ),
        _build_tsv_record(
            8,
            username=r"a\tb\nc\0\Z\B\N",
            hier_status="a\\\tb\\\n\\\nc",
            mime_type="x\r\\\\",
        ),
        _build_tsv_record("007", username="too late"),
        _build_tsv_record(9, username="bare\ttab"),
        "",
        _build_tsv_record(r"\N"),
        _build_tsv_record(10, date_day="2023-02-29"),
        _build_tsv_record(11, reply_size="12k"),
        _build_tsv_record(12) + "\\",
    ]
    (tmp_path / "log.txt").write_bytes("\n".join(records).encode())
    assert import_dump(read_text_lines(spark, str(tmp_path)), log) == LoadReport(
        2, 0, 7, 0
    )

    first = request(7, date_day=None, request_url=r"\N", username=r"CORP\tom")
    second = request(
        8, username="a\tb\nc\0\x1aBN", hier_status="a\tb\n\nc", mime_type="x\r\\"
    )
    assert_same_rows(
        log.read().select(LOG_SCHEMA.names), create_log_df(spark, first, second)
    )
    reasons = ["duplicate", "arity", "arity", "value", "value", "value", "cut"]
    rejected_df = get_quarantine_table(log).read().select("line_no", "line", "reason")
    assert_same_rows(rejected_df, zip(range(5, 12), records[2:], reasons, strict=True))

    ingest_lines(create_feed_df(spark, line()), log)
    assert log.read().filter("line_id = 1").first().id == 9


def test_import_recovers_from_crash_after_any_write(spark):
    lines_df = create_file_lines_df(
        spark, "log.txt", _build_tsv_record(2), _build_tsv_record(2), "cut"
    )

    def setup(warehouse):
        log = warehouse.table("log")

        def verify():
            assert_same_rows(log.read().select("id", "line_no"), [(2, 1)])
            assert_same_rows(
                get_quarantine_table(log).read().select("line_no"), [(2,), (3,)]
            )

        return lambda: import_dump(lines_df.union(lines_df), log), verify

    check_crash_recovery(spark, setup)


def test_import_supports_column_mapping_and_rejects_missing_columns(spark, log):
    columns = [
        "note",
        *[name.replace("hier_status", "route") for name in LOG_SCHEMA.names],
    ]
    lines_df = create_file_lines_df(
        spark, "log.txt", f"ignored\t{_build_tsv_record(1)}"
    )
    with pytest.raises(MissingColumnsError, match="hier_status"):
        import_dump(lines_df, log, columns)
    assert log.warehouse.attach_tables() == []
    import_dump(lines_df, log, columns, {"route": "hier_status"})
    assert_same_rows(
        log.read().select(LOG_SCHEMA.names), create_log_df(spark, request(1))
    )


@pytest.mark.parametrize("secret", ["made-up", "made-up and longer than a block " * 3])
def test_pseudonyms_match_hmac_and_preserve_anonymous_values(spark, secret):
    names = ["ann", "Ann", "é", " ", "-", "", None]
    log_df = create_log_df(
        spark,
        *[request(1, username=name, request_url="a@b:c@d.example") for name in names],
    )
    digests = [
        hmac.new(secret.encode(), name.encode(), "sha256").hexdigest()[:32]
        for name in names[:4]
    ]
    expected = [(name, "d.example") for name in digests + names[4:]]
    assert_same_rows(
        pseudonymised(log_df, secret).select("username", "request_url"), expected
    )


def test_pseudonymised_copies_omit_client_identifiers_and_lineage(
    spark, warehouse, log
):
    ingest_lines(create_feed_df(spark, line()), log)
    targets = warehouse.table("log_copy"), warehouse.table("summary_copy")
    pseudonymise_history(log.read(), summarise(log.read()), "made-up", *targets)
    log_row, summary_row = (table.read().first() for table in targets)
    assert log_row.username == summary_row.username
    assert not {"ann", "10.0.0.1", "north"} & {*log_row, *summary_row}
    assert log.read().first().username == "ann"


def test_pseudonymise_recovers_from_crashes_and_only_overwrites_own_output(spark, log):
    log_df = create_log_df(spark, request(1))

    def setup(warehouse):
        targets = warehouse.table("log"), warehouse.table("summary")

        def verify():
            assert [table.read().count() for table in targets] == [1, 1]

        return (
            lambda: pseudonymise_history(
                log_df, summarise(log_df), "made-up", *targets
            ),
            verify,
        )

    check_crash_recovery(spark, setup)
    ingest_lines(create_feed_df(spark, line()), log)
    with pytest.raises(ValueError, match="already holds rows"):
        pseudonymise_history(
            log_df, summarise(log_df), "made-up", log, log.companion("summary")
        )
