"""Test tables, table metadata, text files, dumps and scratch space. Corrupt files are synthetic."""

import gzip
from pathlib import Path

import pytest

from cachetally.files import SharedPath
from cachetally.jobs.conversion import copy_log
from cachetally.jobs.ingest import ingest_lines
from cachetally.jobs.rotation import rotate
from cachetally.schema import LOG_SCHEMA, MissingColumnsError
from cachetally.scratch import materialise, new_scratch_path
from cachetally.sources import datasets
from cachetally.sources.days import day_partition_filter, count_rows_per_day
from cachetally.sources.notes import MetadataStore
from cachetally.sources.ranges import compute_covering_ranges
from cachetally.sources.text_files import read_text_lines
from cachetally.sources.warehouse import Warehouse
from tests.building import (
    SECONDS_PER_DAY,
    START_EPOCH,
    create_feed_df,
    line,
    create_log_df,
    march,
    request,
)
from tests.comparing import assert_same_rows


def test_attaches_and_updates_existing_tables_without_metastore(spark, tmp_path):
    warehouse_dir = tmp_path / "my logs+%41é"
    old_warehouse = Warehouse(spark, "earlier_session", str(warehouse_dir))
    ingest_lines(
        create_feed_df(spark, line(), line(START_EPOCH + SECONDS_PER_DAY)),
        old_warehouse.table("log"),
    )

    new_warehouse = Warehouse(spark, "later_session", str(warehouse_dir))
    assert new_warehouse.attach_tables() == ["log"]
    log = new_warehouse.table("log")
    ingest_lines(
        create_feed_df(spark, line(START_EPOCH + SECONDS_PER_DAY), first_id=3), log
    )
    rotate(log, new_warehouse.table("summary"), march(2))
    assert_same_rows(log.read().select("id"), [(2,), (3,)])
    assert count_rows_per_day(log.files()) == {"2024-03-02": 2}
    assert list(tmp_path.iterdir()) == [warehouse_dir]


def test_rejects_destructive_operations_on_external_table(
    spark, warehouse, log, tmp_path
):
    log_df = create_log_df(spark, request(1))
    log_df.write.partitionBy("date_day").saveAsTable(
        log.full_name, path=str(tmp_path / "theirs")
    )
    summary = warehouse.table("summary")
    for operation in (
        lambda: rotate(log, summary, march(2)),
        lambda: log.drop_days(["2024-03-01"]),
        lambda: log.overwrite_days(log_df),
        log.clear,
    ):
        with pytest.raises(ValueError, match="external table"):
            operation()
    assert_same_rows(log.read().select(LOG_SCHEMA.names), log_df)
    assert not summary.exists()


def test_rejects_table_location_with_unknown_files(spark, warehouse, log):
    spark.range(1).write.parquet((warehouse.folder / log.name).uri)
    with pytest.raises(ValueError, match="no known table"):
        ingest_lines(create_feed_df(spark, line()), log)
    assert not log.exists()


def test_partitions_by_day_including_null_partition(spark, log, capsys):
    copy_log(
        create_log_df(
            spark,
            request(1),
            request(2, START_EPOCH + SECONDS_PER_DAY),
            request(3, None),
        ),
        log,
    )
    assert log.days() == [None, "2024-03-01", "2024-03-02"]
    filtered_df = log.read().filter(day_partition_filter([None, "2024-03-02"]))
    assert_same_rows(filtered_df.select("id"), [(2,), (3,)])
    filtered_df.explain("formatted")
    assert "PartitionFilters: [((date_day" in capsys.readouterr().out

    log.drop_days([None, "2024-03-01"])
    assert_same_rows(log.read().select("id"), [(2,)])
    log.drop_days(["2024-03-02"])
    assert log.files().isEmpty()


def test_writes_multiple_files_only_for_skewed_partition(spark, warehouse):
    skewed_df = spark.range(900_000).selectExpr(
        "xxhash64(id) AS id",
        "date_add(DATE '2024-03-01', int(IF(id < 600000, 0, 1 + id % 10))) AS date_day",
    )
    table = warehouse.table("skewed").ensure(skewed_df.schema, by_day=True)
    table.append(skewed_df, sort_by=["id"])
    file_counts = count_rows_per_day(table.files())
    assert file_counts.pop("2024-03-01") >= 4
    assert list(file_counts.values()) == [1] * 10


def test_append_ignores_temporary_files_from_aborted_write(spark, tmp_path):
    table = Warehouse(spark, "leftovers", str(tmp_path)).table("numbers")
    table.ensure(spark.range(0).schema)
    spark.range(5).write.parquet(
        f"{tmp_path}/numbers/_temporary/0/task_202403010000_0001_m_000000"
    )
    table.append(spark.range(7, 8))
    assert_same_rows(table.read(), [(7,)])


@pytest.mark.parametrize("name", ["", "a b", "../a", "a`b", "a.b"])
def test_rejects_invalid_table_names(warehouse, name):
    with pytest.raises(ValueError, match="no table or database name"):
        warehouse.table(name)


def test_metadata_falls_back_to_last_valid_version(spark, tmp_path):
    metadata = MetadataStore(SharedPath(spark, str(tmp_path)))
    metadata.update(last_id=1, time_zone="UTC")
    metadata.update(last_id=2)
    assert (metadata.get("last_id"), metadata.get("time_zone")) == (2, "UTC")

    latest_file = tmp_path / "even.json"
    latest_file.write_text(latest_file.read_text()[:10])
    assert metadata.get("last_id") == 1
    metadata.update(last_id=3)
    assert metadata.get("last_id") == 3


def test_lines_are_numbered_per_file_across_input_splits(spark, tmp_path):
    lines = [
        f"line {line_no}\rstill the same" if line_no % 7 else ""
        for line_no in range(1, 200)
    ]
    (tmp_path / "plain.log").write_bytes("\n".join(lines).encode())
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "packed.log.gz").write_bytes(gzip.compress(b"first\nsecond\n"))
    (tmp_path / ".unfinished").write_text("not yet")

    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    lines_df = read_text_lines(small_split_session, str(tmp_path))
    assert_same_rows(
        lines_df.selectExpr("substring_index(file_name, '/', -1)", "line_no", "line"),
        [
            *[("plain.log", line_no, text) for line_no, text in enumerate(lines, 1)],
            ("packed.log.gz", 1, "first"),
            ("packed.log.gz", 2, "second"),
        ],
    )


def test_strips_byte_order_mark_only_at_start_of_file(spark, tmp_path):
    (tmp_path / "a.log").write_bytes("\ufefffirst\n\ufeffsecond".encode())
    lines_df = read_text_lines(spark, str(tmp_path)).select("line_no", "line")
    assert_same_rows(lines_df, [(1, "first"), (2, "\ufeffsecond")])


def test_covering_ranges_include_all_values_and_exclude_largest_gaps(spark):
    outliers_df = spark.range(1).selectExpr(
        "explode(array(-9223372036854775808L, 5L, 90000L)) AS id"
    )
    ranges = compute_covering_ranges(
        spark.range(100_000, 101_000).union(outliers_df), "id"
    )
    assert (
        ranges[:3] == [(-(2**63), -(2**63)), (5, 5), (90_000, 90_000)]
        and len(ranges) <= 32
    )
    covered_ids = [id for low, high in ranges[3:] for id in range(low, high + 1)]
    assert covered_ids == list(range(100_000, 101_000))
    assert compute_covering_ranges(spark.range(0), "id") == []


def test_rejects_default_local_warehouse_on_cluster(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="location that all executors share"):
        Warehouse(spark, "unplaced")
    assert Warehouse(spark, "mounted", str(tmp_path)).folder.uri == f"file:{tmp_path}"


def test_rejects_dataset_with_missing_columns(spark, tmp_path):
    create_log_df(spark, request(1)).drop("username").write.parquet(
        f"{tmp_path}/access_log.parquet"
    )
    with pytest.raises(MissingColumnsError, match="username"):
        datasets.access_log(spark, str(tmp_path))


def test_intermediate_results_use_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert new_scratch_path(spark).startswith(f"file:{checkpoint_dir}/")
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = materialise(spark.range(3))
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert checkpointed_df.count() == 3
