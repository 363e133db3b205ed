"""Parquet tables in Spark's catalog, modified only through SQL statements.

Overwrites and deletes are only allowed on tables whose files the warehouse owns. External tables
that point to any other location support only reads and appends.
"""

from __future__ import annotations

import json
import re
import secrets
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cachetally.files import SharedPath
from cachetally.schema import require_columns
from cachetally.scratch import new_scratch_path
from cachetally.session import clone_session
from cachetally.sources.days import (
    Day,
    in_files,
    lay_out,
    day_partition_filter,
    count_rows_per_day,
)
from cachetally.sources.leases import Lease, check_lease
from cachetally.sources.notes import MetadataStore

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z0-9_]+")
_METADATA_FOLDER = "_notes"
_LEASES_FOLDER = "_leases"

# Spark's directory prefix for day partitions, and its partition value for null dates.
_DAY_PARTITION_PREFIX = "date_day="
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_COMPACTED_FILE_BYTES = 64 * 1024**2
_FILE_PER_TASK_CONF = {
    # Read each file in its own task.
    "spark.sql.files.maxPartitionBytes": "64g",
    "spark.sql.files.openCostInBytes": "64g",
    # Otherwise Spark sorts each task's rows by day, even if they all belong to the same day.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
    # Otherwise a union of single-partition DataFrames collapses into a single task.
    "spark.sql.unionOutputPartitioning": "false",
}


class Warehouse:
    """A database in Spark's catalog, created if it does not exist (at `location`, if given).

    On a cluster, a local file system path is rejected unless passed explicitly as `location`,
    because Spark's default warehouse directory is only visible to one machine.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = _normalise_identifier(database)
        location_clause = (
            f"LOCATION {_sql_string_literal(location)}" if location else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` {location_clause}")
        encoded_location = spark.catalog.getDatabase(self.database).locationUri
        self.folder = SharedPath(spark, unquote(encoded_location))
        is_on_cluster = not spark.sparkContext.master.startswith("local")
        if is_on_cluster and not location and self.folder.uri.startswith("file:"):
            raise RuntimeError(
                f"give {self.database} a location that all executors share"
            )

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self, name)

    def attach_tables(self) -> list[str]:
        """Register tables from earlier sessions in the catalog and return their names."""
        names = (self.folder / _METADATA_FOLDER).names()
        return [name for name in names if self.table(name).exists()]


class Table:
    """A Parquet table with at most one partition column (usually `date_day`), or a view of one."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = _normalise_identifier(name)
        self.full_name = f"`{warehouse.database}`.`{self.name}`"
        self.notes = MetadataStore(warehouse.folder / _METADATA_FOLDER / self.name)
        self._own_folder = warehouse.folder / self.name
        self._lease_folder = warehouse.folder / _LEASES_FOLDER / self.name
        self._fixed_details: dict[str, Any] = {}

    def lease(self) -> Lease:
        """Return a new lease for the table. Every job must hold one while modifying the table."""
        return Lease(self._lease_folder)

    def companion(self, suffix: str) -> Table:
        """Return an auxiliary table associated with this one, such as its quarantine table."""
        return self.warehouse.table(f"{self.name}__{suffix}")

    def exists(self) -> bool:
        """Return whether the table exists, registering it if an earlier session created it."""
        return self.spark.catalog.tableExists(self.full_name) or self._attach()

    @property
    def schema(self) -> StructType:
        self.exists()
        return self.spark.table(self.full_name).schema

    def ensure(
        self,
        schema: StructType,
        *,
        by_day: bool = False,
        partition_by: str | None = None,
        extra: StructType | None = None,
    ) -> Table:
        """Create the table if it is missing; raise if it exists but lacks a column of `schema`.

        Missing columns of `extra` are added instead of raising an error.
        """
        if self.exists():
            require_columns(
                self.spark.table(self.full_name), schema.names, self.full_name
            )
            return self.extend(extra) if extra else self
        if self._own_folder.names():
            raise ValueError(
                f"{self._own_folder.uri} holds files that belong to no known table"
            )
        columns_ddl = _column_definitions(StructType([*schema, *(extra or [])]))
        self.notes.reset(columns=columns_ddl, by_day=by_day, partition_by=partition_by)
        self.spark.sql(self._definition(self.notes.read()))
        return self

    def define_view(self, query: str, source: Table) -> None:
        """Create or replace this view from `query`, substituting `source` for `{rows}`."""
        view_sql = query.format(rows=source.full_name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name} AS {view_sql}")
        if self.notes.get("view") != query:
            self.notes.reset(view=query, source=source.name)

    def extend(self, schema: StructType) -> Table:
        """Create the table, or add any missing columns of `schema` without rewriting data files."""
        if not self.exists():
            return self.ensure(schema)
        existing_columns = {name.lower() for name in self.schema.names}
        missing_fields = StructType(
            [field for field in schema if field.name.lower() not in existing_columns]
        )
        if missing_fields:
            columns_ddl = _column_definitions(missing_fields)
            self.spark.sql(f"ALTER TABLE {self.full_name} ADD COLUMNS ({columns_ddl})")
            self.notes.update(columns=_column_definitions(self.schema))
        return self

    def read(self) -> DataFrame:
        """Read the table, refreshing it first to pick up writes from other sessions."""
        if self.exists():
            self.spark.catalog.refreshTable(self.full_name)
        return self.spark.table(self.full_name)

    def days(self, predicate: Column | None = None) -> list[Day]:
        """List day partitions matching `predicate` in ascending order, without reading data files."""
        self.require_stored_by_day()
        days_df = self.spark.sql(f"SHOW PARTITIONS {self.full_name}").selectExpr(
            "try_cast(substring_index(partition, '=', -1) AS date) AS date_day"
        )
        if predicate is not None:
            days_df = days_df.filter(predicate)
        sortable_df = days_df.selectExpr(
            "date_day IS NOT NULL", "unix_date(date_day)", "string(date_day)"
        )
        return [day for _, _, day in sorted(sortable_df.collect())]

    def files(self) -> DataFrame:
        """Return the `path`, `length` and `date_day` of each data file without opening it."""
        self.require_stored_by_day()
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        day = F.regexp_extract("path", "/date_day=([^/]*)/[^/]*$", 1).try_cast("date")
        files_df = reader.load(self._details()["location"])
        return files_df.select("path", "length", day.alias("date_day"))

    def file_marks(self, days: Iterable[Day] | None = None) -> dict[str, str]:
        """Return a JSON-serialisable digest of the file listing for each of `days` (default: all)."""
        folder = SharedPath(self.spark, self._details()["location"])
        names = (
            folder.names()
            if days is None
            else [_DAY_PARTITION_PREFIX + (day or _NULL_PARTITION) for day in days]
        )
        return {
            n: (folder / n).listing_digest()
            for n in names
            if n.startswith(_DAY_PARTITION_PREFIX)
        }

    def days_changed_since(self, digests: Mapping[str, str]) -> list[Day]:
        """Return the days whose files have changed since `file_marks` returned `digests`."""
        changed_partitions = [
            name
            for name, digest in self.file_marks().items()
            if digests.get(name) != digest
        ]
        days = [
            unquote(name.removeprefix(_DAY_PARTITION_PREFIX))
            for name in changed_partitions
        ]
        return [None if day == _NULL_PARTITION else day for day in days]

    def find_unlisted_days(self) -> None:
        """Recover partitions into the catalog that an interrupted write or another session added."""
        if self._partition_columns():
            self.spark.catalog.recoverPartitions(self.full_name)

    def is_stored_by_day(self) -> bool:
        return self._partition_columns() == ["date_day"]

    def require_stored_by_day(self) -> None:
        """Raise unless `date_day` is the only partition column, as per-day operations require."""
        if not self.is_stored_by_day():
            raise ValueError(f"table {self.full_name} is not partitioned by date_day")

    def require_own_files(self) -> None:
        """Raise unless this is a managed table or this warehouse created its files."""
        if self._is_external() and not self._was_made_here():
            raise ValueError(
                f"{self.full_name} is an external table; its rows are never deleted"
            )

    def append(
        self,
        rows: DataFrame,
        sort_by: Sequence[str] = (),
        sizes: Mapping[Day, int] | None = None,
    ) -> None:
        """Append `rows`. As in all writes, columns are matched by name and missing ones are null.

        For day-partitioned tables, rows are first counted per day unless `sizes` provides the
        counts, so cache `rows` if it is expensive to compute.
        """
        rows = self._aligned(rows)
        if not self.is_stored_by_day():
            partition_columns = self._partition_columns()
            rows = rows.hint("rebalance", *partition_columns)
            self._insert(
                "INTO",
                (
                    rows.sortWithinPartitions(*partition_columns, *sort_by)
                    if sort_by
                    else rows
                ),
            )
        elif sizes := count_rows_per_day(rows) if sizes is None else sizes:
            self._insert("INTO", lay_out(rows, sizes, sort_by))

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table with `rows`, writing one file per task."""
        self.require_own_files()
        self._insert("OVERWRITE", self._aligned(rows), partitionOverwriteMode="static")

    def overwrite_days(
        self,
        rows: DataFrame,
        sort_by: Sequence[str] = (),
        files: Mapping[str, int] | None = None,
        *,
        shuffle: bool = True,
    ) -> None:
        """Overwrite the day partitions in `rows`, with at most `files[day]` files each if given.

        With `shuffle=False`, `rows` keeps its partitioning and one file is written per task and day.
        """
        self.require_stored_by_day()
        self.require_own_files()
        if not shuffle:
            self._insert(
                "OVERWRITE", self._aligned(rows), partitionOverwriteMode="dynamic"
            )
        elif counts := files or count_rows_per_day(rows):
            repartitioned_df = (in_files if files else lay_out)(
                self._aligned(rows), counts, sort_by
            )
            self._insert(
                "OVERWRITE", repartitioned_df, partitionOverwriteMode="dynamic"
            )

    def concatenate_days(self, source: Table, files: Mapping[str, int]) -> None:
        """Overwrite day partitions with those of `source`, compacted to at most `files[day]` files.

        For days not in `files`, the file count is based on data size. Rows are streamed between
        files without a shuffle or sort, so memory use does not grow with file size.
        """
        source.find_unlisted_days()
        size_based_count = F.ceil(F.sum("length") / _COMPACTED_FILE_BYTES)
        file_stats_df = (
            source.files()
            .groupBy(F.col("date_day").cast("string"))
            .agg(F.count("*"), size_based_count)
        )
        file_counts = {
            day: (current, files.get(day, default))
            for day, current, default in file_stats_df.collect()
        }
        to_compact = {
            day: target
            for day, (current, target) in file_counts.items()
            if current > target
        }
        source_df = clone_session(self.spark, _FILE_PER_TASK_CONF).table(
            source.full_name
        )
        coalesced_dfs = [
            source_df.filter(day_partition_filter([day])).coalesce(target)
            for day, target in to_compact.items()
        ]
        combined_df = reduce(
            DataFrame.union,
            coalesced_dfs,
            source_df.filter(day_partition_filter(file_counts.keys() - to_compact)),
        )
        self.overwrite_days(combined_df, shuffle=False)
        self.spark.catalog.refreshTable(self.full_name)

    def drop_days(self, days: Collection[Day]) -> None:
        """Drop the given day partitions and delete their data."""
        self.require_stored_by_day()
        self.drop_partitions(days)

    def drop_partitions(self, values: Collection[object]) -> None:
        """Drop the partitions with the given partition values and delete their data."""
        (column,) = self._partition_columns()
        literals = [
            "NULL" if value is None else _sql_string_literal(str(value))
            for value in values
        ]
        if not (
            partition_specs := [
                f"PARTITION ({column} = {literal})" for literal in literals
            ]
        ):
            return
        check_lease(self._lease_folder)
        self.require_own_files()
        if self._is_external():
            # Attached tables are registered as external, so DROP alone would leave the data files.
            empty_query = (
                f"SELECT {', '.join(['NULL'] * (len(self.schema) - 1))} WHERE false"
            )
            for spec in partition_specs:
                self.spark.sql(
                    f"INSERT OVERWRITE {self.full_name} {spec} {empty_query}"
                )
        self.spark.sql(
            f"ALTER TABLE {self.full_name} DROP IF EXISTS {', '.join(partition_specs)}"
        )

    def clear(self) -> None:
        """Delete all rows."""
        if self._is_external():
            self.overwrite(self.read().filter("false"))
        else:
            self.spark.sql(f"TRUNCATE TABLE {self.full_name}")

    def _aligned(self, rows: DataFrame) -> DataFrame:
        input_columns = {name.lower() for name in rows.columns}
        table_columns = self.schema.names
        return rows.selectExpr(
            *[
                f"`{name}`" if name.lower() in input_columns else f"NULL AS `{name}`"
                for name in table_columns
            ]
        )

    def _insert(self, mode: str, rows: DataFrame, **options: str) -> None:
        check_lease(self._lease_folder)
        # Hadoop commits all task output under the write's attempt id, which defaults to 0. A random
        # id prevents this write from committing files left behind by an interrupted one.
        options["mapreduce.job.application.attempt.id"] = str(secrets.randbits(31))
        options_sql = ", ".join(
            f"'{name}' = '{value}'" for name, value in options.items()
        )
        statement = f"INSERT {mode} {self.full_name} WITH ({options_sql}) SELECT * FROM {{rows}}"
        rows.sparkSession.sql(statement, rows=rows)

    def _partition_columns(self) -> list[str]:
        return [name.lower() for name in self._details().get("partition_columns", [])]

    def _is_external(self) -> bool:
        return self._details()["type"] == "EXTERNAL"

    def _was_made_here(self) -> bool:
        location = SharedPath(self.spark, self._details()["location"])
        return location.uri == self._own_folder.uri and "by_day" in self.notes.read()

    def _details(self) -> dict[str, Any]:
        """Return the table's type, location and partitioning, cached because they never change."""
        if not self._fixed_details:
            self.exists()
            [(details_json,)] = self.spark.sql(
                f"DESCRIBE EXTENDED {self.full_name} AS JSON"
            ).collect()
            self._fixed_details = json.loads(details_json)
        return self._fixed_details

    def _definition(self, metadata: dict[str, Any]) -> str:
        partition_column = (
            "date_day" if metadata["by_day"] else metadata.get("partition_by")
        )
        partition_clause = (
            f"PARTITIONED BY ({partition_column})" if partition_column else ""
        )
        return f"CREATE TABLE {self.full_name} ({metadata['columns']}) USING parquet {partition_clause}"

    def _attach(self) -> bool:
        """Register a table created by an earlier session when it has no metastore entry."""
        metadata = self.notes.read()
        if (
            "view" in metadata
            and (source := self.warehouse.table(metadata["source"])).exists()
        ):
            self.define_view(metadata["view"], source)
            return True
        if "by_day" not in metadata or not self._own_folder.exists():
            return False
        self.spark.sql(
            f"{self._definition(metadata)} LOCATION {_sql_string_literal(self._own_folder.uri)}"
        )
        self.find_unlisted_days()
        return True


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty database in scratch space for trial runs of the jobs."""
    return Warehouse(
        spark, f"cachetally_scratch_{uuid4().hex}", new_scratch_path(spark)
    )


def _normalise_identifier(name: str) -> str:
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} is no table or database name: use letters, digits and _"
        )
    return name.lower()


def _column_definitions(schema: StructType) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )


def _sql_string_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
