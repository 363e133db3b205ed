"""Run vectorised text functions on the executors over size-bounded slices of rows."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path
from typing import Any
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cachetally.files import SharedPath
from cachetally.scratch import new_scratch_path

# Maps each column name to a list, NumPy array or Arrow array.
Columns = Mapping[str, Any]

SLICE_BYTES = 4 * 2**20

# Fixed per-row overhead, so that empty texts also count towards the slice size.
ROW_BYTES = 256

_contexts_with_library: WeakSet = WeakSet()


def text_bytes(column: str = "text") -> Column:
    """Cast `column` to UTF-8 bytes aliased as `text`, replacing nulls with empty bytes."""
    return F.coalesce(F.col(column).cast("string").cast("binary"), F.lit(b"")).alias(
        "text"
    )


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of `texts` of at most `max_bytes`. An oversized text gets its own slice."""
    offsets = np.append(
        0, np.cumsum(pc.binary_length(texts).to_numpy().astype(int) + ROW_BYTES)
    )
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def with_text_columns(
    docs: DataFrame,
    func: Callable[..., Columns],
    schema_ddl: str,
    *extra_inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema_ddl` by applying `func` to the texts and any `extra_inputs`.

    Requires no shuffle, and the other columns of `docs` never leave the JVM.
    """
    schema, arrow_schema = _prepare_task(docs.sparkSession, schema_ddl)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        results = [
            _to_record_batch(
                func(*[array[row_slice] for array in arrays]), arrow_schema
            )
            for row_slice in slices(arrays[0], slice_bytes)
        ]
        return pa.concat_batches(results).to_struct_array()

    # Mark the UDF as nondeterministic so that a filter on its result doesn't evaluate it twice.
    result = F.arrow_udf(process_batch, schema).asNondeterministic()(
        text_bytes(), *extra_inputs
    )
    temp_column = f"computed_{uuid4().hex}"
    fields = {field: F.col(temp_column)[field] for field in schema.names}
    return docs.withColumn(temp_column, result).withColumns(fields).drop(temp_column)


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each partition's slices to any number of rows. `df` needs a `text_bytes()` column."""
    schema, arrow_schema = _prepare_task(df.sparkSession, schema_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sliced = (
            batch[rows]
            for batch in batches
            for rows in slices(batch["text"], slice_bytes)
        )
        return (_to_record_batch(result, arrow_schema) for result in func(sliced))

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    group_keys: list[str],
    func: Callable[[pa.Table], Columns],
    schema_ddl: str,
) -> DataFrame:
    """Map each group to any number of rows. The caller must keep group sizes bounded."""
    schema, arrow_schema = _prepare_task(df.sparkSession, schema_ddl)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return df.groupBy(*group_keys).applyInArrow(process_group, schema)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values: Any, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_array(columns[field.name], field.type) for field in schema], schema
    )


def _prepare_task(spark: SparkSession, schema_ddl: str) -> tuple[StructType, pa.Schema]:
    _distribute_library(spark)
    schema = StructType.fromDDL(schema_ddl)
    return schema, to_arrow_schema(schema)


def _distribute_library(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors, unless it was submitted as an archive."""
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    archive_path = SharedPath(spark, f"{new_scratch_path(spark)}.zip")
    archive_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path.uri)
    _contexts_with_library.add(spark.sparkContext)
