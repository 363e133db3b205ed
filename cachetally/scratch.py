"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cachetally.files import SharedPath


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`.

    A session on one machine may leave the setting out and gets a temporary folder. A cluster
    may not, because its executors couldn't see that folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    if shared_dir := spark.conf.get("spark.checkpoint.dir", None):
        if not (current_dir or "").startswith(f"{SharedPath(spark, shared_dir).uri}/"):
            sc.setCheckpointDir(shared_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="cachetally-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` and truncate its lineage. The checkpoint survives executor loss."""
    get_scratch_root(df.sparkSession)
    # `toDF` assigns new attribute ids, so joining the result back to `df` is unambiguous.
    return df.toDF(*df.columns).checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like `materialise`, but backed by compressed Parquet to allow column pruning."""
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of a `with` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
