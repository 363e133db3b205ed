"""Read a folder of UTF-8 log files, plain or compressed, as numbered lines.

Line feed is the only line separator; a carriage return is treated as whitespace. A byte order mark
is stripped from the start of a file and preserved anywhere else. Spark ignores files whose names
start with `.` or `_`, so write a file under such a name and rename it when complete.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cachetally.operators.joins import broadcast_if_small
from cachetally.scratch import materialise

_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# By default a stream ignores files that are a week older than the newest it has seen.
UNLIMITED_FILE_AGE = "36500d"

# Cap the files per micro-batch to limit the work lost if a job stops while loading a backlog.
FILES_PER_BATCH = 10_000


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under `folder` recursively into `file_name`, `line_no` and `line` columns."""
    return number_lines(
        materialise(
            _with_block_metadata(spark.read.options(**_READ_OPTIONS).text(folder))
        )
    )


def stream_text_blocks(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream lines from files arriving under `folder`. Pass each micro-batch to `number_lines`."""
    reader = spark.readStream.options(
        **_READ_OPTIONS,
        maxFileAge=UNLIMITED_FILE_AGE,
        maxFilesPerTrigger=files_per_batch,
    )
    return _with_block_metadata(reader.schema("value string").text(folder))


def number_lines(blocks_df: DataFrame) -> DataFrame:
    """Assign 1-based line numbers per file, regardless of how Spark split the file into blocks.

    A task reads its block sequentially, so a line's number is its position in the block plus the
    line count of all preceding blocks. Only one row per block needs sorting.

    `blocks_df` must have stable partitioning across actions, as a checkpoint or micro-batch does.
    """
    indexed_df = blocks_df.withColumn("counter", F.monotonically_increasing_id())
    cumulative_window = Window.partitionBy("file_name").orderBy("block_start")
    offsets_df = indexed_df.groupBy("file_name", "block_start").agg(
        (F.sum(F.count("*")).over(cumulative_window) - F.max("counter")).alias("offset")
    )
    return indexed_df.join(
        broadcast_if_small(offsets_df), ["file_name", "block_start"]
    ).selectExpr("file_name", "counter + offset AS line_no", "line")


def _with_block_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block_start",
        "value AS line",
    )
