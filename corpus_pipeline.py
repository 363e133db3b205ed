"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the labels and the benchmark. Its output is materialised as Parquet in shared storage before the
next stage reads it, so losing an executor only reruns tasks of the current stage.
"""

from pyspark.sql import DataFrame, SparkSession

from cachetally.llm import (
    decontamination,
    mixing,
    near_duplicates,
    plans,
    sharding,
    toxicity,
)
from cachetally.scratch import stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic based on the labelled examples in `sf_dir`."""
    return toxicity.drop_toxic(docs, plans.toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    return decontamination.drop_contaminated(
        docs, plans.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight. A document sampled twice yields two rows."""
    return mixing.mix(docs, plans.SOURCE_WEIGHTS)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the documents into shards of equal byte size, adding `shard` and `slot` columns."""
    return sharding.shard(docs, plans.SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`."""
    docs = plans.read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
