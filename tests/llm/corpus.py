"""Build small corpora. Every text here is made up for the tests."""

from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.building import frame

WORDS = [
    "".join(syllables)
    for syllables in product("ba de ki lo mu né ra so tü vi".split(), repeat=3)
]

# Output and intermediate column names used by the operators, plus two that require quoting.
CLASHING_NAMES = (
    "row size key range tie order position shard SLOT draw copies target weight epochs cutoff node "
    "class_id is_kept salt score terms label spans item_ids n_words kept words number slice"
).split() + ["a.b", "a b"]


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate lines of ten random words, each line ending with a period."""
    words = Random(seed).choices(WORDS, k=num_words)
    return "\n".join(" ".join(words[i : i + 10]) + "." for i in range(0, num_words, 10))


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Return `text` with `num_edits` of its words replaced at random."""
    rng, words = Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = rng.choice(WORDS)
    return " ".join(words)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return frame(spark, list(enumerate(texts)), "doc_id bigint, text string")


def labels(spark: SparkSession, values: list[int | None]) -> DataFrame:
    return frame(spark, list(enumerate(values)), "doc_id bigint, label int")


def encode_utf8(texts: list[str]) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n\v\f\r", None),
    (4, generate_text(4, 60_000), "b"),
    (5, "x" * 300_000, "b"),
    (6, generate_text(6), "c"),
    (6, generate_text(6), "c"),
    (6, generate_text(7), "c"),
    (None, generate_text(8), "c"),
    (None, None, None),
    (-(2**63), "\0 É é İ \U0001f600  K", "\U0001f600"),
    (2**63 - 1, generate_text(6), "～"),
]


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, empty and long texts, duplicates, and clashing column names."""
    df = frame(
        spark, EDGE_CASE_ROWS, "doc_id bigint, text string, source string"
    ).coalesce(2)
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in CLASHING_NAMES])


def write_tables(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
