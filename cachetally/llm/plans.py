"""Plans that apply each operator to the full corpus in a data folder.

The folder contains the `documents`, `labels` and `benchmark` Parquet tables. Plans that train a
model hold out some documents for evaluation. Where a plan's output columns can be expressed in
SQL, the adjacent constant holds the equivalent DuckDB query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cachetally.llm import (
    decontamination,
    language_model,
    licences,
    line_cleaning,
    mixing,
    near_duplicates,
    packing,
    rule_ensemble,
    sharding,
    toxicity,
)
from cachetally.llm.tasks import text_bytes
from cachetally.llm.tokenising import Tokeniser
from cachetally.scratch import materialise, new_scratch_path

SHARDS = 40
SOURCE_WEIGHTS = mixing.round_robin_weights([1, 2, 3])


def read_table(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data folder."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def _is_held_out(num_folds: int, fold: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _read_training_labels(
    spark: SparkSession, folder: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, folder, "labels").filter(~held_out)
    return labels.selectExpr("doc_id", f"{label_col} AS label")


def _predicted_label() -> Column:
    return (F.col("score") >= 0.5).cast("int").alias("predicted")


_LOWER_CASE_SQL = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_WORD_SQL = r"'[^\x20\x09-\x0D]+'"


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's size-balanced shard assignment and post-shuffle text checksum."""
    return sharding.shard(
        read_table(spark, folder).select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near duplicates, labelling each document with its cluster's minimum id."""
    return near_duplicates.duplicate_classes(read_table(spark, folder)).drop(
        "class_size"
    )


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labels of an 80% training split."""
    labels = _read_training_labels(spark, folder, "toxic", _is_held_out(5, 0))
    return toxicity.fit_toxicity_model(read_table(spark, folder), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, with the supporting terms and examples."""
    scored = toxicity.score_toxicity(
        read_table(spark, folder), toxicity_model(spark, folder)
    )
    return scored.select(
        "doc_id", _is_held_out(5, 0), "score", _predicted_label(), "terms", "neighbours"
    )


def licence_families(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licences each document declares, with the matching paragraph as evidence."""
    docs = read_table(spark, folder)
    return licences.scan_licences(docs, licences.fit_licence_model(docs))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the corpus into 2,048-token sequences, written to scratch space and read back."""
    sequences = packing.pack_documents(read_table(spark, folder), Tokeniser.load())
    return packing.write_packed(sequences, new_scratch_path(spark))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under models trained on 6/7 of the corpus."""
    docs = read_table(spark, folder)
    held_out = _is_held_out(7, 2)
    model = language_model.train_language_model(docs.filter(~held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        F.lit(model.token_count).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


# DuckDB has no CRC-32, so it is computed bit by bit, with the reflected polynomial 0xEDB88320.
_ID_CHECKSUM_SQL = """xor(4294967295, list_reduce(
    flatten([[ascii(c) >> n & 1 FOR n IN range(8)] FOR c IN string_split(doc_id::VARCHAR, '')]),
    lambda crc, bit: xor(crc >> 1, 3988292384 * (xor(crc, bit) & 1)), 4294967295))"""
UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, held_out,
        unnest(list_append(regexp_extract_all({_LOWER_CASE_SQL}, {_WORD_SQL}), '')) AS token
    FROM (SELECT *, {_ID_CHECKSUM_SQL} % 7 = 2 AS held_out FROM documents)),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
"""


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's high-quality probability with rules fitted on 2/3 of the labels."""
    docs = read_table(spark, folder)
    held_out = _is_held_out(3, 1)
    labels = _read_training_labels(spark, folder, "quality", held_out)
    scored = rule_ensemble.score_quality(
        docs, rule_ensemble.fit_rule_ensemble(docs, labels)
    )
    return scored.select("doc_id", held_out, "score", _predicted_label())


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word overlap with the benchmark and a digest of matched item ids."""
    benchmark_items = read_table(spark, folder, "benchmark")
    return decontamination.find_contamination(
        read_table(spark, folder), benchmark_items
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


_NORMAL_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_CASE_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_NORMAL_WORDS_SQL} AS words, len(words) AS n_words FROM documents),
items AS (
    SELECT item_id, {_NORMAL_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, width,
        unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
    FROM items WHERE width > 0),
ahead AS (
    SELECT doc_id, start, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(n_words)) AS start FROM docs)),
runs AS (SELECT *, ten[:width] AS run FROM ahead, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
    FROM runs JOIN windows USING (width, run))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
GROUP BY ALL
"""


def line_cleaning_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's keep/drop decision and removal statistics after line cleaning."""
    cleaned = line_cleaning.clean_lines(
        read_table(spark, folder).select("doc_id", "text")
    )
    with_clean_bytes = cleaned.withColumn("clean_bytes", F.octet_length("clean_text"))
    return with_clean_bytes.drop("text", "clean_text")


BASE_COUNTS_SQL = f"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_SQL}) AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_SQL})] AS lines
    FROM documents),
triples AS (
    SELECT doc_id, start, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS triple
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM docs)
    WINDOW w AS (PARTITION BY doc_id ORDER BY start)),
repeated AS (FROM triples QUALIFY count(triple) OVER (PARTITION BY doc_id, triple) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT start + place) AS n FROM repeated, range(3) places(place)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (doc_id)
"""


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Count words sampled per document with round-robin source weights 1, 2, 3 (max 3 epochs)."""
    keyed_docs = mixing.with_sampling_keys(read_table(spark, folder))
    keyed_docs = materialise(keyed_docs.select("doc_id", "source", "size", "draw"))
    return mixing.with_copy_counts(
        keyed_docs, mixing.plan_mixture(keyed_docs, SOURCE_WEIGHTS)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


SOURCE_SIZES_SQL = f"""
SELECT doc_id, len(regexp_extract_all(coalesce(text, ''), {_WORD_SQL})) AS size,
    (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM documents
"""
