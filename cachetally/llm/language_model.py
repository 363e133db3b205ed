"""Score whole documents with a recurrent language model that is trained on the cluster.

Text is split on ASCII whitespace, A to Z are lower-cased, and each document gets an end token.
The network predicts units (token buckets). A frequent word has its own unit, and other words are
hashed into shared units by their first and last bytes. Within a unit, probability is proportional
to exact word counts with add-one smoothing, with one pseudocount reserved for unseen words. So
every token has a probability, and the vocabulary can grow with the corpus while the network stays
small.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cachetally.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    mix64,
    build_struct_array,
)
from cachetally.llm.gru import END, Network, Trainer
from cachetally.llm.tasks import Columns, map_slices, slices, text_bytes
from cachetally.llm.words import Strings, Words, encode, lookup_indices
from cachetally.operators.joins import (
    explode_salts,
    find_hot_keys,
    hash_salt,
    with_salt_counts,
)
from cachetally.scratch import stored
from cachetally.session import get_shuffle_partitions

# (fraction of documents, learning rate) for each training phase.
TRAINING_SCHEDULE = ((1 / 16, 0.02), (3 / 16, 0.01), (3 / 4, 0.004))

# The end-of-document token is the empty string, which cannot collide with a real word.
_END_TOKEN = b""
_MAX_BROADCAST_WORD_LENGTH = 48
_LEVELS_PER_DOUBLING = 16
_SHARED_UNIT_FRACTION = 0.25
_WORD_GROUPS_PER_TASK = 64

# Larger batches amortise the time steps of the longest document over more documents.
_SCORING_BATCH_BYTES = 64 * 2**20
_PARTIAL_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_units double, "
    "rare array<struct<text:binary,times:bigint>>"
)


@dataclass(frozen=True)
class _Vocabulary:
    """The most frequent tokens and their counts: the end token first, then by descending count."""

    tokens: pa.Array
    counts: np.ndarray
    unit_count: int

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's vocabulary index (the vocabulary size if absent) and its unit."""
        indices = lookup_indices(tokens, self.tokens)
        n_dedicated = min(
            len(self.tokens), int(self.unit_count * (1 - _SHARED_UNIT_FRACTION))
        )
        padded = Strings.of(tokens, b"  ")
        data = np.frombuffer(padded.data, np.uint8)
        starts = padded.offsets[:-1]
        first, second, last = np.uint64(
            [data[starts], data[starts + 1], data[padded.offsets[1:] - 3]]
        )
        suffix = np.where(last < ord("a"), last, 0)
        bucket = mix64(first << 16 | second << 8 | suffix) % (
            self.unit_count - n_dedicated
        )
        units = np.where(
            indices < n_dedicated, indices, n_dedicated + bucket.astype(np.int64)
        )
        return indices, units.astype(np.uint16)


@dataclass(frozen=True)
class LanguageModel:
    """The result of `train_language_model`. `counts` is a stored table of all distinct tokens."""

    counts: DataFrame
    token_count: int
    distinct_tokens: int
    lexicon: Broadcast
    unit_masses: np.ndarray
    network: Network


def train_language_model(
    docs: DataFrame,
    *,
    hidden: int = 16,
    classes: int = 32,
    window: int = 16,
    schedule: Sequence[tuple[float, float]] = TRAINING_SCHEDULE,
    max_broadcast_words: int = 2**17,
) -> LanguageModel:
    """Count all tokens of `docs`, and train the network for one epoch over all of them.

    Documents are assigned to the phases of `schedule` by hash. In each phase, every task trains a
    replica on its own documents, backpropagating at most `window` steps, and the replicas are
    averaged, weighted by token count. Counts are exact; the weights also depend on how `docs` is
    partitioned. At most `max_broadcast_words` frequent words are collected to the driver. If
    `docs` is empty, the model gives all units the same probability.
    """
    if not 2 <= classes <= 256:
        raise ValueError("classes must be from 2 to 256")
    texts = docs.select("doc_id", text_bytes())
    partial_counts = map_slices(
        texts.select("text"), _count_tokens, "text binary, count bigint"
    )
    counts = stored(partial_counts.groupBy("text").agg(F.sum("count").alias("count")))
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        _build_vocabulary(counts, max_broadcast_words, classes**2)
    )
    unit_counts = map_slices(
        counts, partial(_count_units, vocabulary), "values array<bigint>"
    )
    n_tokens, n_distinct = _sum_arrays(unit_counts, 2 * classes**2).reshape(2, -1)
    masses = n_tokens + n_distinct + 1

    network = Network.untrained(hidden, classes, masses)
    start = 0.0
    split_key = (
        F.pmod(F.xxhash64("doc_id", "text"), 2**20)
        / 2**20
        * sum(f for f, _ in schedule)
    )
    for fraction, rate in schedule:
        phase_texts = texts.filter(
            (split_key >= start) & (split_key < start + fraction)
        ).select("text")
        train = partial(_train_replica, vocabulary, network, rate, window)
        sums = _sum_arrays(
            map_slices(phase_texts, train, "values array<double>"),
            len(network.values) + 1,
        )
        network = Network(hidden, classes, sums[1:] / sums[0]) if sums[0] else network
        start += fraction
    return LanguageModel(
        counts, int(n_tokens.sum()), int(n_distinct.sum()), vocabulary, masses, network
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` per row.

    `score` is the log10 probability of the whole text. `base_score` is that of a unigram model
    with add-one smoothing, and `n_known` counts the tokens that were seen in training. A null or
    empty text is scored as a single end token. Frequent words are looked up in the broadcast
    vocabulary and the rest through a salted join, so the texts aren't shuffled.
    """
    score = partial(
        _score_batches, model.lexicon, model.network, np.log10(model.unit_masses)
    )
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes())
    partial_scores = map_slices(
        texts, score, _PARTIAL_SCORES_SCHEMA, _SCORING_BATCH_BYTES
    )
    rows = stored(partial_scores.withColumn("row", F.monotonically_increasing_id()))
    rare_totals = (
        _join_word_counts(rows.select("row", F.inline("rare")), model.counts)
        .groupBy("row")
        .agg(
            F.expr("sum(times) AS known"),
            F.expr("sum(times * log10(count + 1)) AS logs"),
        )
    )
    log_counts = F.expr("log_counts + coalesce(logs, 0)")
    log_total = F.log10(F.lit(model.token_count + model.distinct_tokens + 1))
    return rows.join(rare_totals, "row", "left").select(
        "doc_id",
        "n_tokens",
        F.expr("n_known + coalesce(known, 0) AS n_known"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        (log_counts + F.col("log_units")).alias("score"),
        F.pow(10, -(log_counts + F.col("log_units")) / F.col("n_tokens")).alias(
            "perplexity"
        ),
    )


def _join_word_counts(words: DataFrame, counts: DataFrame) -> DataFrame:
    """Join words outside the broadcast vocabulary to their counts, salting hot keys.

    Such a word is either too long to broadcast, like a footer URL, or was rare in training.
    Rows are counted per hash group of words, which detects hot keys without shuffling every word.
    """
    n_groups = _WORD_GROUPS_PER_TASK * get_shuffle_partitions(words.sparkSession)
    group = F.pmod(F.xxhash64("text"), n_groups)
    words = words.withColumn("group", group)
    counts = counts.withColumn("group", group)
    hot_keys = find_hot_keys(words, ["group"])
    words = with_salt_counts(words, hot_keys).select(
        "row", "text", "times", hash_salt("row").alias("salt")
    )
    counts = with_salt_counts(counts, hot_keys).select(
        "text", "count", explode_salts().alias("salt")
    )
    return words.join(counts, ["text", "salt"])


def _build_vocabulary(
    counts: DataFrame, max_words: int, unit_count: int
) -> _Vocabulary:
    """Select the vocabulary by a frequency threshold, so no single task has to rank every word."""
    level = F.floor(_LEVELS_PER_DOUBLING * F.log2("count"))
    is_short_word = F.length("text").between(1, _MAX_BROADCAST_WORD_LENGTH)
    histogram = sorted(
        counts.filter(is_short_word).groupBy(level).count().collect(), reverse=True
    )
    running_totals = accumulate(n_words for _, n_words in histogram)
    excluded_levels = (
        lvl
        for (lvl, _), total in zip(histogram, running_totals, strict=True)
        if total > max_words
    )
    is_selected = (is_short_word & (level > next(excluded_levels, -1))) | (
        F.col("text") == _END_TOKEN
    )
    frequent = counts.filter(is_selected).toArrow()
    frequent = frequent.append_column(
        "is_word", pc.not_equal(frequent["text"], _END_TOKEN)
    )
    frequent = frequent.sort_by(
        [("is_word", "ascending"), ("count", "descending"), ("text", "ascending")]
    )
    if not len(frequent):
        frequent = pa.table({"text": [_END_TOKEN], "count": [0]})
    tokens = frequent["text"].combine_chunks().cast(pa.large_binary())
    return _Vocabulary(tokens, frequent["count"].to_numpy(), unit_count)


def _sum_arrays(df: DataFrame, length: int) -> np.ndarray:
    """Sum the arrays in the `values` column element-wise on the executors."""
    sums = (
        df.select(F.posexplode("values")).groupBy("pos").agg(F.sum("col").alias("sum"))
    )
    table = sums.toArrow().sort_by("pos")
    return table["sum"].to_numpy() if len(table) else np.zeros(length)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        word_counts = Words(batch["text"], lower=True).to_arrow().value_counts()
        yield {
            "text": word_counts.field("values"),
            "count": word_counts.field("counts"),
        }
        yield {"text": [_END_TOKEN], "count": [len(batch)]}


def _count_units(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the total token count per unit, followed by the distinct token count per unit."""
    totals = np.zeros((2, vocabulary.value.unit_count), np.int64)
    for batch in batches:
        _, units = vocabulary.value.look_up(batch["text"])
        np.add.at(totals[0], units, batch["count"].to_numpy())
        np.add.at(totals[1], units, 1)
    yield {"values": [totals.ravel()]}


def _train_replica(
    vocabulary: Broadcast,
    network: Network,
    rate: float,
    window: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Train a replica and yield its token count, followed by its weights scaled by that count."""
    trainer = Trainer(network, rate, window)
    token_count = 0
    for batch in batches:
        words = Words(batch["text"], lower=True)
        codes, distinct_words = encode(words.to_arrow())
        _, units = vocabulary.value.look_up(distinct_words)
        trainer.learn(np.insert(units[codes], words.offsets[1:], END))
        token_count += len(words) + len(batch)
    if token_count:
        yield {"values": [np.append(1.0, trainer.network.values) * token_count]}


def _score_batches(
    vocabulary: Broadcast,
    network: Network,
    log_masses: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for batch in batches:
        chunks = [
            _encode_texts(vocabulary.value, log_masses, batch["text"][s])
            for s in slices(batch["text"])
        ]
        rare_words = pa.concat_arrays([chunk.pop("rare") for chunk in chunks])
        encoded = {
            name: np.concatenate([chunk[name] for chunk in chunks])
            for name in chunks[0]
        }
        log_likelihoods = network.log_likelihoods(
            encoded["units"], lengths_to_offsets(encoded["n_tokens"])
        )
        log_units = log_likelihoods / np.log(10) - encoded["log_masses"]
        yield {
            **encoded,
            "doc_id": batch["doc_id"],
            "log_units": log_units,
            "rare": rare_words,
        }


def _encode_texts(
    vocabulary: _Vocabulary, log_masses: np.ndarray, texts: pa.Array
) -> dict:
    """Encode `texts` as units, with each text's partial sums and out-of-vocabulary words."""
    words = Words(texts, lower=True)
    codes, distinct_words = encode(words.to_arrow())
    indices, units = vocabulary.look_up(distinct_words)
    counts = np.append(vocabulary.counts, 0)[indices]
    end_count = vocabulary.counts[END]

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, values[codes], len(texts))

    is_rare = (counts == 0)[codes]
    rare_text_indices = words.owners[is_rare]
    stride = len(distinct_words) + 1
    pairs, pair_counts = np.unique(
        rare_text_indices * stride + codes[is_rare], return_counts=True
    )
    rare_words = build_struct_array(
        text=distinct_words.take(pairs % stride).cast(pa.binary()), times=pair_counts
    )
    return {
        "units": np.insert(units[codes], words.offsets[1:], END),
        "n_tokens": words.counts + 1,
        "n_known": words.counts
        - np.bincount(rare_text_indices, minlength=len(texts))
        + (end_count > 0),
        "log_counts": sum_per_text(np.log10(counts + 1)) + np.log10(end_count + 1),
        "log_masses": sum_per_text(log_masses[units]) + log_masses[END],
        "rare": build_list_array(pairs // stride, len(texts), rare_words),
    }
