"""Compute TF-IDF vectors of word shingles and their weighted MinHash signatures at scale.

A corpus has about as many distinct shingles as words, too many to broadcast their document
frequencies or join them row by row. Instead, postings are shuffled in packed blocks:

1. Each batch of texts emits one posting per distinct shingle to that shingle's bucket. However
   frequent a shingle is, its bucket receives it at most once per batch.
2. Each bucket sums the document frequencies and returns those of shingles shared between texts.
3. Each batch builds its vectors from the returned frequencies.

Shingles unique to a text contribute only their total weight. If that alone keeps the text below
the similarity threshold, it cannot match any other text and is pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cachetally.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
    mix64,
)
from cachetally.llm.postings import POSTING_DTYPE, pack, unpack
from cachetally.llm.tasks import Columns, map_groups, map_slices, text_bytes
from cachetally.llm.words import Words
from cachetally.session import get_shuffle_partitions

# The shingle hash and the text's index within its batch are packed into one 64-bit sort key.
_SHINGLE_BITS = 48
_TEXT_BITS = 16
_ROSTER = np.dtype([("node", "V16"), ("tf_total", "<f8")])

_TEXT_BYTES_PER_BUCKET = 4 * 2**20
_FEATURES_PER_DRAW = 256
_GOLDEN_RATIO = 0x9E3779B97F4A7C15

_MESSAGE = "batch bigint, postings binary, roster binary"
_VECTOR = "node binary, total double, postings binary, bands array<bigint>"


@dataclass(frozen=True)
class Similarity:
    """Similarity and LSH parameters for near-duplicate detection.

    A shingle is `width` consecutive whitespace-delimited words, with ASCII letters lower-cased; a
    shorter text is one shingle. Its weight is (1 + ln tf) * (1 + ln(N / df)) ** `idf_power`. The
    default power is below 1 because a large duplicate cluster inflates the document frequency of
    its own shingles: with full IDF, edits would outweigh the shared text in exactly the clusters
    that matter most.

    Texts are similar if their weighted Jaccard similarity s is at least `threshold`. They become
    a candidate pair with probability 1 - (1 - s ** samples_per_band) ** bands, which by default
    is 0.9999 at the threshold.
    """

    threshold: float = 0.8
    width: int = 5
    idf_power: float = 0.5
    bands: int = 24
    samples_per_band: int = 5

    def idf(self, df: np.ndarray | int, text_count: int) -> np.ndarray:
        return (1 + np.log(text_count / df)) ** self.idf_power

    def weights(self, postings: np.ndarray, text_count: int) -> np.ndarray:
        return _sublinear_tf(postings["tf"]) * self.idf(postings["df"], text_count)

    def is_reached(self, common: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check whether `common / union` meets the threshold, allowing for rounding error."""
        return common >= (self.threshold - 1e-9) * union


def shingle_vectors(
    texts: DataFrame, similarity: Similarity, text_count: int, byte_count: int
) -> DataFrame:
    """Return `node`, `total` weight, shared `postings` and LSH `bands` for each candidate text.

    `texts` holds `text_count` distinct texts totalling `byte_count` bytes, each with a 16-byte
    `node` id.
    """
    num_buckets = byte_count // _TEXT_BYTES_PER_BUCKET + 1
    # Sort so that a retried task produces the same batches.
    sorted_texts = texts.select("node", text_bytes()).sortWithinPartitions("node")
    messages = map_slices(
        sorted_texts,
        partial(_route_postings, similarity.width, num_buckets),
        f"bucket int, {_MESSAGE}",
    )
    messages = messages.repartitionById(
        min(num_buckets, get_shuffle_partitions(texts.sparkSession)), "bucket"
    )
    responses = map_groups(
        messages, ["bucket"], _compute_document_frequencies, _MESSAGE
    )
    return map_groups(
        responses, ["batch"], partial(_build_vectors, similarity, text_count), _VECTOR
    )


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash and text index of every shingle in `texts`, ordered by text index."""
    words = Words(texts, lower=True)
    # Zero-pad each text so that a short text still forms one full shingle.
    positions = np.arange(len(words)) + words.owners * (width - 1)
    padded = np.zeros(len(words) + (len(texts) + 1) * (width - 1), np.uint64)
    padded[positions] = words.hashes()
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes *= _GOLDEN_RATIO
        hashes += padded[offset : offset + len(hashes)]
    last_starts = np.maximum(words.offsets[1:] - width, words.offsets[:-1])
    is_start = np.arange(len(words)) <= last_starts[words.owners]
    return mix64(hashes[positions[is_start]]), words.owners[is_start]


def weighted_samples(
    features: np.ndarray, weights: np.ndarray, count: int
) -> np.ndarray:
    """Return `count` hashed samples using improved consistent weighted sampling (Ioffe 2010).

    The probability that two vectors agree on a sample equals their weighted Jaccard similarity.
    """
    seeds = mix64(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_RATIO)[:, None]
    min_log_a = np.full(count, np.inf)
    samples = np.zeros(count, np.uint64)
    for start in range(0, len(features), _FEATURES_PER_DRAW):
        chunk = slice(start, start + _FEATURES_PER_DRAW)
        r, c, beta = _generate_variates(seeds ^ features[chunk])
        t = np.floor(np.log(weights[chunk], dtype=np.float32) / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_idx = np.arange(count), log_a.argmin(axis=1)
        chunk_samples = mix64(features[chunk][min_idx[1]]) + t[min_idx].astype(
            np.int64
        ).view(np.uint64)
        samples = np.where(log_a[min_idx] < min_log_a, chunk_samples, samples)
        min_log_a = np.minimum(min_log_a, log_a[min_idx])
    return samples


def _sublinear_tf(tf: np.ndarray) -> np.ndarray:
    return 1 + np.log(tf)


def _generate_variates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Derive two Gamma(2, 1) variates and one uniform variate deterministically from each key."""

    def to_uniform(bits: np.ndarray, shift: int) -> np.ndarray:
        return (
            ((bits >> shift).astype(np.int32) & (2**21 - 1)).astype(np.float32) + 0.5
        ) / 2**21

    first_hash = mix64(keys)
    second_hash = mix64(first_hash + _GOLDEN_RATIO)
    r, c = (
        -np.log(to_uniform(bits, 0) * to_uniform(bits, 21))
        for bits in (first_hash, second_hash)
    )
    return r, c, to_uniform(first_hash, 42)


def _route_postings(
    width: int, num_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Route each shingle's first posting in a batch to that shingle's bucket.

    The remaining postings need no aggregation. They are sent with the batch's per-text metadata
    (`roster`) to one arbitrary bucket, which passes them through unchanged.
    """
    shingles_per_bucket = 2**_SHINGLE_BITS // num_buckets + 1
    partition_id = TaskContext.get().partitionId()
    for batch_idx, batch in enumerate(batches):
        hashes, text_indices = shingle_hashes(batch["text"], width)
        keys = np.sort(hashes << _TEXT_BITS | text_indices.view(np.uint64))
        group_offsets = run_offsets(keys)
        keys = keys[group_offsets[:-1]]
        tf = np.diff(group_offsets)
        postings = np.zeros(len(keys), POSTING_DTYPE)
        postings["shingle"], postings["text"], postings["tf"] = (
            keys >> _TEXT_BITS,
            keys,
            tf,
        )

        text_metadata = np.empty(len(batch), _ROSTER)
        text_metadata["node"] = batch["node"].to_pylist()
        text_metadata["tf_total"] = np.bincount(
            postings["text"], _sublinear_tf(tf), len(batch)
        )
        group_offsets = run_offsets(keys >> _TEXT_BITS)
        postings["df"][group_offsets[:-1]] = np.diff(group_offsets)
        first_postings = postings.take(group_offsets[:-1])
        other_postings = postings.compress(postings["df"] == 0)
        bucket_ids = first_postings["shingle"] // shingles_per_bucket
        group_offsets = run_offsets(bucket_ids)
        batch_id = partition_id << 32 | batch_idx
        yield {
            "bucket": bucket_ids[group_offsets[:-1]].astype(np.int32),
            "batch": np.full(len(group_offsets) - 1, batch_id),
            "postings": pack(first_postings, group_offsets),
            "roster": pa.nulls(len(group_offsets) - 1),
        }
        yield {
            "bucket": [hash((partition_id, batch_idx)) % num_buckets],
            "batch": [batch_id],
            "postings": pack(other_postings, lengths_to_offsets([len(other_postings)])),
            "roster": [text_metadata.tobytes()],
        }


def _compute_document_frequencies(messages: pa.Table) -> Columns:
    """Return document frequencies of each batch's shared shingles; pass `roster` rows through."""
    passthrough = messages.filter(messages["roster"].is_valid())
    requests = messages.filter(messages["roster"].is_null())
    postings, offsets = unpack(requests["postings"])
    shingles = postings["shingle"].copy()
    order = np.argsort(shingles)
    group_offsets = run_offsets(shingles[order])
    doc_freqs = np.diff(
        lengths_to_offsets(postings["df"].astype(np.int64)[order])[group_offsets]
    )
    postings["df"][order] = np.repeat(
        np.minimum(doc_freqs, 2**32 - 1), np.diff(group_offsets)
    )

    shared_indices = np.flatnonzero(postings["df"] > 1)
    request_indices = offsets_to_parent_indices(offsets)[shared_indices]
    group_offsets = run_offsets(request_indices)
    batch_ids = requests["batch"].to_numpy()[request_indices[group_offsets[:-1]]]
    blocks = pack(postings.take(shared_indices), group_offsets)
    return {
        "batch": np.append(batch_ids, passthrough["batch"].to_numpy()),
        "postings": pa.concat_arrays([blocks, *passthrough["postings"].chunks]),
        "roster": pa.concat_arrays(
            [pa.nulls(len(blocks), pa.binary()), *passthrough["roster"].chunks]
        ),
    }


def _build_vectors(
    similarity: Similarity, text_count: int, responses: pa.Table
) -> Columns:
    text_metadata = np.frombuffer(responses["roster"].drop_null()[0].as_py(), _ROSTER)
    postings, _ = unpack(responses["postings"])
    postings = postings.take(
        np.argsort(postings["shingle"] << _TEXT_BITS | postings["text"])
    )
    group_offsets = run_offsets(postings["shingle"])
    postings["df"] = np.repeat(
        postings["df"][group_offsets[:-1]], np.diff(group_offsets)
    )
    postings = postings.take(np.argsort(postings["text"], kind="stable"))

    weights = similarity.weights(postings, text_count)
    shared_weight = np.bincount(postings["text"], weights, len(text_metadata))
    unshared_tf = text_metadata["tf_total"] - np.bincount(
        postings["text"], _sublinear_tf(postings["tf"]), len(text_metadata)
    )
    unshared_weight = np.where(unshared_tf > 0.5, unshared_tf, 0) * similarity.idf(
        1, text_count
    )
    offsets = np.searchsorted(postings["text"], np.arange(len(text_metadata) + 1))
    candidates = np.flatnonzero(
        (shared_weight > 0)
        & similarity.is_reached(shared_weight, shared_weight + unshared_weight)
    )

    nodes = text_metadata["node"][candidates].tolist()
    bands = []
    for text_idx, node in zip(candidates, nodes, strict=True):
        text_slice = slice(offsets[text_idx], offsets[text_idx + 1])
        features = postings["shingle"][text_slice]
        feature_weights = weights[text_slice]
        if unshared_weight[text_idx]:
            features = np.append(features, np.frombuffer(node, np.uint64, 1))
            feature_weights = np.append(feature_weights, unshared_weight[text_idx])
        signature = weighted_samples(
            features, feature_weights, similarity.bands * similarity.samples_per_band
        )
        positional_hashes = mix64(
            mix64(signature) + np.arange(len(signature), dtype=np.uint64)
        )
        bands.append(
            positional_hashes.reshape(similarity.bands, -1).sum(axis=1).view(np.int64)
        )
    sizes = np.diff(offsets)[candidates]
    blocks = pack(
        postings.take(concat_ranges(offsets[candidates], sizes)),
        lengths_to_offsets(sizes),
    )
    return {
        "node": nodes,
        "total": (shared_weight + unshared_weight)[candidates],
        "postings": blocks,
        "bands": bands,
    }
