"""Score toxicity with a k-nearest-neighbours classifier using exact TF-IDF cosine similarity.

Toxicity usually comes from a few words, which would barely affect similarity over the full
vocabulary. Features are therefore limited to terms significantly associated with the toxic label
(Yang and Pedersen 1997), plus a length feature that downweights isolated terms in long texts. Terms
are lower-cased words and their byte prefixes, which serve as language-independent stems. The term
weight is sqrt(tf) * (1 + ln((N + 1) / (df + 1))).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cachetally.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    build_struct_array,
)
from cachetally.llm.block_max import BlockMaxIndex, SparseVectors
from cachetally.llm.fitting import fit_logistic, sample_labelled_docs, softmax
from cachetally.llm.shingles import shingle_hashes
from cachetally.llm.tasks import Columns, map_slices, text_bytes, with_text_columns
from cachetally.llm.words import (
    NOT_ALPHANUMERIC,
    Strings,
    Words,
    encode,
    lookup_indices,
)
from cachetally.scratch import stored

_STEM_BYTES = 6
_MAX_TERM_LENGTH = 64
_LENGTH_WEIGHT = 0.5

# G-test critical value for p = 0.001. Raised for larger samples to correct for multiple testing.
_MIN_G_STATISTIC = 10.83

# Added to each distance so that an exact match has a finite inverse-distance weight.
_MIN_DISTANCE = 0.01

_RESULT_SCHEMA = (
    "score double, terms array<string>, "
    "neighbours array<struct<doc_id:bigint,similarity:double,toxic_share:double>>"
)


@dataclass(frozen=True)
class TermSpace:
    """Feature space of the selected `terms` and their `idf`, plus a final text-length dimension."""

    terms: pa.Array
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseVectors:
        """Return the L2-normalised TF-IDF vector of each text."""
        offsets, terms, counts = _compute_term_frequencies(self.terms, texts)
        weights = np.sqrt(counts) * np.append(self.idf, _LENGTH_WEIGHT)[terms]
        text_indices = offsets_to_parent_indices(offsets)
        return SparseVectors(
            offsets,
            terms,
            weights / np.sqrt(np.bincount(text_indices, weights**2))[text_indices],
        )


class ToxicityModel:
    """k-NN classifier. Examples with identical vectors form one neighbour with their lowest id."""

    def __init__(self, space: TermSpace, examples: pa.Table, neighbours: int):
        terms, weights = (
            examples[name].combine_chunks() for name in ("terms", "weights")
        )
        offsets = lengths_to_offsets(terms.value_lengths().to_numpy())
        self.space, self._neighbours = space, neighbours
        self.examples = SparseVectors(
            offsets, terms.flatten().to_numpy(), weights.flatten().to_numpy()
        )
        self._index = BlockMaxIndex(self.examples, len(space.terms) + 1)
        # Append a sentinel entry for the -1 that the index returns for missing neighbours.
        self._ids, self._sizes, self._toxic = (
            np.append(examples[name].to_numpy(), 0)
            for name in ("doc_id", "size", "toxic")
        )
        self._slope, self._intercept = self._calibration()

    def score(self, texts: pa.Array) -> Columns:
        vectors = self.space.vectors(texts)
        matches, similarity = self._search(vectors)
        vote = self._vote(similarity, self._toxic[matches], self._sizes[matches])
        text_indices, ranks = np.nonzero(matches >= 0)
        matches = matches[text_indices, ranks]
        neighbours = build_struct_array(
            doc_id=self._ids[matches],
            similarity=similarity[text_indices, ranks],
            toxic_share=self._toxic[matches] / self._sizes[matches],
        )
        is_term = vectors.terms < len(self.space.terms)
        vocabulary = [
            term.decode(errors="ignore") for term in self.space.terms.to_pylist()
        ]
        terms = pa.array(vocabulary, pa.string()).take(vectors.terms[is_term])
        return {
            "score": softmax(vote[:, None] @ self._slope + self._intercept)[:, 1],
            "terms": build_list_array(
                offsets_to_parent_indices(vectors.offsets)[is_term], len(texts), terms
            ),
            "neighbours": build_list_array(text_indices, len(texts), neighbours),
        }

    def _search(self, vectors: SparseVectors) -> tuple[np.ndarray, np.ndarray]:
        """Query the index once per distinct vector; texts with no selected term all share one."""
        keys = [
            vectors.terms[start:stop].tobytes() + vectors.weights[start:stop].tobytes()
            for start, stop in pairwise(vectors.offsets.tolist())
        ]
        _, unique_indices, inverse = np.unique(
            np.array(keys, object), return_index=True, return_inverse=True
        )
        matches, similarity = self._index.search(
            vectors.take(unique_indices), self._neighbours
        )
        return matches[inverse], similarity[inverse]

    def _vote(
        self, similarity: np.ndarray, n_toxic: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the inverse-distance-weighted toxic rate of the nearest neighbours."""
        is_top_k = (sizes > 0) & (np.cumsum(sizes > 0, axis=1) <= self._neighbours)
        weights = is_top_k / (1 - similarity + _MIN_DISTANCE)
        toxic_rates = n_toxic / np.maximum(sizes, 1)
        return (weights * toxic_rates).sum(axis=1) / np.maximum(
            weights.sum(axis=1), 1e-12
        )

    def _calibration(self) -> tuple[np.ndarray, np.ndarray]:
        """Fit Platt scaling to the leave-one-out votes of the training examples."""
        if not self.examples.size:
            return np.zeros((1, 2)), np.array([0, -np.inf])
        matches, similarity = self._index.search(self.examples, self._neighbours + 1)
        is_self_match = matches == np.arange(self.examples.size)[:, None]
        votes, counts = [], []
        for label, sizes in enumerate(
            [(self._sizes - self._toxic)[:-1], self._toxic[:-1]]
        ):
            n_toxic = self._toxic[matches] - label * is_self_match
            votes.append(
                self._vote(similarity, n_toxic, self._sizes[matches] - is_self_match)
            )
            counts.append(
                np.outer(
                    sizes, (sizes.sum() * np.eye(2)[label] + 1) / (sizes.sum() + 2)
                )
            )
        return fit_logistic(np.concatenate(votes)[:, None], np.concatenate(counts))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_terms: int = 1000,
    neighbours: int = 10,
) -> ToxicityModel:
    """Fit a model on at most `max_examples` labelled documents, using at most `max_terms` terms.

    See `sample_labelled_docs` for the format of `labels`; 1 means toxic. Document frequencies are
    computed over all of `docs`. Only the examples' sparse vectors are collected to the driver. If
    there are no examples, every text scores 0.
    """
    sample = sample_labelled_docs(docs, labels, max_examples)
    sample = stored(
        with_text_columns(sample, _compute_min_hashes, "least_shingle bigint")
    )
    terms = _select_discriminative_terms(sample, max_terms)
    space = TermSpace(terms, _compute_idf(docs, terms))

    def vectorise(texts: pa.Array) -> Columns:
        offsets, *entries = space.vectors(texts)
        terms, weights = (
            build_list_array(
                offsets_to_parent_indices(offsets), len(texts), pa.array(e)
            )
            for e in entries
        )
        return {"terms": terms, "weights": weights}

    examples = (
        with_text_columns(
            sample, vectorise, "terms array<bigint>, weights array<double>"
        )
        .groupBy("terms", "weights")
        .agg(
            F.expr("min(doc_id) AS doc_id"),
            F.expr("count(*) AS size"),
            F.expr("sum(label) AS toxic"),
        )
        .orderBy("terms", "weights")
        .limit(max_examples)
    )
    return ToxicityModel(space, examples.toArrow(), neighbours)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the toxicity probability, and the `terms` and `neighbours` that explain it.

    The score depends only on the text. Stems end in `*`. Ties between neighbours are broken by
    index order. A null or empty text scores the same as any other text with no selected term.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_columns(
        docs, lambda texts: broadcast_model.value.score(texts), _RESULT_SCHEMA
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, with their columns unchanged."""
    scored = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("score") < threshold).select("row.*")


def _select_discriminative_terms(sample: DataFrame, max_terms: int) -> pa.Array:
    """Select the terms significantly over-represented in toxic examples, using a G-test.

    Examples are deduplicated per label by minimum shingle hash, which near-duplicates usually
    share. Otherwise every rare word in a duplicated toxic text would appear significant.
    """
    representatives = sample.groupBy("least_shingle", "label").agg(
        F.min("doc_id").alias("doc_id")
    )
    n_examples, toxic_rate = representatives.agg(F.count("*"), F.avg("label")).first()
    if toxic_rate in (None, 0, 1):
        return pa.array([], pa.large_binary())
    deduplicated = sample.join(
        F.broadcast(representatives.select("doc_id")), "doc_id", "semi"
    )
    total = F.col("toxic") + F.col("clean")
    g_statistic = sum(
        2 * F.col(label) * F.log(F.greatest(F.col(label), F.lit(1)) / (prior * total))
        for label, prior in (("toxic", toxic_rate), ("clean", 1 - toxic_rate))
    )
    counts_schema = "term binary, toxic bigint, clean bigint"
    ranked_terms = (
        map_slices(
            deduplicated.select("label", text_bytes()),
            _count_terms_by_label,
            counts_schema,
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(F.expr("toxic / (toxic + clean)") > toxic_rate)
        .filter(g_statistic >= max(_MIN_G_STATISTIC, 2 * log(n_examples)))
        .filter(F.length("term") <= _MAX_TERM_LENGTH)
        .orderBy(g_statistic.desc(), "term")
    )
    return pa.array(
        [bytes(row.term) for row in ranked_terms.take(max_terms)], pa.large_binary()
    )


def _compute_idf(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    def count_docs_per_term(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            term_ids, counts = np.unique(
                _compute_term_frequencies(terms, batch["text"]).terms,
                return_counts=True,
            )
            yield {"term": term_ids, "df": counts}

    partial_counts = map_slices(
        docs.select(text_bytes()), count_docs_per_term, "term int, df bigint"
    )
    doc_freq = np.zeros(len(terms) + 1)
    for term_id, count in partial_counts.groupBy("term").sum("df").collect():
        doc_freq[term_id] = count
    return 1 + np.log((doc_freq[-1] + 1) / (doc_freq[:-1] + 1))


def _compute_min_hashes(texts: pa.Array) -> Columns:
    hashes, text_indices = shingle_hashes(texts, 5)
    min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, text_indices, hashes.view(np.int64))
    return {"least_shingle": min_hashes}


def _extract_terms(words: Words) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the words' dictionary codes, the distinct terms, and the stem's term id per code.

    A word's code is also its term id. Words too short to be truncated have stem id -1.
    """
    codes, vocabulary = encode(words.to_arrow())
    has_stem = pc.binary_length(vocabulary).to_numpy() > _STEM_BYTES
    stem_codes, stems = encode(
        pc.binary_slice(vocabulary.filter(has_stem), 0, _STEM_BYTES)
    )
    stem_ids = np.full(len(vocabulary), -1)
    stem_ids[has_stem] = len(vocabulary) + stem_codes
    return (
        codes,
        pa.concat_arrays([vocabulary, Strings.of(stems, b"*").to_arrow()]),
        stem_ids,
    )


def _count_terms_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count the toxic and clean texts that contain each term, per slice."""
    for batch in batches:
        words = Words(batch["text"], NOT_ALPHANUMERIC, lower=True)
        codes, terms, stem_ids = _extract_terms(words)
        pairs = np.sort(
            np.array([codes, stem_ids[codes]]) * len(batch) + words.owners, axis=None
        )
        pairs = pairs[run_offsets(pairs)[:-1]]
        term_ids, text_indices = np.divmod(pairs[pairs >= 0], len(batch))
        counts = np.bincount(
            2 * term_ids + batch["label"].to_numpy()[text_indices], None, 2 * len(terms)
        )
        yield {"term": terms, "clean": counts[::2], "toxic": counts[1::2]}


def _compute_term_frequencies(vocabulary: pa.Array, texts: pa.Array) -> SparseVectors:
    """Count each `vocabulary` term per text. The last dimension holds the word count plus one."""
    words = Words(texts, NOT_ALPHANUMERIC, lower=True)
    n_terms = len(vocabulary)
    codes, terms, stem_ids = _extract_terms(words)
    term_to_dimension = np.append(lookup_indices(terms, vocabulary), n_terms)
    keys = [np.arange(len(texts)) * (n_terms + 1) + n_terms]
    for dimensions in (term_to_dimension[codes], term_to_dimension[stem_ids][codes]):
        matches = np.flatnonzero(dimensions < n_terms)
        keys.append(words.owners[matches] * (n_terms + 1) + dimensions[matches])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    text_indices, dimensions = np.divmod(keys, n_terms + 1)
    counts[dimensions == n_terms] += words.counts
    return SparseVectors(run_offsets(text_indices), dimensions, counts)
