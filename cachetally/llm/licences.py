"""Find licence notices with a paragraph classifier, and confirm them against templates.

The classifier is a sparse logistic regression on word unigrams and bigrams. It has a class for
each licence family, plus `UNKNOWN` for ordinary prose and unrecognised licences. The fitted
weights are embedded in the query plan as a literal, so a scan runs entirely in the JVM.
"""

import json
import re
from dataclasses import dataclass
from itertools import pairwise, product
from random import Random
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cachetally.llm import licence_notices as notices
from cachetally.llm.fitting import fit_logistic, softmax

UNKNOWN = "unknown"

# N-grams made up entirely of these words are excluded from the features.
_STOP_WORDS = frozenset(
    "a an and any are as at be by can for from in into is it may no not of on or that the this to"
    " under was with without you".split()
)

# A paragraph ends at an empty line, or at a line that ends a sentence.
_PARAGRAPH_END_PATTERN = r"\n(?:[ \t\r]*\n|(?<=[.!?]\r?\n))"
_WORD_PATTERN = "[A-Za-z0-9]+"

_NUM_BUCKETS = 256
_HOLDOUT_FRACTION = 0.25
_WORD_DROPOUT_RATE = 0.2
_MAX_EXAMPLE_CHARACTERS = 2000


@dataclass(frozen=True)
class LicenceModel:
    """A fitted classifier. `intercepts` and each n-gram's `weights` have one value per family."""

    families: list[str]
    weights: dict[str, list[float]]
    intercepts: list[float]
    templates: dict[str, list[list[str]]]


def fit_licence_model(
    docs: DataFrame, *, max_prose_examples: int = 1000, penalty: float = 5e-5
) -> LicenceModel:
    """Fit the classifier on `licence_notices`, with prose from `docs` labelled `UNKNOWN`.

    One paragraph is taken from each of at most `max_prose_examples` documents, sampled by hash. A
    quarter of the examples is held out to calibrate the probabilities and the unknown class.
    """
    families = sorted(notices.LICENCE_NAMES.keys() | notices.LICENCE_PASSAGES.keys())
    references = {
        f: notices.LICENCE_NAMES.get(f, ()) + notices.LICENCE_PASSAGES.get(f, ())
        for f in families
    }
    templates = {
        f: [sorted(_bigrams(_tokenise(text))) for text in references[f]]
        for f in families
    }
    template_sets = [
        set(template) for group in templates.values() for template in group
    ]
    prose = [
        words
        for words in map(_tokenise, _sample_paragraphs(docs, max_prose_examples))
        if not any(map(_bigrams(words).issuperset, template_sets))
    ]
    families, rng = [UNKNOWN, *families], Random(0)
    examples = _generate_notice_examples(rng)
    ngrams = {ngram for words, _ in examples for ngram in _features(words)}
    vocabulary = sorted(
        ngram for ngram in ngrams if notices.NAME_PLACEHOLDER not in ngram
    )
    examples += [
        (rng.choice(prose) + words, family) for words, family in examples if prose
    ]
    examples += [(words, UNKNOWN) for words in [[], *prose]]
    rng.shuffle(examples)

    ngram_index = {ngram: i for i, ngram in enumerate(vocabulary)}
    features = np.zeros((len(examples), len(vocabulary)), np.float32)
    for row, (words, _) in enumerate(examples):
        features[
            row, [ngram_index[ngram] for ngram in _features(words) & ngram_index.keys()]
        ] = 1
    labels = np.eye(len(families))[[families.index(family) for _, family in examples]]
    n_holdout = int(_HOLDOUT_FRACTION * len(examples))
    weights, intercepts = fit_logistic(
        features[n_holdout:], labels[n_holdout:], l1=penalty, steps=400
    )
    scale, shift = _calibration(
        features[:n_holdout] @ weights + intercepts, labels[:n_holdout]
    )
    weights = (scale * weights).round(3).tolist()
    nonzero_weights = {
        ngram: row for ngram, row in zip(vocabulary, weights, strict=True) if any(row)
    }
    return LicenceModel(
        families, nonzero_weights, (scale * intercepts + shift).tolist(), templates
    )


def classify_paragraphs(
    docs: DataFrame,
    model: LicenceModel,
    *,
    min_probability: float = 0.5,
    min_overlap: float = 0.7,
) -> DataFrame:
    """Return one row per `paragraph`, with its `doc_id`, zero-based `number` and prediction.

    `family` is the most probable class, or `UNKNOWN` if that is below `min_probability`;
    `probability` is that of `family`. `overlap` is the fraction of a template's bigrams found in
    the paragraph, for the family's best-matching template. The family is `confirmed` if that is at
    least `min_overlap`. A null or empty text is one empty paragraph. Other columns are dropped.
    """
    paragraphs = docs.select(
        "doc_id", F.posexplode(_split_paragraphs()).alias("number", "paragraph")
    )
    # A paragraph without any of these keywords has no features, so skip building its n-grams.
    keywords = sorted(
        {word for ngram in model.weights for word in ngram.split()} - _STOP_WORDS
    )
    has_keyword = F.exists("words", lambda word: word.isin(keywords))
    intercepts = F.lit(model.intercepts)

    def add_weights(logits: Column, weights: Column) -> Column:
        return F.zip_with(logits, weights, lambda logit, weight: logit + weight)

    def compute_overlap(template: Column) -> Column:
        return F.size(F.array_intersect("bigrams", template)) / F.size(template)

    ngrams = F.array_distinct(F.concat("words", "bigrams"))
    ngram_weights = F.array_compact(
        F.transform(ngrams, lambda ngram: _lookup_weights(model, ngram))
    )
    top_class = F.array_position("odds", 1.0).cast("int") - 1
    templates = _json_literal(model.templates, "map<string,array<array<string>>>")
    overlaps = F.transform(F.try_element_at(templates, "family"), compute_overlap)
    logits = F.coalesce(F.aggregate("weights", intercepts, add_weights), intercepts)
    odds = F.transform("logits", lambda logit: F.exp(logit - F.array_max("logits")))
    return (
        paragraphs.withColumn("words", _tokenise_column(F.col("paragraph")))
        .withColumn("bigrams", F.when(has_keyword, _bigrams_column(F.col("words"))))
        .withColumn("weights", F.when(F.isnotnull("bigrams"), ngram_weights))
        .withColumn("logits", logits)
        .withColumn("odds", odds)
        .withColumn("total", F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x))
        .withColumn(
            "class",
            F.when(1 / F.col("total") >= min_probability, top_class).otherwise(0),
        )
        .withColumn("family", F.get(F.lit(model.families), "class"))
        .withColumn("probability", F.get("odds", "class") / F.col("total"))
        .withColumn("overlap", F.coalesce(F.array_max(overlaps), F.lit(0.0)))
        .select("doc_id", "number", "paragraph", "family", "probability", "overlap")
        .withColumn(
            "confirmed",
            (F.col("family") != UNKNOWN) & (F.col("overlap") >= min_overlap),
        )
    )


def scan_licences(docs: DataFrame, model: LicenceModel, **options) -> DataFrame:
    """Return the confirmed `families` per `doc_id`, with the most probable one as `licence`.

    `probability`, `overlap` and `evidence` come from the paragraph that determined `licence`; ties
    go to the earliest. Without a confirmed paragraph they are null and the licence is `UNKNOWN`.
    `suspected` lists families that were predicted but not confirmed, for review. Rows with the
    same id, including null, count as one document. `options` are passed to `classify_paragraphs`.
    """
    match_struct = "struct(probability, overlap, -number, family, paragraph)"
    return (
        classify_paragraphs(docs, model, **options)
        .groupBy("doc_id")
        .agg(
            F.expr(f"max(IF(confirmed, {match_struct}, NULL)) AS best"),
            F.expr("sort_array(collect_set(IF(confirmed, family, NULL))) AS families"),
            F.expr(
                f"sort_array(collect_set(nullif(family, '{UNKNOWN}'))) AS predicted"
            ),
        )
        .selectExpr(
            "doc_id",
            f"coalesce(best.family, '{UNKNOWN}') AS licence",
            "best.probability",
            "best.overlap",
            "best.paragraph AS evidence",
            "families",
            "array_except(predicted, families) AS suspected",
        )
    )


def _split_paragraphs() -> Column:
    return F.split(F.coalesce("text", F.lit("")), _PARAGRAPH_END_PATTERN)


def _tokenise_column(text: Column) -> Column:
    normalised = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.regexp_extract_all(normalised, F.lit(_WORD_PATTERN), 0)


def _tokenise(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.lower().replace("licence", "license"))


def _bigrams_column(words: Column) -> Column:
    return F.array_compact(
        F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
    )


def _bigrams(words: list[str]) -> set[str]:
    return set(map(" ".join, pairwise(words)))


def _features(words: list[str]) -> set[str]:
    return {
        ngram
        for ngram in {*words, *_bigrams(words)}
        if not _STOP_WORDS.issuperset(ngram.split())
    }


def _lookup_weights(model: LicenceModel, ngram: Column) -> Column:
    """Look up the weights of `ngram` in small hash buckets, as Spark scans maps linearly."""
    buckets = [{} for _ in range(_NUM_BUCKETS)]
    for feature, weights in model.weights.items():
        buckets[crc32(feature.encode()) % _NUM_BUCKETS][feature] = weights
    bucket = (F.crc32(ngram) % _NUM_BUCKETS).cast("int")
    return F.try_element_at(
        F.get(_json_literal(buckets, "array<map<string,array<double>>>"), bucket), ngram
    )


def _json_literal(value: list | dict, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _sample_paragraphs(docs: DataFrame, count: int) -> list[str]:
    ids = docs.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(count)
    sampled_docs = docs.join(F.broadcast(ids), "doc_id", "semi").select(
        "doc_id", _split_paragraphs().alias("all")
    )
    paragraphs = sampled_docs.selectExpr(
        "get(all, int(pmod(hash(doc_id), size(all)))) AS paragraph"
    )
    short_paragraphs = paragraphs.filter(
        F.length("paragraph") <= _MAX_EXAMPLE_CHARACTERS
    )
    return [row.paragraph for row in short_paragraphs.orderBy("paragraph").take(count)]


def _generate_notice_examples(rng: Random) -> list[tuple[list[str], str]]:
    """Generate examples from templated names and repeated passages, augmented by word dropout."""

    def apply_dropout(text: str) -> str:
        kept_words = [
            w for w in text.split() if "{}" in w or rng.random() > _WORD_DROPOUT_RATE
        ]
        return " ".join(kept_words) if len(kept_words) > 3 else text

    examples = []
    for family, names in {
        **notices.LICENCE_NAMES,
        UNKNOWN: notices.OTHER_LICENCE_NAMES,
    }.items():
        for template, name in product(notices.NOTICE_TEMPLATES, names):
            examples += [
                (template.format(name), family),
                (apply_dropout(template).format(name), family),
            ]
    for family, passages in {
        **notices.LICENCE_PASSAGES,
        UNKNOWN: notices.HARD_NEGATIVES,
    }.items():
        for passage in passages * len(notices.NOTICE_TEMPLATES):
            examples += [(passage, family), (apply_dropout(passage), family)]
    return [(_tokenise(text), family) for text, family in examples]


def _calibration(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search the logit scale and unknown-class shift that minimise log loss on `labels`."""
    # Smooth labels as in Platt scaling, so perfect holdout accuracy doesn't cause overconfidence.
    class_counts = (labels @ labels.sum(axis=0))[:, None]
    targets = (class_counts * labels + 1 / labels.shape[1]) / (class_counts + 1)
    shifts = np.linspace(-3, 3, 13)[:, None] * np.eye(labels.shape[1])[0]

    def log_loss(params: tuple[float, np.ndarray]) -> float:
        return -(targets * np.log(softmax(params[0] * logits + params[1]))).sum()

    return min(product(np.geomspace(0.5, 2, 13), shifts), key=log_loss)
