"""Mix sources to target weights, by weighted sampling without replacement.

A source's budget is first filled with complete epochs. For the remainder, each document gets an
exponential sampling key divided by its quality weight (Efraimidis and Spirakis 2006), and
documents are selected by ascending key until their sizes fill the budget. The result is one cutoff
per source, so the texts are neither sorted nor shuffled. Everything here runs in the JVM.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cachetally.operators.joins import null_safe_join, look_up
from cachetally.operators.running import with_row_number, with_running_aggregates
from cachetally.scratch import materialise

# Takes one row per `source`, and adds a `weight` column.
WeightFunction = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>!]+"
_MIN_QUALITY = 1e-6


def fixed_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources get a weight of zero."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights can't be negative")

    def with_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), w) for name, w in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))

    return with_weights


def round_robin_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign the weights in `cycle` round-robin to sources in code point order, nulls last."""

    def with_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("unnamed", F.isnull("source"))
        ranked = with_row_number(flagged, "rank", order=["unnamed", "source"])
        index = ((F.col("rank") - 1) % len(cycle)).cast("int")
        return ranked.select(
            *sources.columns, F.get(F.lit(list(cycle)), index).alias("weight")
        )

    return with_weights


def mix(
    docs: DataFrame,
    weights: WeightFunction,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
    with_epoch: bool = False,
) -> DataFrame:
    """Resample `docs` to the target mixture, emitting each row unchanged zero or more times.

    `with_epoch` numbers the copies of a row from 0 in `epoch`, replacing any column of that name.
    Sharding in `xxhash64(doc_id, epoch)` order then spreads the copies over the training run.
    See `with_sampling_keys` and `plan_mixture` for the other arguments and for edge cases.
    """
    rows = docs.select(
        F.struct("*").alias("row"), "source", *_size_and_sampling_key(quality, seed)
    )
    plan = plan_mixture(rows, weights, share=share, max_epochs=max_epochs)
    copies = F.array_repeat("row", F.col("copies"))
    if with_epoch:
        copies = F.transform(copies, lambda row, epoch: row.withField("epoch", epoch))
    return with_copy_counts(rows, plan).select(F.inline(copies))


def with_sampling_keys(
    docs: DataFrame, *, quality: Column | None = None, seed: int = 0
) -> DataFrame:
    """Add the word count `size` and the sampling key `draw`, derived from id, text and `seed`.

    A document with twice the `quality` is twice as likely to be sampled next. The default quality
    penalises repetition and a high symbol-to-word ratio. A null or non-positive quality is clamped
    to just above zero. Duplicate rows share a key, so they are selected or skipped together.
    """
    return docs.withColumns(
        dict(zip(("size", "draw"), _size_and_sampling_key(quality, seed), strict=True))
    )


def plan_mixture(
    keyed_docs: DataFrame,
    weights: WeightFunction,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
) -> DataFrame:
    """Compute `source_size`, `target`, full `epochs` and the sampling key `cutoff` per `source`.

    `keyed_docs` is the output of `with_sampling_keys`. A budget of `share` of all words is split
    across the sources by weight. Each target is capped at `max_epochs` times the source size, and
    the excess is redistributed by weight. Null is treated as a regular source, and a source
    without words gets a target of zero. Documents are never split, so a source misses its target
    by at most half the size of the document at the cutoff, including its duplicates.
    """
    key_sizes = materialise(
        keyed_docs.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    )
    source_sizes = materialise(
        key_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = materialise(weights(source_sizes))
    max_words = max_epochs * F.col("source_size")
    target = F.least(
        _words_per_weight(sources, share, max_words) * F.col("weight"), max_words
    )
    epochs = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0)).cast(
        "int"
    )
    sources = sources.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )

    remainders = sources.selectExpr(
        "source", "target - epochs * source_size AS remainder"
    )
    aggregates = {"so_far": (F.sum, F.col("size"))}
    running_totals = with_running_aggregates(
        key_sizes, aggregates, order=["draw"], groups=["source"]
    )
    cutoffs = (
        look_up(running_totals, remainders, ["source"], spread_by="draw")
        .filter("so_far - size / 2 < remainder")
        .groupBy("source")
        .agg(F.max("draw").alias("cutoff"))
    )
    return null_safe_join(sources, cutoffs, ["source"], "left")


def with_copy_counts(keyed_docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add `source_size`, `target` and the number of `copies` of each document under `plan`."""
    rows = keyed_docs.select(F.struct("*").alias("row"), "source", "draw")
    is_sampled = F.when(F.col("draw") <= F.col("cutoff"), 1).otherwise(0)
    row = (
        F.col("row")
        .withField("source_size", F.col("source_size"))
        .withField("target", F.col("target"))
        .withField("copies", F.col("epochs") + is_sampled)
    )
    joined = look_up(rows, plan, ["source"], spread_by="draw")
    return joined.select(row.alias("row")).select("row.*")


def _size_and_sampling_key(quality: Column | None, seed: int) -> list[Column]:
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    size = F.size(words).cast("long")
    if quality is None:
        diversity = F.least(
            F.lit(1.0), 4 * F.size(F.array_distinct(words)) / (size + 1)
        )
        quality = diversity / (
            1 + 10 * F.regexp_count(text, F.lit(_SYMBOL_PATTERN)) / (size + 1)
        )
    hash_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text), 12)
    weight = F.greatest(
        F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(_MIN_QUALITY)
    )
    return [
        size.alias("size"),
        (-F.log((hash_bits + 0.5) / 2**52) / weight).alias("draw"),
    ]


def _words_per_weight(sources: DataFrame, share: float, max_words: Column) -> float:
    """Return the words per unit of weight after redistributing the excess of capped sources."""
    rate = 0.0
    while True:
        is_capped = max_words < rate * F.col("weight")
        remaining = share * F.sum("source_size") - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        (next_rate,) = sources.agg(F.try_divide(remaining, uncapped_weight)).first()
        if next_rate is None or next_rate <= rate:
            return rate
        rate = next_rate
