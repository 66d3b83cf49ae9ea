"""Mix sources to target weights using systematic sampling.

All documents in a source have the same expected copy count: the source's target divided by its
size. These expected counts are accumulated per source and shifted by one random offset, and a
document is sampled once for each integer its interval of the cumulative sum crosses. Documents are
ordered by size, so a source deviates from its target by less than its largest document.

Only ids and sizes are sorted, and range partitioning splits even the largest source.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import arrays
from reelhouse.llm.frames import store, text_key
from reelhouse.operators.ordered import totals_in_ranges
from reelhouse.operators.rows import lookup

# Sum expected copy counts in fixed point so results don't depend on the order of addition.
_FRACTION_BITS = 24

_SAMPLING_KEYS = ["doc_id", "source", "text_key"]


def word_count(text: Column | str) -> Column:
    """Count the words in a text, splitting on ASCII whitespace. Returns 0 for null."""

    def count(column: pa.Array) -> pa.Array:
        return pa.array(np.diff(arrays.find_words(arrays.flatten(column)).bounds))

    return arrays.make_chunked_udf(count, "long")(text)


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` in turn (code point order, nulls last)."""
    sources = docs.select(
        "source", F.col("source").isNull().alias("last"), F.lit(0).alias("all")
    )
    ranked = totals_in_ranges(
        sources.distinct(), ["all"], ["last", "source"], {"n": F.lit(1)}
    )
    index = (F.col("n_before") % len(cycle)).cast("int")
    return ranked.select(
        "source", F.get(F.lit([float(w) for w in cycle]), index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Args:
        weights: One ``weight`` per ``source``. Sources without a weight are not sampled.
        share: The size of the mix in words, relative to the total size of ``docs``.
        max_repeats: Caps each target at this multiple of its source's size. The excess is
            redistributed to the other sources by weight; if all are capped, the mix is smaller.

    Returns:
        One row per row of ``docs``, with ``doc_id``, ``source``, ``size`` in words, the source's
        ``source_size`` and ``target``, and the number of ``copies``. Other columns are ignored.

    The plan is deterministic for a given input and seed, regardless of partitioning. Null text has
    size 0, null is a valid ``source`` or ``doc_id``, and sources with no words are not sampled.
    Rows with the same id, source and text are sampled as one document, and each gets its copy
    count. Empty input gives an empty result. Very long texts are never split, and counting the
    words in one takes about seven times its size in memory.
    """
    copy_counts = _sample_copy_counts(docs, weights, share, max_repeats, seed)
    rows = copy_counts.withColumn("row", F.explode(F.sequence(F.lit(1), "n_rows")))
    return rows.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of ``docs`` according to ``plan_mix``, with a 0-based ``copy`` index.

    All columns are preserved, except that an existing ``copy`` column is overwritten.
    """
    sampled = _sample_copy_counts(docs, weights, share, max_repeats, seed).where(
        F.col("copies") > 0
    )
    rows = docs.drop("copy").select(
        "doc_id", "source", text_key(), F.struct("*").alias("row")
    )
    copy_idx = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
    return lookup(
        rows, sampled.select(*_SAMPLING_KEYS, "copies"), _SAMPLING_KEYS
    ).select("row.*", copy_idx)


def _sample_copy_counts(
    docs: DataFrame, weights: DataFrame, share: float, max_repeats: int, seed: int
) -> DataFrame:
    doc_sizes = docs.select(
        "doc_id", "source", text_key(), word_count("text").alias("size")
    )
    unique_docs = doc_sizes.groupBy(*_SAMPLING_KEYS, "size").agg(
        F.count("*").alias("n_rows")
    )
    unique_docs = store(
        unique_docs.withColumn("words", F.col("size") * F.col("n_rows"))
    )
    sources = unique_docs.groupBy("source").agg(F.sum("words").alias("source_size"))
    sources = lookup(sources, weights.select("source", "weight"), ["source"], "left")
    targets = _allocate_word_targets(
        store(sources.fillna({"weight": 0})), share, max_repeats
    )

    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    expected_counts = lookup(unique_docs, targets, ["source"]).withColumns(
        {
            "step": F.round(rate * (1 << _FRACTION_BITS)).cast("long"),
            "luck": F.xxhash64(F.lit(seed), *_SAMPLING_KEYS),
        }
    )
    sort_keys = ["words", "luck", "doc_id", "text_key"]
    cumulative = totals_in_ranges(
        expected_counts, ["source"], sort_keys, {"step": F.col("step")}
    )
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << _FRACTION_BITS))
    start = F.col("step_before") + offset
    first, last = (
        F.shiftright(bound, _FRACTION_BITS) for bound in (start, start + F.col("step"))
    )
    return cumulative.withColumn("copies", last - first)


def _allocate_word_targets(
    sources: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Allocate word targets by weight, redistributing capped sources' excess (water-filling)."""
    weight = F.col("weight")
    cap = F.col("source_size") * max_repeats
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        required = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if required <= words_per_weight:
            target = F.least(weight * words_per_weight, cap.cast("double")).alias(
                "target"
            )
            return sources.select("source", "source_size", target)
        words_per_weight = required
