"""Fill-in-the-middle (FIM) transformation for training models to infill text.

As in Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022), a
document is split at two random boundaries and its middle is moved to the end. Each task stores its
texts' boundaries in a compressed set (see ``roaring``) and selects both split points from it. The
Python UDF returns only the unit count and the two offsets; the output is assembled in the JVM, and
no shuffle is needed.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import arrays
from reelhouse.llm.arrays import FlatTexts
from reelhouse.llm.roaring import CHUNK_SIZE, PositionSet
from reelhouse.operators.rows import evaluate_once

# Sentinel tokens that mark the start of each segment.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

UNITS = ("token", "character")


def fill_in_middle(
    docs: DataFrame,
    percent: int = 50,
    spm_percent: int = 80,
    unit: str = "token",
    seed: int = 42,
) -> DataFrame:
    """Apply FIM to ``percent`` percent of the documents and leave the rest ``plain``.

    The ``psm`` form is ``<P>``prefix``<S>``suffix``<M>``middle; ``spm`` puts the suffix first.
    All randomness comes from the SHA-256 of ``seed:doc_id``, so reruns and retries are
    deterministic.

    Args:
        spm_percent: Percentage of transformed documents that use the ``spm`` form.
        unit: Whether to split at ``character`` or ``token`` boundaries. A token is a word with
            its leading ASCII whitespace, or a text's trailing whitespace.

    Returns:
        One row per row of ``docs``, with ``doc_id``, ``n_units``, ``form``, ``output`` and the
        segment lengths in code points, ``prefix_chars`` and ``middle_chars`` (null for plain rows).
        Other columns are ignored.

    Null text is treated as empty. A text stays plain if it is empty, contains a sentinel or has a
    null ``doc_id``. The split points may coincide, giving an empty middle. Rows are processed
    independently, so duplicate rows give duplicate results and empty input gives an empty result.
    Very long texts are scanned in 64 KB chunks, and their boundaries take at most a third of the
    text's size in memory.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {UNITS}")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    draws = [
        F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    ]
    text = F.col("text")
    middle_start = F.col("cuts.first")
    middle_end = F.col("cuts.second")
    has_sentinel = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    is_selected = (draws[2] % 100 < percent) & (text != "") & ~has_sentinel
    fim_form = F.when(draws[3] % 100 < spm_percent, "spm").otherwise("psm")

    split_udf = arrays.make_chunked_udf(
        functools.partial(_compute_split_points, unit=unit),
        "n long, first long, second long",
    )
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "*",
        F.when(is_selected, fim_form).otherwise("plain").alias("form"),
        split_udf("text", *(F.coalesce(draw, F.lit(0)) for draw in draws[:2])).alias(
            "cuts"
        ),
    )
    prefix = F.concat(F.lit(PREFIX), F.substr(text, F.lit(1), middle_start))
    middle = F.concat(
        F.lit(MIDDLE), F.substr(text, middle_start + 1, middle_end - middle_start)
    )
    suffix = F.concat(F.lit(SUFFIX), F.substr(text, middle_end + 1))
    form = F.col("form")
    output = (
        F.when(form == "psm", F.concat(prefix, suffix, middle))
        .when(form == "spm", F.concat(suffix, prefix, middle))
        .otherwise(text)
    )
    return evaluate_once(rows, output=output).select(
        "doc_id",
        F.col("cuts.n").alias("n_units"),
        "form",
        F.when(form != "plain", middle_start).alias("prefix_chars"),
        F.when(form != "plain", middle_end - middle_start).alias("middle_chars"),
        "output",
    )


def restore_text(output: Column, form: Column) -> Column:
    """Reconstruct the original text from the output of ``fill_in_middle``."""
    segments = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")

    def reorder(*order: int) -> Column:
        return F.transform(
            F.array(segments), lambda parts: F.concat(*(parts[i] for i in order))
        )[0]

    restored = F.when(form == "psm", reorder(1, 3, 2)).when(
        form == "spm", reorder(2, 3, 1)
    )
    return restored.otherwise(output)


def _iter_character_starts(texts: FlatTexts) -> Iterator[np.ndarray]:
    for start in range(0, len(texts.data), CHUNK_SIZE):
        yield arrays.is_character_start(texts.data[start : start + CHUNK_SIZE])


def _iter_token_starts(texts: FlatTexts) -> Iterator[np.ndarray]:
    """Yield a token-start mask per chunk, marking text starts and whitespace right after a word."""
    for start in range(0, len(texts.data), CHUNK_SIZE):
        in_word = arrays.NOT_SPACE[texts.data[start : start + CHUNK_SIZE]]
        is_token_start = (
            np.append(arrays.NOT_SPACE[texts.data[start - 1]], in_word[:-1]) > in_word
        )
        first, last = np.searchsorted(
            texts.bounds, [start, start + len(is_token_start)]
        )
        is_token_start[texts.bounds[first:last] - start] = True
        yield is_token_start


def _compute_split_points(column: pa.Array, *draws: pa.Array, unit: str) -> pa.Array:
    """Return each text's unit count and the code point offsets of its two sampled split points."""
    texts = arrays.flatten(column)
    char_starts = PositionSet(_iter_character_starts(texts))
    unit_starts = (
        PositionSet(_iter_token_starts(texts)) if unit == "token" else char_starts
    )
    unit_bounds = unit_starts.rank(texts.bounds)
    base_offsets = char_starts.rank(texts.bounds[:-1])
    counts = np.diff(unit_bounds)

    def to_offsets(unit_idx: np.ndarray) -> np.ndarray:
        positions = texts.bounds[1:].copy()
        in_bounds = unit_idx < counts
        positions[in_bounds] = unit_starts.select(
            (unit_bounds[:-1] + unit_idx)[in_bounds]
        )
        return char_starts.rank(positions) - base_offsets

    first, second = np.sort([draw.to_numpy() % (counts + 1) for draw in draws], axis=0)
    return arrays.to_struct_array(
        n=counts, first=to_offsets(first), second=to_offsets(second)
    )
