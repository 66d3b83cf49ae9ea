"""Tests for fill-in-the-middle examples and their Roaring bitmap of boundaries."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import infilling, queries, roaring, statements
from tests.llm.corpora import (
    assert_matches_table_query,
    to_multiset,
    create_documents_df,
    generate_random_text,
)


def test_rank_and_select_match_sorted_array_for_all_container_types():
    rng = np.random.default_rng(0)
    size = roaring.CHUNK_SIZE
    chunks = [
        rng.random(size) < 0.01,
        np.zeros(size, bool),
        (rng.random(size) < 0.4) & (np.arange(size) % 1000 > 200),
        np.ones(size, bool),
        np.repeat(rng.random(size // 256) < 0.5, 256),
        rng.random(30_001) < 0.5,
    ]
    bitmap = roaring.PositionSet(chunks)
    positions = np.flatnonzero(np.concatenate(chunks))
    container_types = [type(container).__name__[:3] for container in bitmap.containers]
    assert container_types == ["Arr", "Bit", "Run", "Run", "Bit"] and len(
        bitmap
    ) == len(positions)
    assert np.array_equal(
        bitmap.select(np.arange(len(positions))[::-1]), positions[::-1]
    )
    all_offsets = np.arange(7 * size)
    assert np.array_equal(
        bitmap.rank(all_offsets), np.searchsorted(positions, all_offsets)
    )
    assert list(roaring.PositionSet([]).rank(np.array([0, 9]))) == [0, 0]


def expected_example(doc_id, text, unit, percent):
    text = text or ""
    pattern = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"
    units = re.findall(pattern, text) if unit == "token" else list(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in (0, 8, 16, 24)]
    if (
        doc_id is None
        or not text
        or re.search("<[PSM]>", text)
        or draws[2] % 100 >= percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    fim_format = "spm" if draws[3] % 100 < 80 else "psm"
    context = (
        f"<S>{suffix}<P>{prefix}" if fim_format == "spm" else f"<P>{prefix}<S>{suffix}"
    )
    return (
        doc_id,
        len(units),
        fim_format,
        len(prefix),
        len(middle),
        f"{context}<M>{middle}",
        text,
    )


@pytest.mark.parametrize(
    "unit, percent", [("token", 50), ("token", 100), ("character", 100)]
)
def test_examples_match_brute_force_and_round_trip(spark, unit, percent):
    rng = random.Random(percent)
    alphabet = "ab é😱\n\t\x0b\xa0\0<PM>"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(300)]
    texts += [
        None,
        "",
        " ",
        "one",
        " a  b ",
        "a <S> b",
        "x" * 200_000,
        " " * 70_000 + "é",
    ]
    texts += [generate_random_text(rng, 90_000), ("y" * 900 + " ") * 200]
    docs = [*enumerate(texts, -5), (None, "no id"), (7, texts[12]), (7, "the same id")]
    examples_df = infilling.fill_in_middle(
        create_documents_df(spark, docs), percent, unit=unit
    )
    actual = examples_df.withColumn(
        "text", infilling.restore_text(F.col("output"), F.col("form"))
    ).collect()
    assert to_multiset(actual) == to_multiset(
        expected_example(*doc, unit, percent) for doc in docs
    )
    assert {row.form for row in actual} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_empty_input_has_no_split_points(spark, docs):
    actual = infilling.fill_in_middle(create_documents_df(spark, docs)).collect()
    assert [tuple(row[1:]) for row in actual] == [(0, "plain", None, None, "")] * len(
        docs
    )


def test_query_matches_reference_sql(spark, sample_dir):
    actual_df = queries.infilling_examples(spark, sample_dir)
    assert_matches_table_query(actual_df, sample_dir, statements.INFILLING_EXAMPLES_SQL)
