"""Tests for target allocation and sampling in the source mix."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import mixing, queries
from tests.llm.corpora import to_multiset, create_documents_df


@pytest.fixture(scope="module")
def table(spark):
    rng = random.Random(11)
    sizes_by_source = {"B": [10] * 100, "a": [5, 5], None: [30] * 20}
    sizes_by_source["é"] = [rng.randrange(40) for _ in range(60)]
    sizes_by_source["é"].append(2000 - sum(sizes_by_source["é"]))
    rows = [
        ("w " * size, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    rows += [(None, "empty"), ("", "empty")]
    docs = [(doc_id, text) for doc_id, (text, _) in enumerate(rows)]
    docs[1], docs[2] = docs[0], (None, docs[2][1])
    return create_documents_df(spark, docs, [source for _, source in rows])


def test_weights_cycle_in_code_point_order_with_nulls_last(table):
    weights = dict(mixing.assign_cyclic_weights(table, [1, 2, 3]).collect())
    assert weights == {"B": 1, "a": 2, "empty": 3, "é": 1, None: 2}


def test_sampled_sizes_approximate_capped_targets(table):
    weights_df = mixing.assign_cyclic_weights(table, [1, 2, 3])
    plan = mixing.plan_mix(table, weights_df).collect()
    assert len(plan) == table.count()
    # Of 3,610 words, "a" is capped at 30 and "empty" at 0; the remaining 3,580 are split 1:1:2.
    targets = {"B": 895, "a": 30, "empty": 0, "é": 895, None: 1790}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    for source, target in targets.items():
        rows = [row for row in plan if row.source == source]
        rate = target / max(rows[0].source_size, 1)
        assert {row.copies for row in rows} <= {math.floor(rate), math.ceil(rate)}
        sampled_words = sum(row.copies * row.size for row in rows)
        assert abs(sampled_words - target) <= 2 * max(row.size for row in rows)

    assert to_multiset(
        mixing.plan_mix(table.repartition(7), weights_df).collect()
    ) == to_multiset(plan)
    mixed_df = mixing.mix(table, weights_df)
    assert mixed_df.columns == [*table.columns, "copy"]
    assert to_multiset(mixed_df.select("doc_id", "copy").collect()) == to_multiset(
        (row.doc_id, copy) for row in plan for copy in range(row.copies)
    )


def test_copy_counts_match_systematic_sampling_per_source(table, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    plan = mixing.plan_mix(
        table, mixing.assign_cyclic_weights(table, [1, 2, 3])
    ).collect()
    scale = 1 << 24
    rates = {row.source: row.target / max(row.source_size, 1) for row in plan}
    tiebreak_hash = F.xxhash64(F.lit(0), "doc_id", "source", F.xxhash64("text")).alias(
        "luck"
    )
    offset = F.xxhash64(F.lit(0), "source").alias("offset")
    distinct_docs = (
        table.groupBy("doc_id", "source", "text", tiebreak_hash, offset)
        .count()
        .collect()
    )
    positions = {row.source: row.offset % scale for row in distinct_docs}
    expected = []
    for row in sorted(
        distinct_docs, key=lambda r: (len((r.text or "").split()) * r["count"], r.luck)
    ):
        start = positions[row.source]
        positions[row.source] += round(rates[row.source] * scale)
        expected += [
            (row.doc_id, positions[row.source] // scale - start // scale)
        ] * row["count"]
    assert to_multiset((row.doc_id, row.copies) for row in plan) == to_multiset(
        expected
    )


def test_existing_copy_column_is_replaced(spark):
    docs_df = create_documents_df(spark, [(1, "one word")], ["a"]).withColumn(
        "copy", F.lit("old")
    )
    mixed_df = mixing.mix(docs_df, mixing.assign_cyclic_weights(docs_df, [1]), share=2)
    assert mixed_df.columns == docs_df.columns and to_multiset(
        mixed_df.select("copy").collect()
    ) == to_multiset([[0], [1]])


def test_mix_is_below_budget_when_all_sources_are_capped(spark, table):
    weights_df = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    mixed_df = mixing.mix(table, weights_df, max_repeats=2)
    assert [row.source for row in mixed_df.collect()] == ["a"] * 4


def test_empty_input_returns_empty_mix(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        mixing.mix(empty_df, mixing.assign_cyclic_weights(empty_df, [1])).collect()
        == []
    )


def test_source_mix_query_allocates_full_word_budget(spark, sample_dir):
    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, sample_dir).collect():
        rows_by_source[row.source_size, row.target].append(row)
    assert sum(target for _, target in rows_by_source) == pytest.approx(
        sum(size for size, _ in rows_by_source)
    )
    for (size, target), rows in rows_by_source.items():
        assert size == sum(row.size for row in rows)
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )
        assert all(row.taken <= 3 * row.size for row in rows)
