"""Test repetition metrics against brute-force counts. The repetitive text is synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.llm import queries, repetition, statements
from reelhouse.llm.frames import read
from tests.llm.corpora import (
    assert_matches_table_query,
    to_multiset,
    create_documents_df,
    generate_corpus_with_duplicates,
)


def split_words(text):
    return [word.decode() for word in text.encode().split()]


def expected_metrics(text, lengths):
    words = split_words(text)
    line_counts = Counter(line for line in text.split("\n") if split_words(line))
    metrics = [
        len(words),
        len("".join(words)),
        sum(character in "#*$%&|<>" for character in text),
        line_counts.total(),
        line_counts.total() - len(line_counts),
        sum(
            (n - 1) * len("".join(split_words(line))) for line, n in line_counts.items()
        ),
    ]
    for n in lengths:
        ngrams = [
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        counts = Counter(ngrams)
        covered_positions = {
            offset + i
            for offset, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(n)
        }
        metrics += [
            len(covered_positions),
            sum(len(words[position]) for position in covered_positions),
        ]
    return metrics


def test_metrics_match_brute_force(spark):
    rng, lengths = random.Random(3), [1, 2, 5, 6, 10]
    fragments = ["a", "é😱", "#|", " ", " ", "\n", "\r\n", "\t", "\xa0", "a b\n"]
    docs = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(80)))) for n in range(200)
    ]
    docs += generate_corpus_with_duplicates(3)
    metrics = repetition.repetition_metrics("text", lengths)
    actual = create_documents_df(spark, docs).select("doc_id", metrics).collect()
    assert to_multiset(actual) == to_multiset(
        (i, expected_metrics(text or "", lengths)) for i, text in docs
    )


TEXTS = st.lists(
    st.sampled_from(["a", "é😱", "#", " ", "\n", "a b ", "b a\n"]), max_size=40
)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.none() | TEXTS.map("".join), max_size=4), st.integers(1, 9))
def test_metrics_are_independent_of_block_size(texts, block_size):
    lengths = [1, 2, 3, 5]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(repetition, "_BLOCK", block_size)
        actual = repetition._compute_metrics(
            pa.array(texts, pa.string()), lengths
        ).to_pylist()
    expected = [expected_metrics(text or "", lengths) for text in texts]
    assert [list(metrics.values()) for metrics in actual] == expected


def test_detects_duplicates_a_million_words_apart():
    phrase = "a bb é d e f"
    text = f"{phrase}\n{' '.join(map(str, range(1_000_000)))}\n{phrase}"
    (metrics,) = repetition._compute_metrics(pa.array([text]), [6, 7]).to_pylist()
    assert (metrics["dup_6gram_words"], metrics["dup_6gram_chars"]) == (12, 14)
    assert (metrics["dup_7gram_words"], metrics["dup_line_chars"]) == (0, 7)


def test_each_rule_triggers_only_above_its_threshold(spark):
    def make_unique_words(n, width=4):
        return " ".join(f"{i:0{width}d}" for i in range(n))

    phrase = "a b c d e"
    cases = [
        (None, True, []),
        (make_unique_words(9), True, []),
        (make_unique_words(10), False, []),
        (f"{phrase} {make_unique_words(40)} {phrase}", False, []),
        (f"{phrase} {make_unique_words(39)} {phrase}", True, []),
        (
            f"{make_unique_words(5, 30)} {make_unique_words(90)} {make_unique_words(5, 30)}",
            False,
            ["dup_5gram_chars"],
        ),
        (f"x\nx\nx\n{make_unique_words(50)}", False, ["n_dup_lines"]),
        (
            make_unique_words(20).replace(" ", "\n") + f"\n{'y' * 50}" * 2,
            False,
            ["dup_line_chars"],
        ),
    ]
    docs_df = create_documents_df(spark, [(n, case[0]) for n, case in enumerate(cases)])
    results = repetition.evaluate_repetition(docs_df).orderBy("doc_id").collect()
    assert [(row.base_failed, row.exceeded) for row in results] == [
        case[1:] for case in cases
    ]
    filtered_df = repetition.drop_repetitive(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert (
        {row.doc_id for row in filtered_df.collect()}
        == {r.doc_id for r in results if r.kept}
        == {2, 3}
    )


def test_hash_collision_does_not_affect_duplicate_ngrams(monkeypatch):
    class FirstSeedCollidingHash(repetition.RollingHash):
        def __init__(self, token_ids, seed):
            super().__init__(token_ids % 2 if seed == 1 else token_ids, seed)

    monkeypatch.setattr(repetition, "RollingHash", FirstSeedCollidingHash)
    actual = repetition.find_duplicate_ngrams(
        np.array([0, 1, 2, 3, 0, 1]), np.array([0, 6]), [2]
    )
    assert [(length, list(starts)) for length, starts in actual] == [(2, [0, 4])]


@pytest.mark.parametrize("docs", [[], [(1, None), (2, ""), (None, " \n")]])
def test_rejects_documents_without_words(spark, docs):
    results = repetition.evaluate_repetition(create_documents_df(spark, docs)).collect()
    assert [(row.n_words, row.kept) for row in results] == [(0, False)] * len(docs)


def test_query_matches_reference_sql_and_keeps_high_quality_documents(
    spark, sample_dir
):
    results_df = queries.repetition_verdicts(spark, sample_dir)
    assert_matches_table_query(
        results_df, sample_dir, statements.REPETITION_VERDICTS_SQL
    )
    high_quality_df = results_df.join(
        read(spark, sample_dir, "labels"), "doc_id"
    ).where("quality = 1")
    assert (
        high_quality_df.where("NOT base_failed")
        .agg(F.avg(F.col("kept").cast("int")))
        .first()[0]
        > 0.95
    )
