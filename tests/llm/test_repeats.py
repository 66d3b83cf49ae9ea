"""Test passage-level and byte-level deduplication against a brute-force reference."""

import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelhouse.llm import arrays, byte_repeats, queries, run_index
from reelhouse.llm.anchors import winnow
from reelhouse.llm.byte_repeats import remove_repeated_bytes
from reelhouse.llm.frames import read
from reelhouse.llm.passages import remove_repeated_passages
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    generate_random_text,
    brute_force_duplicate_masks,
    generate_corpus_with_duplicates,
    runs,
)


def expected_span_removals(docs, tokenize, length):
    sequences = [(doc_id, tokenize((text or "").encode())) for doc_id, text in docs]
    masks = brute_force_duplicate_masks(sequences, length)
    for (doc_id, tokens), mask in zip(sequences, masks, strict=True):
        retained_tokens = [
            token
            for token, is_duplicate in zip(tokens, mask, strict=True)
            if not is_duplicate
        ]
        yield doc_id, len(tokens), sum(mask), runs(mask), retained_tokens


def words(data):
    return tuple(data.split())


@pytest.mark.parametrize("min_words", [50, 7])
def test_passage_deduplication_matches_brute_force(spark, min_words):
    docs = generate_corpus_with_duplicates(min_words)
    actual = remove_repeated_passages(
        create_documents_df(spark, docs), min_words
    ).collect()
    assert to_multiset(
        (*row[:4], words(row.kept.encode())) for row in actual
    ) == to_multiset(expected_span_removals(docs, words, min_words))


@pytest.mark.parametrize("min_bytes, max_group", [(50, 20_000), (50, 3), (17, 20_000)])
def test_byte_deduplication_matches_brute_force(spark, min_bytes, max_group):
    docs = generate_corpus_with_duplicates(min_bytes + max_group)
    actual = remove_repeated_bytes(
        create_documents_df(spark, docs), min_bytes, max_group
    ).collect()
    assert to_multiset((*row[:4], list(row.kept)) for row in actual) == to_multiset(
        expected_span_removals(docs, bytes, min_bytes)
    )


def test_byte_deduplication_chunks_long_texts_and_bounds_skewed_groups(
    spark, monkeypatch
):
    rng = random.Random(5)
    max_group_sizes = []
    original_map_groups = byte_repeats.map_groups
    shared_text = generate_random_text(rng, 8)
    docs = [
        (
            i,
            f"{generate_random_text(rng, 2)} {shared_text} {generate_random_text(rng, 2)}",
        )
        for i in rng.sample(range(9000), 3000)
    ]
    long_text = generate_random_text(rng, 400)
    docs += [(-1, long_text), (9001, f"{long_text[7:]} {shared_text}")]

    def spy_map_groups(df, *args):
        max_group_sizes.append(
            df.groupBy("group").count().agg({"count": "max"}).first()[0]
        )
        return original_map_groups(df, *args)

    monkeypatch.setattr(byte_repeats, "PIECE_WINDOWS", 300)
    monkeypatch.setattr(byte_repeats, "map_groups", spy_map_groups)
    actual = remove_repeated_bytes(
        create_documents_df(spark, docs), max_group=100
    ).collect()
    assert to_multiset((*row[:4], list(row.kept)) for row in actual) == to_multiset(
        expected_span_removals(docs, bytes, 50)
    )
    assert len(max_group_sizes) == 2 and max(max_group_sizes) < 150


def test_passage_deduplication_preserves_other_whitespace(spark):
    docs_df = create_documents_df(
        spark, [(1, "b c d"), (2, " a\n\nb c\td e\n"), (3, "a b c")]
    )
    actual = remove_repeated_passages(docs_df, min_words=3).collect()
    assert {row.doc_id: row.kept for row in actual} == {
        1: "b c d",
        2: " a\n\ne\n",
        3: "",
    }


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_removes_nothing_from_empty_or_null_input(spark, remove, docs):
    assert [
        row.n_removed for row in remove(create_documents_df(spark, docs)).collect()
    ] == [0] * len(docs)


def test_queries_match_brute_force_on_sample_data(spark, sample_dir):
    docs = read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    digest = lambda data: hashlib.sha256(data).hexdigest()
    assert to_multiset(
        queries.repeated_passages(spark, sample_dir).collect()
    ) == to_multiset(
        (*removal[:3], digest(b" ".join(removal[4])))
        for removal in expected_span_removals(docs, words, 50)
    )
    assert to_multiset(
        queries.repeated_bytes(spark, sample_dir).collect()
    ) == to_multiset(
        (*removal[:3], len(removal[3]), digest(bytes(removal[4])))
        for removal in expected_span_removals(docs, bytes, 50)
    )


@settings(deadline=None)
@given(st.lists(st.text("ab\0", max_size=30).map(str.encode), min_size=1, max_size=6))
def test_matching_statistics_return_longest_common_prefix_with_previous_suffix(strings):
    texts = arrays.flatten(pa.array(strings, pa.binary()))
    suffixes = sorted(
        (string[start:], index, texts.bounds[index] + start)
        for index, string in enumerate(strings)
        for start in range(len(string) + 1)
    )
    common_prefix_length = lambda a, b: len(
        list(itertools.takewhile(lambda p: p[0] == p[1], zip(a, b)))
    )
    expected = {
        (position, rank, common_prefix_length(suffix, suffixes[rank - 1][0]))
        for rank, (suffix, _, position) in enumerate(suffixes)
        if suffix
    }
    steps = run_index.matching_statistics(
        run_index.build_run_index(texts), texts.bounds
    )
    matches = [match for step in steps for match in zip(*step, strict=True)]
    assert {match[:3] for match in matches} == expected
    assert all(
        match_position == suffixes[rank - 1][2]
        for _, rank, _, match_position in matches
    )


def test_run_index_size_is_bounded_by_distinct_content():
    passage = b"the quick brown fox jumps over the lazy dog"
    index = run_index.build_run_index(arrays.flatten(pa.array([passage] * 500)))
    assert len(index.first_rows) <= len(passage) + 1


@given(st.lists(st.lists(st.integers(0, 3), max_size=20), min_size=1, max_size=4))
def test_winnowing_selects_minimum_ngram_in_each_window(sequences):
    ngrams = np.array([ngram for sequence in sequences for ngram in sequence], np.int64)
    bounds = arrays.sizes_to_bounds([len(sequence) for sequence in sequences])
    result = winnow(ngrams, bounds, gram_length=1, length=5)
    fragments = zip(result.anchors, result.lows, result.highs, strict=True)
    window_anchors = [
        (start, anchor)
        for anchor, low, high in fragments
        for start in range(low, high - 4)
    ]
    assert window_anchors == [
        (start, ngrams[start : start + 5].min())
        for low, high in itertools.pairwise(bounds)
        for start in range(low, high - 4)
    ]
    assert (result.ends - result.starts <= 9).all()
