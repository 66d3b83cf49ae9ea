"""Tests that a 50 MB text is processed in chunks of bounded size."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import (
    byte_repeats,
    infilling,
    removal,
    repetition,
    simhash,
    toxicity,
    training,
)
from reelhouse.llm.frames import select_keyed_texts
from tests.llm.corpora import generate_random_text


@pytest.fixture(scope="module")
def huge() -> pa.Array:
    passage = generate_random_text(random.Random(0), 20_000) + " "
    return pa.array([passage * (50_000_000 // len(passage.encode()) + 1)])


def toxicity_of(column):
    model = toxicity.fit(
        training.LabelledSample(pa.array(["kalo", "mitu"]), np.array([0, 1]))
    )
    return toxicity.predict(model, column)


@pytest.mark.parametrize(
    "work",
    [
        lambda column: simhash._compute_fingerprints(column, 4),
        lambda column: removal._remove_bytes_batch(
            column, pa.array([[{"start": 5, "end": 20_000_000}]])
        ),
        toxicity_of,
        lambda column: repetition._compute_metrics(column, [5, 10]),
        lambda column: infilling._compute_split_points(
            column, pa.array([5]), pa.array([4_000_000]), unit="token"
        ),
    ],
)
def test_peak_memory_stays_below_three_times_text_size(huge, work):
    tracemalloc.start()
    try:
        work(huge)
        assert tracemalloc.get_traced_memory()[1] < 3 * huge.nbytes
    finally:
        tracemalloc.stop()


def test_duplicate_search_chunks_are_bounded_and_cover_all_windows(spark):
    docs_df = spark.range(1).selectExpr(
        "id AS doc_id", "repeat('é made up ', 5000000 + id) AS text"
    )
    n_bytes = F.octet_length("text")
    chunk_stats_df = byte_repeats._split_texts(select_keyed_texts(docs_df), 50).agg(
        F.max(n_bytes), F.sum(n_bytes - 49)
    )
    assert tuple(chunk_stats_df.first()) == (
        byte_repeats.PIECE_WINDOWS + 49,
        55_000_000 - 49,
    )
