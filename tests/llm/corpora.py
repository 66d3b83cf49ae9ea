"""Small test corpora and related helpers. All texts are synthetic."""

import random
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, SparkSession

from reelhouse.sources.tables import table_path

Doc = tuple[int | None, str | None]

# Extra columns whose names collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = (
    "row",
    "score",
    "node",
    "anchor",
    "text_key",
    "size",
    "found",
    "copies",
    "spans",
)


def create_documents_df(
    spark: SparkSession, docs: list[Doc], sources: list | None = None
) -> DataFrame:
    """Create a documents DataFrame with conflicting columns, coalesced to three partitions."""
    sources = sources or [None] * len(docs)
    rows = [
        (*doc, source, *CONFLICTING_COLUMNS)
        for doc, source in zip(docs, sources, strict=True)
    ]
    extra_columns_ddl = ", ".join(f"{name} string" for name in CONFLICTING_COLUMNS)
    df = spark.createDataFrame(
        rows, f"doc_id long, text string, source string, {extra_columns_ddl}"
    )
    return df.coalesce(3)


def generate_random_text(
    rng: random.Random, n_words: int, vocabulary: int = 5000
) -> str:
    """Generate random words of one or more syllables, some with non-ASCII characters."""
    syllables = ["ka", "lo", "mi", "ré", "tu", "schö", "an", "ñe", "o", "vi"]
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(n)) for n in word_ids
    )


def generate_corpus_with_duplicates(seed: int) -> list[Doc]:
    """Generate exact and near duplicates, overlapping passages, periodic texts and edge cases."""
    rng = random.Random(seed)
    passages = [
        generate_random_text(rng, rng.randrange(20, 130)).split() for _ in range(6)
    ]
    texts = []
    for _ in range(70):
        words = []
        for passage in rng.sample(passages, rng.randrange(3)):
            words += generate_random_text(rng, rng.randrange(30)).split()
            words += passage[rng.randrange(15) : len(passage) - rng.randrange(15)]
        for _ in range(rng.randrange(3) if words else 0):
            words[rng.randrange(len(words))] = "edit"
        texts.append(
            "".join(word + rng.choice([" "] * 40 + ["\n", " \t"]) for word in words)
        )
    texts += rng.sample(texts, 8) + [
        generate_random_text(rng, 300, vocabulary=2) for _ in range(4)
    ]
    texts += [
        "a " * 49,
        "a " * 50,
        "a " * 200,
        "a b " * 90,
        "b a " * 30,
        "x" * 49,
        "x" * 50,
    ]
    texts += [
        "x" * 400,
        "\0" * 70,
        "\0" * 60,
        None,
        "",
        " \n",
        generate_random_text(rng, 60_000) + " " + texts[0],
    ]
    rng.shuffle(texts)
    docs = list(zip(rng.sample(range(-50, 500), len(texts)), texts, strict=True))
    unrelated_text = generate_random_text(rng, 80)
    repeated_passage = " ".join(passages[0] * 3)
    return [
        *docs,
        docs[3],
        (1000, unrelated_text),
        (1000, unrelated_text),
        (1000, repeated_passage),
        (None, unrelated_text),
        (None, repeated_passage),
    ]


def brute_force_duplicate_masks(
    docs: list[tuple[int | None, tuple | bytes]], length: int
) -> list:
    """Return a mask per document, marking units in windows that also occur under a lower ID."""
    min_id_by_window = {}
    for doc_id, units in docs:
        for start in range(len(units) - length + 1 if doc_id is not None else 0):
            window = units[start : start + length]
            min_id_by_window[window] = min(min_id_by_window.get(window, doc_id), doc_id)
    masks = []
    for doc_id, units in docs:
        mask = [False] * len(units)
        for start in range(len(units) - length + 1 if doc_id is not None else 0):
            if min_id_by_window[units[start : start + length]] < doc_id:
                mask[start : start + length] = [True] * length
        masks.append(mask)
    return masks


def runs(mask: list[bool]) -> tuple[tuple[int, int], ...]:
    """Return the half-open ``(start, end)`` span of each maximal run of true values."""
    boundaries = [
        i
        for i, pair in enumerate(zip([False, *mask], [*mask, False]))
        if pair[0] != pair[1]
    ]
    return tuple(zip(boundaries[::2], boundaries[1::2], strict=True))


def connected_component_ids(ids: list[int | None], has_edge) -> list[int | None]:
    """Return the minimum ID in each row's connected component, given ``has_edge(i, j)``."""
    labels = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if labels[i] != labels[j] and has_edge(i, j):
                labels = [
                    labels[j] if label == labels[i] else label for label in labels
                ]
    labelled_ids = [
        (label, i) for label, i in zip(labels, ids, strict=True) if i is not None
    ]
    return [
        min(
            (i for other_label, i in labelled_ids if other_label == label), default=None
        )
        for label in labels
    ]


def to_multiset(rows) -> Counter:
    """Return the rows as a multiset, converting lists to tuples."""
    to_hashable = lambda value: (
        tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
    )
    return Counter(map(to_hashable, rows))


def assert_matches_table_query(
    df: DataFrame, data_dir: str, sql: str, table: str = "documents"
) -> None:
    """Assert that ``df`` is non-empty and matches the schema and rows of ``sql`` run in DuckDB."""
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, table)).create_view(table)
        actual = df.toArrow()
        expected = connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    arrow_to_multiset = lambda result: to_multiset(
        list(row.values()) for row in result.to_pylist()
    )
    assert len(actual) and arrow_to_multiset(actual) == arrow_to_multiset(expected)
