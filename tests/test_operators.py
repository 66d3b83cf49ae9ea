"""Compare skew-handling operators with plain Python, lowering thresholds to trigger splitting."""

import collections
import random
import statistics

import pytest
from pyspark.sql import functions as F

from reelhouse.operators import ordered, paging
from reelhouse.operators.details import batch_video_ids
from reelhouse.operators.graphs import find_connected_components, page_rank
from reelhouse.operators.rows import lookup
from reelhouse.reports.tags import compute_tag_cooccurrence
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.tables import make_call_log_row, create_df, make_page_body


@pytest.fixture(scope="module")
def groups() -> dict[str, list[int]]:
    """Return groups of integers with many ties, where one hot key holds most of the values."""
    rng = random.Random(5)
    boundary_values = [-70_000, -1, 0, 1, 65_535, 65_536, 65_537, 131_072, 10**12 - 1]
    small_groups = {
        f"g{size}-{n}": rng.choices(boundary_values, k=size)
        for size in range(1, 7)
        for n in range(8)
    }
    return {
        "hot": [rng.choice([7, rng.randrange(10**7)]) for _ in range(3000)],
        **small_groups,
    }


@pytest.fixture(scope="module")
def numbers(spark, groups):
    rows = [
        (name, i, value)
        for name, values in groups.items()
        for i, value in enumerate(values)
    ]
    return spark.createDataFrame(rows, "name string, i int, value bigint")


def sort_with_indices(values: list[int]) -> list[tuple[int, int]]:
    return sorted((value, i) for i, value in enumerate(values))


@pytest.fixture(params=[0, 4, 10**6], ids=["all hot", "some hot", "none hot"])
def any_heat(request, hot_above):
    hot_above(request.param)


def test_exact_median(numbers, groups, any_heat):
    with_nulls_df = numbers.unionByName(numbers.withColumn("value", F.lit(None)))
    actual_df = ordered.aggregate_with_median(
        with_nulls_df, ["name"], "value", "median", F.count("*")
    )
    expected = [
        (name, 2 * len(v), float(statistics.median(v))) for name, v in groups.items()
    ]
    assert_same_rows(collect_sorted_rows(actual_df), expected)


def test_positions(numbers, groups, any_heat):
    actual_df = ordered.with_position(numbers, ["name"], ["value", "i"])
    expected = [
        (name, i, pos)
        for name, values in groups.items()
        for pos, (_, i) in enumerate(sort_with_indices(values))
    ]
    assert_same_rows(
        collect_sorted_rows(actual_df.select("name", "i", "pos")), expected
    )


@pytest.mark.parametrize("chunk_rows", [3, 1000])
def test_preceding_values_span_chunk_boundaries(numbers, groups, chunk_rows, any_heat):
    actual_df = ordered.with_preceding_values(
        numbers, ["name"], ["value", "i"], "value", 3, chunk_rows
    )
    expected = [
        (name, i, sorted(values)[max(pos - 3, 0) : pos])
        for name, values in groups.items()
        for pos, (_, i) in enumerate(sort_with_indices(values))
    ]
    assert_same_rows(
        collect_sorted_rows(actual_df.select("name", "i", "preceding")), expected
    )


def test_lookup_uses_null_safe_join_keys(spark):
    df = spark.createDataFrame([("",), (None,), ("x",)], "key string")
    lookup_df = spark.createDataFrame([("", 1), (None, 2)], "key string, value int")
    assert dict(lookup(df, lookup_df, ["key"], "left").collect()) == {
        "": 1,
        None: 2,
        "x": None,
    }


@pytest.mark.parametrize(
    "n_ids, n_batches", [(0, 0), (1, 1), (50, 1), (51, 2), (904, 19)]
)
def test_batching_preserves_video_ids_and_order(spark, n_ids, n_batches):
    entries_df = spark.range(n_ids).selectExpr(
        "1 AS run_id", "id AS pos", "string(id % 70) AS video_id"
    )
    batches = (
        batch_video_ids(entries_df.repartition(5), ["run_id"])
        .orderBy("batch_no")
        .collect()
    )
    assert [batch.batch_no for batch in batches] == list(range(n_batches))
    assert ",".join(batch.ids for batch in batches) == ",".join(
        str(n % 70) for n in range(n_ids)
    )


def reference_pagination(run_id: int, pages: dict) -> list[tuple]:
    visited_pages, token, running_items = [], None, 0
    while token in pages:
        video_ids, next_token = pages[token]
        running_items += len(video_ids)
        seen_tokens = [token, *(page[2] for page in visited_pages)]
        state = (
            "end"
            if next_token is None
            else "loop" if next_token in seen_tokens else None
        )
        state = state or ("more" if next_token in pages else "broken")
        visited_pages.append((run_id, len(visited_pages), token, running_items, state))
        if state != "more":
            break
        token = next_token
    return visited_pages


@pytest.mark.parametrize("max_pages_in_row", [3, paging.MAX_PAGES_IN_ROW])
def test_both_page_traversal_strategies_match_reference(
    spark, max_pages_in_row, hot_above
):
    hot_above(max_pages_in_row)
    rng, listings = random.Random(3), {}
    for run_id, length in enumerate([1, 2, 3, 4, 5, 8, 9, 16, 17] * 4 + [130]):
        tokens = [None, *(f"t{n}" for n in range(1, length))]
        final_next_token = rng.choice([None, "nowhere", tokens[-1], rng.choice(tokens)])
        pages = {
            t: (["v"] * rng.randrange(3), n)
            for t, n in zip(tokens, [*tokens[1:], final_next_token])
        }
        pages.update(
            {"stray": (["v"], tokens[-1]), "ring": (["v"], "ring")}
            if run_id % 2
            else {}
        )
        if run_id % 7 == 3:
            del pages[rng.choice(tokens)]
        listings[run_id] = pages
    calls = [
        (
            run_id,
            token,
            make_page_body(*page),
        )
        for run_id, pages in listings.items()
        for token, page in pages.items()
    ]
    rng.shuffle(calls)
    call_log_rows = (
        make_call_log_row(n, run, body, playlist_id="p", page_token=token)
        for n, (run, token, body) in enumerate(calls)
    )

    pages = paging.get_valid_pages(
        create_df(spark, "playlist_responses", call_log_rows)
    )
    traversed_df = paging.traverse_pages(pages, max_pages_in_row).cache()
    expected = {
        run_id: reference_pagination(run_id, pages)
        for run_id, pages in listings.items()
    }
    actual_df = traversed_df.select(
        "run_id", "page_no", "page_token", "running_items", "next_state"
    )
    assert_same_rows(
        collect_sorted_rows(actual_df),
        [page for pages in expected.values() for page in pages],
    )
    complete_df = (
        paging.filter_complete_listings(traversed_df)
        .select("run_id", "n_listed")
        .distinct()
    )
    last_pages = [pages[-1] for pages in expected.values() if pages]
    assert dict(complete_df.collect()) == {
        last_page[0]: last_page[3] for last_page in last_pages if last_page[4] == "end"
    }


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(2).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(500, 560)),
        (700, 700),
        (801, 800),
        (800, 801),
    ]
    roots_df = find_connected_components(spark.createDataFrame(edges, "a int, b int"))
    expected = {
        **dict.fromkeys(range(1, 200), 0),
        **dict.fromkeys([*range(501, 560), 999], 500),
        801: 800,
    }
    assert sorted(map(tuple, roots_df.collect())) == sorted(expected.items())


@pytest.mark.parametrize("iterations", [1, 7, 20])
def test_page_rank_matches_reference_power_iteration(spark, iterations):
    rng = random.Random(4)
    edges = {(rng.randrange(12), rng.randrange(30)) for _ in range(60)} | {
        (40, 41),
        (41, 40),
        (42, 0),
    }
    nodes = {node for edge in edges for node in edge}
    out_degree = collections.Counter(source for source, _ in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_share = sum(scores[node] for node in nodes - set(out_degree)) / len(
            nodes
        )
        inflow = {
            n: sum(scores[s] / out_degree[s] for s, t in edges if t == n) for n in nodes
        }
        scores = {
            n: 0.15 / len(nodes) + 0.85 * (inflow[n] + dangling_share) for n in nodes
        }
    ranked_df = page_rank(
        spark.createDataFrame(list(edges), "source int, target int"), iterations, 0.85
    )
    assert dict(ranked_df.select("node", "score").collect()) == pytest.approx(
        scores, rel=1e-9
    )


def test_tag_cooccurrence_is_independent_of_block_size(spark):
    rng = random.Random(6)
    tag_lists = [
        rng.sample("abcdefghijklmnop", rng.choice([0, 1, 2, 5, 14])) for _ in range(25)
    ]
    tag_lists += [tag_lists[-1], ["rare", "a"]]
    videos_df = spark.createDataFrame(
        list(enumerate(tag_lists)), "video_id int, tags array<string>"
    )
    pair_counts = collections.Counter(
        (a, b) for tags in tag_lists for a in tags for b in tags if a < b
    )
    actual_df = compute_tag_cooccurrence(videos_df, tags_per_block=3).select(
        "tag_a", "tag_b", "n_both"
    )
    assert_same_rows(
        collect_sorted_rows(actual_df),
        [(*pair, n) for pair, n in pair_counts.items() if n >= 2],
    )
