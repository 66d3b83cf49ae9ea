"""Test benchmark decontamination and secret scanning. All credentials here are fake."""

import hashlib
import random
import re

import pytest

from reelhouse.llm import credentials, decontamination, frames, queries
from reelhouse.llm.frames import read
from tests.llm.corpora import (
    to_multiset,
    create_documents_df,
    generate_random_text,
    runs,
)

FAKE_AWS_ACCESS_KEY_ID = "AKIA" + "Q7" * 8
HIGH_ENTROPY_TOKEN = "wJ4lrXUtnF3MI/K7mDENG/bPxRfiCYz9q2LHs8Ta"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_contamination(docs, items):
    word_pattern = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    tokenize = lambda text: word_pattern.findall((text or "").encode().lower())
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, min(len(words), 1))):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = tokenize(text)
        match_mask = [False] * len(words)
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in item_ids_by_ngram:
                    match_mask[start : start + length] = [True] * length
                    matched_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(words), sum(match_mask), runs(match_mask), sorted(
            map(str, matched_ids - {None})
        )


@pytest.mark.parametrize("block_bytes", [1 << 21, 400])
def test_contamination_matches_brute_force(spark, block_bytes):
    rng = random.Random(4)
    texts = [
        generate_random_text(rng, n, vocabulary=12)
        for n in (2, 3, 4, 5, 9, 10, 11, 30, 30, 60)
    ]
    items = [
        *enumerate(texts, 5),
        (2, texts[7]),
        (2, texts[7]),
        (3, "Solo"),
        (4, None),
        (1, "?!"),
    ]
    items.append((None, "nameless item"))
    docs = [
        (i, f"{generate_random_text(rng, i * 7, 12)} {rng.choice(texts)[i:].upper()}.")
        for i in range(15)
    ]
    docs += [
        (
            i,
            f"{generate_random_text(rng, i, 12)}, {rng.choice(texts).replace(' ', '_')}",
        )
        for i in range(40)
    ]
    halves = texts[5].split()[:5], texts[5].split()[5:]
    docs += [
        (50, " ".join(halves[0])),
        (51, " ".join(halves[1])),
        (52, None),
        (53, ""),
        docs[20],
    ]
    docs += [
        (None, "a SOLO, a nameless item"),
        (54, f"{generate_random_text(rng, 80_000)} {texts[9]}"),
    ]
    docs_df = create_documents_df(spark, docs)
    benchmark_df = spark.createDataFrame(items, "item_id long, text string").coalesce(1)
    expected = list(expected_contamination(docs, items))
    contamination_df = decontamination.find_contamination(
        docs_df, benchmark_df, block_bytes=block_bytes
    )
    assert to_multiset(contamination_df.collect()) == to_multiset(expected)
    clean_df = decontamination.drop_contaminated(
        docs_df, benchmark_df, block_bytes=block_bytes
    )
    assert clean_df.columns == docs_df.columns
    assert to_multiset(row[:2] for row in clean_df.collect()) == to_multiset(
        doc for doc, result in zip(docs, expected, strict=True) if not result[2]
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.secret_findings,
        queries.repetition_verdicts,
        queries.infilling_examples,
    ],
)
def test_queries_scan_documents_once_without_shuffle(spark, sample_dir, query):
    plan = query(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == plan.count("FileScan") == 1
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_many_benchmark_blocks_use_one_scan_without_materializing_documents(
    spark, sample_dir, monkeypatch
):
    docs_df, benchmark_df = (
        read(spark, sample_dir, name) for name in ("documents", "benchmark")
    )
    expected = to_multiset(
        decontamination.find_contamination(docs_df, benchmark_df).collect()
    )
    block_counts = []

    def spy_side_input(df):
        block_counts.append(df.count())
        return frames.side_input(df)

    monkeypatch.setattr(frames, "SHIPPED_BYTES", 0)
    monkeypatch.setattr(decontamination, "side_input", spy_side_input)
    n_bytes = benchmark_df.selectExpr("sum(octet_length(text))").first()[0]
    contamination_df = decontamination.find_contamination(
        docs_df, benchmark_df, block_bytes=n_bytes // 20
    )
    plan = contamination_df._jdf.queryExecution().executedPlan().toString()
    assert (
        block_counts[0] >= 20 and plan.count("FileScan") == 1 and "Exchange" not in plan
    )
    assert contamination_df.inputFiles() == docs_df.inputFiles()
    assert to_multiset(contamination_df.collect()) == expected


def test_empty_input_returns_no_findings(spark):
    benchmark_df = spark.createDataFrame([], "item_id long, text string")
    contamination_df = decontamination.find_contamination(
        create_documents_df(spark, [(1, "some text")]), benchmark_df
    )
    assert to_multiset(contamination_df.collect()) == to_multiset([(1, 2, 0, [], [])])
    assert (
        decontamination.find_contamination(
            create_documents_df(spark, []), benchmark_df
        ).collect()
        == []
    )
    assert credentials.scan_for_secrets(create_documents_df(spark, [])).collect() == []


def test_contamination_query_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    items = read(spark, sample_dir, "benchmark").collect()
    assert to_multiset(
        queries.benchmark_contamination(spark, sample_dir).collect()
    ) == to_multiset(
        (
            doc_id,
            n_words,
            n_matched_words,
            len(ids),
            sha256(",".join(ids)),
            n_matched_words > 0,
        )
        for doc_id, n_words, n_matched_words, _, ids in expected_contamination(
            docs, items
        )
    )


SECRET_CASES = [
    (None, []),
    ("", []),
    ('é😀 PassWord\' : "hunter22"', [("assign", "hunter22")]),
    ("token=short and secret=token=abc", [("assign", "token=abc")]),
    ("ſecret=abcdefgh toKen=abcdefgh", []),
    (f"{FAKE_AWS_ACCESS_KEY_ID[:-1]} {'f' * 23}", []),
    (f"api_key={'0a' * 12}", [("assign", "0a" * 12), ("hex", "0a" * 12)]),
    (
        f"apikey={FAKE_AWS_ACCESS_KEY_ID}",
        [("assign", FAKE_AWS_ACCESS_KEY_ID), ("access", FAKE_AWS_ACCESS_KEY_ID)],
    ),
    (
        f"{FAKE_AWS_ACCESS_KEY_ID}\n{HIGH_ENTROPY_TOKEN}",
        [("access", FAKE_AWS_ACCESS_KEY_ID), ("opaque", HIGH_ENTROPY_TOKEN)],
    ),
    (
        f"{FAKE_AWS_ACCESS_KEY_ID}\n\n{HIGH_ENTROPY_TOKEN}",
        [("access", FAKE_AWS_ACCESS_KEY_ID)],
    ),
    (
        f"{FAKE_AWS_ACCESS_KEY_ID}{' ' * 301}{HIGH_ENTROPY_TOKEN}",
        [("access", FAKE_AWS_ACCESS_KEY_ID)],
    ),
    (
        f"{FAKE_AWS_ACCESS_KEY_ID} {'long-but-plain-' * 4}",
        [("access", FAKE_AWS_ACCESS_KEY_ID)],
    ),
    (f"see https://example.org/a and {HIGH_ENTROPY_TOKEN}", []),
    ("user=ann host=db.example.org", []),
    ("pwd=op3n", []),
    ("db_user=ann pwd=op3n", [("account", "ann"), ("passcode", "op3n")]),
    (
        "postgres://ann:op3n@db.example.org:5432/shop",
        [("account", "ann"), ("passcode", "op3n"), ("endpoint", "db.example.org:5432")],
    ),
    ("word " * 300_000 + "secret: abcdef", [("assign", "abcdef")]),
]


def test_low_confidence_matches_require_a_nearby_supporting_match(spark):
    docs = [*enumerate(text for text, _ in SECRET_CASES), (None, "token=abcdef")]
    docs.append(docs[2])
    actual = credentials.scan_for_secrets(create_documents_df(spark, docs)).collect()
    text_by_id = dict(docs)
    assert to_multiset(
        (
            doc_id,
            [(kind, text_by_id[doc_id][start:end]) for kind, start, end in findings],
        )
        for doc_id, findings in actual
    ) == to_multiset(
        [
            *enumerate(expected_findings for _, expected_findings in SECRET_CASES),
            (None, [("assign", "abcdef")]),
            (2, SECRET_CASES[2][1]),
        ]
    )


def brute_force_linked_matches(text, reach):
    rules = credentials.SECRET_RULES
    candidates = [
        (rule, span)
        for rule in rules
        for span in credentials._find_candidate_spans(text, rule)
    ]
    standalone_spans = [span for rule, span in candidates if not rule.needs]

    def are_nearby(span_a, span_b):
        (_, end), (start, _) = sorted([span_a, span_b])
        return 0 <= start - end <= reach and not re.search(
            r"\n[ \t\r]*\n", text[end:start]
        )

    for rule, span in candidates:
        supporting_spans = (
            other_span
            for other_rule, other_span in candidates
            if other_rule.name in rule.needs
        )
        if not rule.needs or (
            span not in standalone_spans
            and any(are_nearby(span, s) for s in supporting_spans)
        ):
            yield rule.name, *span


def test_proximity_linking_matches_brute_force(spark):
    rng = random.Random(5)
    fragments = [
        FAKE_AWS_ACCESS_KEY_ID,
        HIGH_ENTROPY_TOKEN,
        "user=ann",
        "pwd=op3n",
        "host=db.example.org",
        "token=abcdefg",
    ]
    fragments += [
        "ab" * 12,
        "https://ann:op3n@example.org",
        "https://example.org",
        "é",
        "word",
    ]
    separators = [" ", "\n", "\n \n", *(" " * n for n in range(10, 22))]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(9))
        for _ in range(400)
    ]
    actual = credentials.scan_for_secrets(
        create_documents_df(spark, list(enumerate(texts))), 20
    ).collect()
    assert len({kind for row in actual for kind, *_ in row.findings}) == len(
        credentials.SECRET_RULES
    )
    for doc_id, findings in actual:
        assert to_multiset(findings) == to_multiset(
            brute_force_linked_matches(texts[doc_id], 20)
        )


def test_very_long_text_does_not_affect_subsequent_rows(spark):
    texts = [
        "word " * 700_000,
        "word " * 700_000 + "token=abcdef",
        "clean",
        "a secret=ghijkl b",
    ]
    docs_df = create_documents_df(spark, list(enumerate(texts))).coalesce(1)
    findings_by_id = dict(credentials.scan_for_secrets(docs_df).collect())
    assert findings_by_id == {
        0: [],
        1: [("assign", 3_500_006, 3_500_012)],
        2: [],
        3: [("assign", 9, 15)],
    }
    redacted_by_id = dict(
        credentials.redact_secrets(docs_df, mask="#").select("doc_id", "text").collect()
    )
    assert redacted_by_id == {
        0: texts[0],
        1: texts[1][:-6] + "#",
        2: "clean",
        3: "a secret=# b",
    }


def test_redaction_masks_only_findings(spark):
    texts = [None, "", "clean", f"{FAKE_AWS_ACCESS_KEY_ID} é token='{'0a' * 12}x'."]
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    redacted_df = credentials.redact_secrets(docs_df, mask="#")
    assert redacted_df.columns == docs_df.columns
    rows = redacted_df.orderBy("doc_id").collect()
    assert [row.text for row in rows] == [*texts[:3], "# é token='#'."]


def test_secrets_query_matches_reference_regexes_on_sample_data(spark, sample_dir):
    keyword_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            keyword_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    expected = []
    for doc_id, text in (
        read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    ):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        expected.append((doc_id, *counts, sha256(",".join(span[2] for span in spans))))
    actual = queries.secret_findings(spark, sample_dir).drop("spans").collect()
    assert to_multiset(actual) == to_multiset(expected)


def test_secrets_query_includes_key_name_in_assignment_span(spark, tmp_path):
    text = f"😀 Token: '{'0a' * 12}' secret=short apikey={FAKE_AWS_ACCESS_KEY_ID}"
    create_documents_df(spark, [(1, text)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spans = "assign:2:34,hex:10:34,assign:49:76,access:56:76"
    actual = queries.secret_findings(spark, str(tmp_path)).collect()
    assert to_multiset(actual) == to_multiset([(1, 2, 1, 1, sha256(spans), spans)])
