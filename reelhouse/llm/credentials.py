"""Detect credentials in text, including those identifiable only from a combination of parts.

Base rule matches are always reported. Weak candidates, such as a user name, an address or a long
random token, are common in clean text. They are reported only if an interval join finds a
complementary part in scope: in the same paragraph and at most ``reach`` characters away.
Scopes never cross documents, so the join needs no shuffle.
"""

import bisect
import functools
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import arrays


class SecretRule(NamedTuple):
    """A detection rule for one kind of credential part.

    The part's span is the single capture group that participated in the match.

    Attributes:
        shortest: Minimum span length. Shorter spans are dropped after matching.
        needs: Names of rules, at least one of which must match in scope. Empty for base rules.
    """

    name: str
    pattern: str
    shortest: int
    needs: tuple[str, ...] = ()


def _build_assignment_pattern(
    names: str, value_pattern: str = "[A-Za-z0-9+/_.=-]+"
) -> str:
    return rf"""(?i:{names})["']? *[:=] *["']?({value_pattern})"""


# Credential detection rules. Findings with the same start offset are listed in this order.
SECRET_RULES = (
    SecretRule(
        "assign", _build_assignment_pattern("password|passwd|secret|token|api_?key"), 6
    ),
    SecretRule("access", "(AKIA[A-Z0-9]+)", 20),
    SecretRule("hex", "([0-9a-f]{24,})", 24),
    SecretRule(
        "passcode",
        _build_assignment_pattern(
            r"(?:\b|_)(?:pwd|pass|passphrase|pin|key|auth)", r"""[^\s"',;]+"""
        )
        + r"|://[^\s:/@]+:([^\s/@]+)@",
        4,
        needs=("access", "account", "endpoint"),
    ),
    SecretRule("opaque", "([A-Za-z0-9+/_-]{32,})", 32, needs=("access", "account")),
    SecretRule(
        "account",
        _build_assignment_pattern(
            r"(?:\b|_)(?:user(?:_?name)?|login|account|(?:client|key|app)_?id)",
            r"[\w.@-]+",
        )
        + r"|://([^\s:/@]+):[^\s/@]+@",
        3,
        needs=("assign", "hex", "passcode", "opaque"),
    ),
    SecretRule(
        "endpoint",
        r"://(?:[^\s/@]+@)?([\w.-]+(?::\d+)?)|"
        + _build_assignment_pattern(
            r"(?:\b|_)(?:host(?:name)?|server|endpoint)", r"[\w-]+\.[\w.-]+(?::\d+)?"
        ),
        4,
        needs=("assign", "access", "passcode"),
    ),
)
BASE_RULE_NAMES = tuple(rule.name for rule in SECRET_RULES if not rule.needs)

# Every document with a finding matches one of these patterns, so Arrow can prefilter cheaply.
_PREFILTER_PATTERN = "|".join(
    rule.pattern for rule in SECRET_RULES if rule.name not in ("opaque", "endpoint")
)
_PARAGRAPH_BREAK = re.compile(r"\n[ \t\r]*\n")
_MIN_ENTROPY_BITS_PER_CHAR = 4.0
_FINDINGS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"

Span = tuple[int, int]


def findings(
    text: Column | str, reach: int = 300, whole_matches: bool = False
) -> Column:
    """Return the ``kind``, ``start`` and ``end`` of each credential part, ordered by start.

    Offsets are in code points, and the end is exclusive. Matches are leftmost and don't overlap
    within a kind. An assignment's span is the assigned value. With ``whole_matches``, a base
    finding spans the full regex match, including the key name. Null text has no findings.
    """
    fields = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}

    def scan_batch(column: pa.Array) -> pa.Array:
        batch_findings = [
            _scan_text(text, reach, whole_matches) if text else []
            for text in _prefilter_texts(column)
        ]
        return pa.array(batch_findings, pa.list_(pa.struct(fields)))

    return arrays.make_chunked_udf(scan_batch, _FINDINGS_SCHEMA, 1 << 22)(text)


def scan_for_secrets(
    docs: DataFrame, reach: int = 300, whole_matches: bool = False
) -> DataFrame:
    """Return the ``doc_id`` and ``findings`` of each row. Other columns are ignored.

    Null and empty texts have no findings. Each row is scanned independently, even if its
    ``doc_id`` is null or duplicated, and empty input gives an empty result. Very long texts are
    scanned in full, and are copied to a Python string only if they pass the prefilter.
    """
    return docs.select(
        "doc_id", findings("text", reach, whole_matches).alias("findings")
    )


def redact_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", reach: int = 300
) -> DataFrame:
    """Replace each contiguous run of ``findings`` in ``text`` with ``mask``.

    All rows and columns are preserved. Texts without findings, including null and empty ones,
    are unchanged.
    """

    def redact_batch(column: pa.Array) -> pa.Array:
        masked = [
            text and _mask_findings(text, _scan_text(text, reach), mask)
            for text in _prefilter_texts(column)
        ]
        return pa.array(masked, pa.string())

    # The UDF returns only texts that pass the prefilter; the rest fall back to the original.
    redacted_text = arrays.make_chunked_udf(redact_batch, "string", 1 << 22)("text")
    redacted_df = docs.select(
        F.struct("*").alias("row"), redacted_text.alias("changed")
    )
    text = F.coalesce("changed", "row.text")
    return redacted_df.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _prefilter_texts(column: pa.Array) -> list[str | None]:
    """Return the texts that may have findings, with ``None`` in place of the others."""
    # Avoid ``if_else``: in PyArrow 23 it returns the wrong bytes for a sliced string array.
    match_flags = pc.match_substring_regex(column, _PREFILTER_PATTERN).to_pylist()
    return [
        column[row].as_py() if has_match else None
        for row, has_match in enumerate(match_flags)
    ]


def _scan_text(
    text: str, reach: int, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    spans_by_rule = {
        rule.name: list(_find_candidate_spans(text, rule)) for rule in SECRET_RULES
    }
    base_spans = sorted(
        span for name in BASE_RULE_NAMES for span in spans_by_rule[name]
    )
    breaks = [
        0,
        *(match.end() for match in _PARAGRAPH_BREAK.finditer(text)),
        len(text) + 1,
    ]
    in_scope = functools.partial(_has_partner_in_scope, breaks=breaks, reach=reach)
    output_spans = spans_by_rule | {
        rule.name: [match.span() for match in _iter_matches(text, rule)]
        for rule in SECRET_RULES
        if whole_matches and not rule.needs
    }
    ranked_findings = [
        (span[0], rank, rule.name, span[1])
        for rank, rule in enumerate(SECRET_RULES)
        for span in output_spans[rule.name]
        if not rule.needs
        or (
            not _contains_span(base_spans, span)
            and any(in_scope(span, spans_by_rule[name]) for name in rule.needs)
        )
    ]
    return [(name, start, end) for start, _, name, end in sorted(ranked_findings)]


def _find_candidate_spans(text: str, rule: SecretRule) -> Iterator[Span]:
    return (match.span(match.lastindex) for match in _iter_matches(text, rule))


def _iter_matches(text: str, rule: SecretRule) -> Iterator[re.Match]:
    for match in re.finditer(rule.pattern, text, re.ASCII):
        value = match[match.lastindex]
        if len(value) >= rule.shortest and (
            rule.name != "opaque" or _has_high_entropy(value)
        ):
            yield match


def _has_high_entropy(token: str) -> bool:
    probabilities = [count / len(token) for count in Counter(token).values()]
    has_all_char_classes = all(
        any(map(predicate, token))
        for predicate in (str.isupper, str.islower, str.isdigit)
    )
    return (
        has_all_char_classes
        and -sum(p * math.log2(p) for p in probabilities) >= _MIN_ENTROPY_BITS_PER_CHAR
    )


def _contains_span(sorted_spans: list[Span], span: Span) -> bool:
    index = bisect.bisect_left(sorted_spans, span)
    return sorted_spans[index : index + 1] == [span]


def _has_partner_in_scope(
    span: Span, partners: list[Span], breaks: list[int], reach: int
) -> bool:
    """Check whether the nearest partner on either side of ``span`` is in scope.

    ``partners`` must be sorted and disjoint.
    """
    start, end = span
    paragraph = bisect.bisect_right(breaks, start)
    n_before = bisect.bisect_right(partners, start, key=lambda partner: partner[1])
    first_after = bisect.bisect_left(partners, end, key=lambda partner: partner[0])
    low = max(start - reach, breaks[paragraph - 1])
    high = min(end + reach, breaks[paragraph] - 1)
    return (n_before > 0 and partners[n_before - 1][1] >= low) or (
        first_after < len(partners) and partners[first_after][0] <= high
    )


def _mask_findings(
    text: str, sorted_findings: list[tuple[str, int, int]], mask: str
) -> str:
    segments, cursor = [], 0
    for _, start, end in sorted_findings:
        if start > cursor or not segments:
            segments += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])
