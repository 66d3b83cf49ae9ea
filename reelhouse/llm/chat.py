"""Format multimodal conversations as training text using only Spark SQL.

Each turn is rendered as ``<turn>role<body>content</turn>`` followed by a newline. Its content is a
list of typed parts, joined with newlines. Text parts are rendered as their text, while image, audio
and document parts are rendered as placeholders.

Roles and texts are escaped by doubling backslashes and adding a backslash after the ``<`` of each
control token. This prevents injection of turn delimiters or placeholders; ``unescape`` reverses it.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.frames import store
from reelhouse.operators.rows import evaluate_once, lookup

TURN, BODY, END = "<turn>", "<body>", "</turn>"
ATTACHMENT_TYPES = ("image", "audio", "document")
SEGMENT_TURNS = 1024

# Schema of a content part. Fields that don't apply to the part's type are null.
PART_SCHEMA = (
    "struct<type: string, text: string, uri: string,"
    " width: int, height: int, seconds: double, pages: int>"
)

_PART_SPAN_SCHEMA = (
    "struct<start: long, end: long, type: string, uri: string, n_tokens: long>"
)
_FALLBACK_ATTACHMENT_TYPE = "attachment"
_CONTROL_START_PATTERN = (
    f"<(?=(?:/?turn|body|{'|'.join([*ATTACHMENT_TYPES, _FALLBACK_ATTACHMENT_TYPE])})>)"
)
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class TokenCosts:
    """A model's token costs for attachments. ``unsized`` applies when the size is unknown."""

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 768
    unsized: int = 256


def escape(text: Column) -> Column:
    """Escape backslashes and control tokens. ``unescape`` restores the original text."""
    return F.regexp_replace(
        F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL_START_PATTERN, r"<\\"
    )


def unescape(text: Column) -> Column:
    """Restore text that was escaped with ``escape``."""
    return F.regexp_replace(text, r"\\(.)", "$1")


def text_parts(text: Column | str) -> Column:
    """Wrap plain text in a single-element ``parts`` array."""
    part = F.struct(F.lit("text"), text, *[F.lit(None)] * 5)
    return F.array(part.cast(PART_SCHEMA))


def format_conversations(
    turns: DataFrame,
    loss_role: str = "assistant",
    costs: TokenCosts = TokenCosts(),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Format turns with ``conv_id``, ``turn``, ``role`` and ``parts`` (array of ``PART_SCHEMA``).

    Args:
        loss_role: The role whose text contributes to the training loss.
        segment_turns: Turn numbers per output segment, so that no row or task has to hold an
            unbounded conversation. Concatenating the segments in order gives the full conversation.

    Returns:
        One row per ``conv_id`` and ``segment``, with ``n_turns``, the ``formatted`` text,
        ``loss_spans``, ``attachments`` and ``n_tokens``. Spans are in code points, end exclusive.
        Each attachment has its placeholder's span, ``type``, ``uri`` and expanded ``n_tokens``.
        The total counts one token per control token and word, plus the attachment tokens.

    Turns are ordered by number (nulls last), then by formatted text; duplicate rows are kept. Null
    roles, texts and parts are treated as empty, and a missing part type defaults to text. Unknown
    types are rendered as ``<attachment>``. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input gives an empty result. Very long texts are not
    split, so the task holds a few copies of the whole segment.
    """
    role = F.coalesce("role", F.lit(""))
    parts = F.array_compact(
        F.coalesce("parts", F.array()).cast(f"array<{PART_SCHEMA}>")
    )
    df = evaluate_once(
        turns.select("conv_id", "turn", "role", "parts"),
        head=F.concat(F.lit(TURN), escape(role), F.lit(BODY)),
        pieces=F.transform(parts, lambda part: _render_part(part, costs)),
    )
    body = F.array_join(F.col("pieces")["text"], "\n")
    df = df.select(
        "conv_id",
        "turn",
        F.floor(F.col("turn") / segment_turns).alias("segment"),
        F.concat("head", body, F.lit(f"{END}\n")).alias("text"),
        _compute_part_spans(F.col("pieces"), F.length("head")).alias("pieces"),
        (role == loss_role).alias("is_learnt"),
    )
    return _concat_turns(df)


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of turns with unescaped ``role`` and ``text``."""
    turns = F.filter(F.split(formatted, f"{END}\n"), lambda turn: turn != "")
    pairs = F.transform(
        turns, lambda turn: F.split(F.substr(turn, F.lit(len(TURN) + 1)), BODY)
    )
    return F.transform(
        pairs,
        lambda pair: F.struct(
            unescape(pair[0]).alias("role"), unescape(pair[1]).alias("text")
        ),
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the text of ``loss_spans`` in order, with no separator, and unescape it."""
    span_texts = F.transform(
        loss_spans,
        lambda span: F.substr(
            formatted, span["start"] + 1, span["end"] - span["start"]
        ),
    )
    return unescape(F.array_join(span_texts, ""))


def _render_part(part: Column, costs: TokenCosts) -> Column:
    """Render a content part as a struct of ``text``, ``type``, ``uri`` and ``n_tokens``."""
    part_type = F.coalesce(part["type"], F.lit("text"))
    text = F.coalesce(part["text"], F.lit(""))
    patches = [F.ceil(part[dim] / costs.patch_pixels) for dim in ("width", "height")]
    token_counts = {
        "image": patches[0] * patches[1],
        "audio": F.ceil(part["seconds"] * costs.tokens_per_second),
        "document": part["pages"].cast("long") * costs.tokens_per_page,
    }

    def build_struct(rendered_text: Column, n_tokens: Column) -> Column:
        n_tokens = F.when(n_tokens >= 0, n_tokens).otherwise(costs.unsized).cast("long")
        fields = {
            "text": rendered_text,
            "type": part_type,
            "uri": part["uri"],
            "n_tokens": n_tokens,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    rendered = F.when(
        part_type == "text",
        build_struct(escape(text), F.regexp_count(text, F.lit(_WORD_PATTERN))),
    )
    for name in ATTACHMENT_TYPES:
        rendered = rendered.when(
            part_type == name, build_struct(F.lit(f"<{name}>"), token_counts[name])
        )
    return rendered.otherwise(
        build_struct(F.lit(f"<{_FALLBACK_ATTACHMENT_TYPE}>"), F.lit(costs.unsized))
    )


def _compute_part_spans(rendered_parts: Column, start_offset: Column) -> Column:
    """Replace the text of each rendered part with its span within the turn."""

    def append_span(acc: Column, part: Column) -> Column:
        start = F.coalesce(
            F.try_element_at(acc, F.lit(-1))["end"] + 1, start_offset.cast("long")
        )
        span = [start.alias("start"), (start + F.length(part["text"])).alias("end")]
        metadata = [part[name].alias(name) for name in ("type", "uri", "n_tokens")]
        return F.array_append(acc, F.struct(*span, *metadata))

    return F.aggregate(
        rendered_parts, F.array().cast(f"array<{_PART_SPAN_SCHEMA}>"), append_span
    )


def _concat_turns(turns: DataFrame) -> DataFrame:
    keys = ["conv_id", "segment"]
    window = Window.partitionBy(*keys).orderBy("turn", "text", "pieces")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn(
        "offset", F.coalesce(F.sum(F.length("text")).over(window), F.lit(0))
    )

    def shift_spans(predicate: Callable[[Column], Column], *fields: str) -> Column:
        return F.transform(
            F.filter("pieces", predicate),
            lambda part: F.struct(
                *(
                    (part[bound] + F.col("offset")).alias(bound)
                    for bound in ("start", "end")
                ),
                *(part[name].alias(name) for name in fields),
            ),
        )

    loss_spans = shift_spans(lambda part: (part["type"] == "text") & F.col("is_learnt"))
    attachments = shift_spans(
        lambda part: part["type"] != "text", "type", "uri", "n_tokens"
    )
    n_control_tokens = F.lit(len([TURN, BODY, END])).cast("long")
    n_tokens = F.aggregate(
        "pieces", n_control_tokens, lambda acc, part: acc + part["n_tokens"]
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("offset", "text")))
    return turns.groupBy(*keys).agg(
        F.count("*").alias("n_turns"),
        F.array_join(sorted_turns["text"], "").alias("formatted"),
        F.sort_array(F.flatten(F.collect_list(loss_spans))).alias("loss_spans"),
        F.sort_array(F.flatten(F.collect_list(attachments))).alias("attachments"),
        F.sum(n_tokens).alias("n_tokens"),
    )


def read_back(turns: DataFrame) -> DataFrame:
    """Format conversations, then parse and summarize them as a round-trip check of the template.

    Returns:
        One row per ``conv_id``, with ``n_turns``; ``turns_sha256``, the hash of each turn's role
        and text, each followed by a newline; ``loss_chars`` and ``loss_sha256``, the length and
        hash of the text in the loss mask; and ``formatted_chars``.

    Long conversations are formatted and parsed per segment across tasks, then reassembled because
    SHA-256 can't be computed in parallel. Short conversations are handled by a single task anyway,
    so they are shuffled only once.
    """
    turn_counts = turns.groupBy("conv_id").count()
    long_conv_ids = store(
        turn_counts.where(F.col("count") > SEGMENT_TURNS).select("conv_id")
    )
    short_conv_turns = lookup(turns, long_conv_ids, ["conv_id"], "anti").repartition(
        "conv_id"
    )
    summaries = _summarize_conversations(format_conversations(short_conv_turns))
    if long_conv_ids.isEmpty():
        return summaries
    long_conv_segments = format_conversations(
        lookup(turns, long_conv_ids, ["conv_id"], "semi")
    )
    return summaries.union(_summarize_conversations(long_conv_segments))


def _summarize_conversations(segments: DataFrame) -> DataFrame:
    parsed = evaluate_once(segments, turns=parse_turns(F.col("formatted")))
    lines = F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    contents = F.struct(
        F.col("segment").isNull().alias("last"),
        "segment",
        F.array_join(lines, "").alias("lines"),
        extract_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sort_array(F.collect_list(contents)).alias("contents"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    loss_text = F.array_join("contents.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("contents.lines", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
