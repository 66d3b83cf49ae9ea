"""Normalize handles, titles and tags for comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MENTION_PATTERN = r"(?:\A|\s)@([\p{L}0-9_.-]+)"


def normalize_handle(handle: Column) -> Column:
    """Strip the leading ``@`` from a handle and lowercase it."""
    return F.lower(F.regexp_replace(handle, r"\A@", ""))


def normalize_title(title: Column) -> Column:
    """Lowercase a title, collapse whitespace to single spaces and trim it."""
    return F.trim(F.regexp_replace(F.lower(title), r"\s+", " "))


def normalize_tags(tags: Column) -> Column:
    """Trim, lowercase and deduplicate a video's tags, dropping empty ones."""
    cleaned = F.transform(tags, lambda tag: F.lower(F.trim(tag)))
    return F.array_distinct(F.filter(cleaned, lambda tag: tag != ""))


def mentioned_handles(description: Column) -> Column:
    """Extract the distinct ``@handle`` mentions, normalized and without trailing periods."""
    mentions = F.regexp_extract_all(description, F.lit(_MENTION_PATTERN), 1)
    handles = F.transform(mentions, lambda handle: F.lower(F.rtrim(handle, F.lit("."))))
    return F.array_distinct(F.array_remove(handles, ""))
