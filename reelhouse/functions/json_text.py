"""Strict parsing of JSON response bodies."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

_SENTINEL_KEY = f"seal_{secrets.token_hex(12)}"


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse ``text`` into a struct of ``fields``; null unless it is one complete JSON object.

    ``from_json`` stops at the end of the first value, so on its own it would accept trailing
    content. To detect this, the text is wrapped in an envelope as the first element of an array,
    and is only accepted if the second element is a sentinel. The envelope's key is random, so
    input can't close the envelope early or forge the sentinel.
    """
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL_KEY}":['),
            text,
            F.lit(f',{{"{_SENTINEL_KEY}":true}}]}}'),
        ),
        f"{_SENTINEL_KEY} array<struct<{fields}, {_SENTINEL_KEY}: boolean>>, damage string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_envelope(parsed: Column) -> Column:
        values = parsed[_SENTINEL_KEY]
        is_valid = (
            parsed["damage"].isNull()
            & (F.size(values) == 2)
            & F.get(values, 1)[_SENTINEL_KEY]
        )
        return F.when(is_valid, F.get(values, 0).dropFields(_SENTINEL_KEY))

    return F.get(F.transform(F.array(envelope), unwrap_envelope), 0)
