"""Strict JSON parsing."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadmill.functions.binding import let

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}

# The sentinel is random so that input text cannot close the wrapper object or inject another one.
_SENTINEL = f"mark_{secrets.token_hex(8)}"


def parse_strict_json(text: Column | str, value_type: str) -> Column:
    """Parse text as a struct or array of ``value_type``; return null unless it is exactly one such JSON value.

    ``from_json`` stops after the first value, so it cannot detect trailing content. To catch that, the text
    must parse as the only element of an array, in a wrapper object whose only other entry is a sentinel.
    A field of the wrong type becomes null and does not cause valid JSON to be rejected.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":{{"parts":['), text, F.lit(f'],"{_SENTINEL}":null}}}}')
    )
    parsed = F.from_json(
        wrapped,
        f"{_SENTINEL} map<string, array<{value_type}>>, rejected string",
        _STRICT_OPTIONS,
    )

    def extract_single_value(result: Column) -> Column:
        parts = result[_SENTINEL]["parts"]
        has_expected_keys = F.map_keys(result[_SENTINEL]) == F.lit(["parts", _SENTINEL])
        is_well_formed = (
            result.rejected.isNull() | F.try_parse_json(result.rejected).isNotNull()
        )
        return F.when(
            has_expected_keys & (F.size(parts) == 1) & is_well_formed, parts[0]
        )

    return let(parsed, extract_single_value)
