"""Strict JSON parsing for string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    md5,
    regexp_replace,
    substring,
    to_json,
    when,
)

from modelyard.functions.columns import as_column, bind

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"'
# Skips ahead to the next string that is not an object key.
_NEXT_STRING_VALUE = rf'\G((?:[^"]++|"{_REST_OF_STRING}\s*+:)*+)"({_REST_OF_STRING})'


def parse_json(text: Column | str) -> Column:
    """Parse ``text`` as a variant, returning null unless the entire string is a single valid JSON value."""
    return _parse_strict(as_column(text), "variant")


def parse_records(text: Column | str) -> Column:
    """Parse a JSON array of objects into an array of maps, returning null for any other input.

    Values stay as raw JSON text, except that strings become their content prefixed with 's'. This preserves
    each value's type for ``json_type``, and the contents of an unused value cannot invalidate the record.
    """
    records = _parse_strict(
        regexp_replace(text, _NEXT_STRING_VALUE, '$1"s$2'), "array<map<string, string>>"
    )
    return bind(records, lambda parsed: when(forall(parsed, isnotnull), parsed))


def json_type(value: Column) -> Column:
    """Return a record value's type: 'double' for any number, 'string', null if null or missing, else 'other'."""
    first_char = substring(value, 1, 1)
    return (
        when(first_char.isin(*"-0123456789"), "double")
        .when(first_char == "s", "string")
        .when(first_char != "", "other")
    )


def _parse_strict(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is malformed or has trailing content.

    Spark's parser ignores anything after the first value, so the text is wrapped in an array and followed
    by a sentinel. The sentinel contains the text's hash, so the input cannot forge it.
    """

    def parse_with_sentinel(raw_json: Column) -> Column:
        sentinel = concat(lit('[{"end":"'), md5(raw_json), lit('"}]'))
        pair = from_json(
            concat(lit("["), raw_json, lit(","), sentinel, lit("]")),
            f"array<{data_type}>",
            _STRICT_JSON_OPTIONS,
        )
        return bind(
            pair,
            lambda parsed: when(to_json(get(parsed, 1)) == sentinel, get(parsed, 0)),
        )

    return bind(text, parse_with_sentinel)
