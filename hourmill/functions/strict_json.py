"""Strict JSON (RFC 8259) parsing with Spark's variant type, entirely inside the JVM.

``from_json`` is too permissive for ingestion: it ignores trailing content and cannot distinguish
``true`` from ``"true"``. The variant parser preserves types but also stops after the first value. Input
is therefore parsed as the first element of ``[<text>, "<sentinel>"]``, called a *document* here; the
sentinel is the second element only if nothing but whitespace follows the value.

The helpers take and return SQL expression strings. They are applied to every field of a payload, and
parsing one string is much cheaper than building a tree of Columns.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

# Sentinels are random to avoid collisions with payload content.
_END_SENTINEL = secrets.token_hex(8)
_FRACTION_SENTINEL = secrets.token_hex(8)

NON_SCALAR_SENTINEL = secrets.token_hex(8)
"""Placeholder text for an object, an array or a boolean."""

_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_NUMERIC_CHARS = "-+.0-9eE"

# Maximum nesting depth and number length accepted by the parser.
_PARSER_LIMIT = 1000
_MAX_READ_DEPTH = 64

# Group 1 consumes complete strings and punctuation since the previous match; group 2 is the next number.
_NEXT_NUMBER_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^"0-9-]++)*+)({_NUMBER_PATTERN})'
_NEXT_LONG_NUMBER_PATTERN = (
    rf'\G((?:{_STRING_PATTERN}|[^{_NUMERIC_CHARS}"]++|[{_NUMERIC_CHARS}]{{1,{_PARSER_LIMIT - 1}}}+(?![{_NUMERIC_CHARS}]))*+)'
    rf"({_NUMBER_PATTERN})(?![{_NUMERIC_CHARS}]|\s*:)"
)
_BRACKET_OR_CONTENT_PATTERN = rf"[\[\]{{}}]|(?:{_STRING_PATTERN}|[^\[\]{{}}])++"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark exposes this only as a session setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _parse(text: str) -> str:
    return f"""try_parse_json(concat('[', {text}, ',"{_END_SENTINEL}"]'))"""


def _is_fully_parsed(document: str) -> str:
    return (
        f"(try_variant_get({document}, '$[1]', 'BINARY') <=> binary('{_END_SENTINEL}'))"
    )


def _rewrite_for_parser_limits(text: str) -> str:
    """Rewrite ``text`` to fit the parser limits, preserving its validity and its values up to ``_MAX_READ_DEPTH``.

    Long numbers are quoted. A stack tracks open containers; any nested beyond the maximum read depth
    is validated separately when it closes and replaced with an empty array.
    """
    quoted_text = (
        f"""regexp_replace({text}, r'{_NEXT_LONG_NUMBER_PATTERN}', '$1"$2"')"""
    )
    closed_container = f"""CASE WHEN size(open) <= {_MAX_READ_DEPTH} THEN open[0] || token
        WHEN try_parse_json(open[0] || token) IS NULL THEN '?' ELSE '[]' END"""
    return f"""aggregate(regexp_extract_all({quoted_text}, r'{_BRACKET_OR_CONTENT_PATTERN}', 0), array(''), (open, token) -> CASE
        WHEN token IN ('[', '{{') THEN array(token) || open
        WHEN token IN (']', '}}') AND size(open) > 1 THEN array(open[1] || {closed_container}) || slice(open, 3, size(open))
        ELSE array(open[0] || token) || slice(open, 2, size(open)) END, open -> array_join(reverse(open), ''))"""


def _parse_strict(text: str) -> str:
    return (
        f"get(filter(array({_parse(text)}), parsed -> {_is_fully_parsed('parsed')}), 0)"
    )


def _parse_with_fallback(text: str) -> str:
    """Return an array of one struct: the parsed ``document``, and the rewritten ``stand_in`` text if the fallback ran."""
    fallback_text = f"IF(first IS NULL AND length({text}) >= {_PARSER_LIMIT}, {_rewrite_for_parser_limits(text)}, NULL)"
    document = f"IF(stand_in IS NULL, first, {_parse_strict('stand_in')})"
    second_pass = f"transform(array({fallback_text}), stand_in -> named_struct('document', {document}, 'stand_in', stand_in))[0]"
    return f"transform(array({_parse_strict(text)}), first -> {second_pass})"


def is_json(text: str) -> str:
    """Check whether ``text`` is exactly one JSON value. Requires :func:`allow_duplicate_json_keys`."""
    return f"({_parse_with_fallback(text)}[0].document IS NOT NULL)"


def evaluate_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column through a generator so that downstream filters do not re-evaluate it."""
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")


def with_parsed_json(df: DataFrame, text: str) -> DataFrame:
    """Parse ``text`` into a ``document`` column, which is null unless the input is exactly one JSON value.

    Long input may fail to parse only because it exceeds the parser limits. Only long, rejected input is
    parsed again, using a rewritten copy (``stand_in``) that fits those limits.
    """
    allow_duplicate_json_keys(df.sparkSession)
    return df.selectExpr("*", f"inline({_parse_with_fallback(text)})")


def parse_with_numbers_as_strings(text: str) -> str:
    """Parse valid JSON, reading numbers as strings to preserve their exact formatting."""
    return _parse(f"""regexp_replace({text}, r'{_NEXT_NUMBER_PATTERN}', '$1"$2"')""")


def value_at(document: str, path: str, data_type: str = "VARIANT") -> str:
    """Extract the value at a path such as ``$.a[0].b``, or null if it is missing or cannot be cast to ``data_type``."""
    return f"try_variant_get({document}, '$[0]{path.removeprefix('$')}', '{data_type}')"


def is_object(document: str) -> str:
    """Check whether a document is a JSON object."""
    return f"({value_at(document, '$', 'STRUCT<_: VARIANT>')} IS NOT NULL)"


def string_at(document: str, path: str) -> str:
    """Extract the JSON string at ``path``. Other types return null, as only strings can be cast to binary."""
    return f"string({value_at(document, path, 'BINARY')})"


def scalar_text(value: str) -> str:
    """Return a string or integer as text, null for a missing or null field, and a sentinel for other types."""
    return f"""coalesce(
        string(try_cast({value} AS BINARY)),
        CASE left(coalesce(schema_of_variant({value}), 'VOID'), 4)
            WHEN 'BIGI' THEN string(bigint({value}))
            WHEN 'DECI' THEN '{_FRACTION_SENTINEL}'
            WHEN 'DOUB' THEN '{_FRACTION_SENTINEL}'
            WHEN 'VOID' THEN NULL
            ELSE '{NON_SCALAR_SENTINEL}' END)"""


def may_lose_number_format(scalar_texts: str, raw_json: str) -> str:
    """Check whether an array of :func:`scalar_text` values may have lost number formatting, like ``1.50`` or ``-0``."""
    has_negative_zero = (
        rf"array_contains({scalar_texts}, '0') AND {raw_json} RLIKE r':\s*-0'"
    )
    return f"(array_contains({scalar_texts}, '{_FRACTION_SENTINEL}') OR ({has_negative_zero}))"
