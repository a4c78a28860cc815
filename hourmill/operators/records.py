"""Extract typed, validated records from JSON bodies using declarative field definitions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from hourmill.functions import strict_json


class FieldFormat(NamedTuple):
    """A regex that a field's raw text must fully match, and a SQL template that converts that text (``{}``)."""

    pattern: str | None = None
    conversion: str = "{}"

    def value_of(self, text_expr: str) -> str:
        """Return SQL for the converted value, which is null if the text is invalid."""
        is_valid = (
            rf"{text_expr} RLIKE r'\A{self.pattern}\z'"
            if self.pattern
            else f"{text_expr} != '{strict_json.NON_SCALAR_SENTINEL}'"
        )
        return f"IF({is_valid}, {self.conversion.format(text_expr)}, NULL)"


TEXT = FieldFormat()
UUID = FieldFormat(
    "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    "translate({}, 'ABCDEF', 'abcdef')",
)
INT = FieldFormat("-?[0-9]+", "try_cast({} AS INT)")
LONG = FieldFormat("-?[0-9]+", "try_cast({} AS BIGINT)")


def decimal(precision: int, scale: int) -> FieldFormat:
    """Return a decimal format that rounds half away from zero to ``scale`` places, reserving a digit for the carry."""
    pattern = rf"-?[0-9]{{1,{precision - scale - 1}}}(\.[0-9]+)?"
    return FieldFormat(pattern, f"try_cast({{}} AS DECIMAL({precision}, {scale}))")


class Field(NamedTuple):
    """A required JSON field: its target column, its dotted path within a record, and its format."""

    column: str
    path: str
    form: FieldFormat = TEXT


def _build_struct_type(paths: Iterable[str]) -> str:
    """Build the DDL for a nested struct with a VARIANT at each dotted path."""
    children = defaultdict(list)
    for path in paths:
        name, _, subpath = path.partition(".")
        children[name].append(subpath)
    struct_fields = (
        f"`{name}`: {_build_struct_type(subpaths) if all(subpaths) else 'VARIANT'}"
        for name, subpaths in children.items()
    )
    return f"STRUCT<{', '.join(struct_fields)}>"


def _build_field_texts_sql(fields: Sequence[Field], path: str, each: bool) -> str:
    """Build SQL for an array of records, each an array of its fields' raw text.

    A field may be a string or a number, which is read exactly as written. Parsing preserves the
    format of plain integers; a ``body`` is reparsed only if its fields contain other numbers.
    Lambdas keep the generated code small: inlined per field, it exceeds the JVM's compilation size limit.
    """
    struct_type = _build_struct_type(field.path for field in fields)
    field_refs = ", ".join(f"record.{field.path}" for field in fields)
    record_lambda = f"record -> transform(array({field_refs}), member -> {strict_json.scalar_text('member')})"

    def build_extract_sql(document: str) -> str:
        if each:
            return f"transform({strict_json.value_at(document, path, f'ARRAY<{struct_type}>')}, {record_lambda})"
        return f"transform(array({strict_json.value_at(document, path, struct_type)}), {record_lambda})"

    needs_reparse = strict_json.may_lose_number_format("flatten(read)", "body")
    reparsed = build_extract_sql(
        strict_json.parse_with_numbers_as_strings("coalesce(stand_in, body)")
    )
    return f"transform(array({build_extract_sql('document')}), read -> IF({needs_reparse}, {reparsed}, read))[0]"


def read_records(
    documents: DataFrame, fields: Sequence[Field], path: str, each: bool = False
) -> DataFrame:
    """Read the record at ``path`` in every ``document``, or explode the array at ``path`` if ``each`` is set.

    Adds ``record_index``, a typed column per field, and the comma-separated names of the columns
    that are ``missing`` (absent or null) and ``malformed`` (present but in an invalid format).
    """
    value_exprs = []
    missing_exprs = []
    malformed_exprs = []
    for index, (column, _, field_format) in enumerate(fields):
        text_expr = f"get(_texts, {index})"
        value_exprs.append(f"{field_format.value_of(text_expr)} AS {column}")
        missing_exprs.append(f"IF({text_expr} IS NULL, '{column}', NULL)")
        malformed_exprs.append(
            f"IF({column} IS NULL AND {text_expr} IS NOT NULL, '{column}', NULL)"
        )

    return (
        documents.selectExpr(
            "*",
            f"posexplode({_build_field_texts_sql(fields, path, each)}) AS (record_index, _texts)",
        )
        .selectExpr("*", *value_exprs)
        .selectExpr(
            "* EXCEPT (_texts)",
            f"concat_ws(',', {', '.join(missing_exprs)}) AS missing",
            f"concat_ws(',', {', '.join(malformed_exprs)}) AS malformed",
        )
    )
