"""Detect invalid fields and schema drift in user service payloads."""

from __future__ import annotations

import copy
import hashlib
import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmill.operators.payloads import (
    FIRST_RESULT,
    HAS_RESULTS,
    USER_FIELDS,
    parse_successful_responses,
    repartition_for_parsing,
)
from hourmill.operators.records import read_records
from hourmill.session import register_pickle_by_value

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
}
_MAX_CACHED_SCHEMAS = 10_000


def count_field_errors(responses: DataFrame) -> DataFrame:
    """Count missing and malformed values per day and required field, using each response's first result."""
    users = read_records(
        parse_successful_responses(responses).where(HAS_RESULTS),
        USER_FIELDS,
        FIRST_RESULT,
    )
    error_patterns = (
        users.select(
            "response_id",
            F.to_date("logical_ts").alias("logical_date"),
            "missing",
            "malformed",
        )
        .distinct()
        .groupBy("logical_date", "missing", "malformed")
        .agg(F.count("*").alias("responses"))
    )
    return (
        error_patterns.withColumn(
            "column_name", F.explode(F.lit([field.column for field in USER_FIELDS]))
        )
        .groupBy("logical_date", "column_name")
        .agg(
            F.sum("responses").alias("examined"),
            F.expr(
                "sum(IF(find_in_set(column_name, missing) > 0, responses, 0))"
            ).alias("missing"),
            F.expr(
                "sum(IF(find_in_set(column_name, malformed) > 0, responses, 0))"
            ).alias("malformed"),
        )
    )


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _decode(decoder: json.JSONDecoder, body: str) -> object:
    """Decode JSON, falling back to the pure-Python scanner for deeply nested bodies.

    The C scanner runs out of stack on these, whereas Python frames are allocated on the heap.
    """
    try:
        return decoder.decode(body)
    except RecursionError:
        fallback_decoder = copy.copy(decoder)
        original_limit = sys.getrecursionlimit()
    fallback_decoder.scan_once = json.scanner.py_make_scanner(fallback_decoder)
    sys.setrecursionlimit(original_limit + 2 * len(body))
    try:
        return fallback_decoder.decode(body)
    finally:
        sys.setrecursionlimit(original_limit)


def _extract_typed_paths(
    decoder: json.JSONDecoder, body: str
) -> frozenset[tuple[str, str]]:
    """Return the path and type of every value below the root, or an empty set if ``body`` is not a JSON object."""
    try:
        root = _decode(decoder, body)
    except ValueError:
        return frozenset()
    nodes = [("$", root)] if type(root) is dict else []
    for path, value in nodes:
        if type(value) is dict:
            nodes += [(f"{path}.{name}", member) for name, member in value.items()]
        elif type(value) is list:
            nodes += [(f"{path}[]", element) for element in value]
    return frozenset(
        (path, _JSON_TYPES.get(type(value), "null")) for path, value in nodes[1:]
    )


def _fingerprint_schemas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace each body with a digest of its schema. Each task emits the full schema only on a cache miss."""
    decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_constant)
    digest_cache: dict[frozenset, bytes] = {}

    def fingerprint_body(body: str) -> tuple[bytes, str | None]:
        paths = _extract_typed_paths(decoder, body)
        schema_json = None
        if paths not in digest_cache:
            if len(digest_cache) == _MAX_CACHED_SCHEMAS:
                digest_cache.clear()
            schema_json = json.dumps(sorted(paths))
            digest_cache[paths] = hashlib.blake2b(
                schema_json.encode(), digest_size=16
            ).digest()
        return digest_cache[paths], schema_json

    for batch in batches:
        fingerprints = pd.DataFrame(
            map(fingerprint_body, batch.pop("body")), batch.index, ["digest", "shape"]
        )
        yield batch.join(fingerprints)


def profile_json_paths(responses: DataFrame) -> DataFrame:
    """Return each JSON path and type in successful responses, with its count and first and last fetch times.

    Bodies are traversed in Python because no built-in function handles arbitrary nesting depth.
    The aggregations do not shuffle bodies: responses are deduplicated by ID and schema digest,
    and only distinct schemas are exploded.
    """
    register_pickle_by_value(__name__)
    successful = responses.where("status_code = 200 AND body IS NOT NULL").select(
        "response_id", "fetched_ts", "body"
    )
    schema_json = F.any_value("shape", ignoreNulls=True).alias("shape")
    stats = (
        F.count("*").alias("responses"),
        F.min("fetched_ts").alias("first"),
        F.max("fetched_ts").alias("last"),
    )
    schemas = (
        repartition_for_parsing(successful)
        .mapInPandas(
            _fingerprint_schemas,
            "response_id bigint, fetched_ts timestamp_ntz, digest binary, shape string",
        )
        .groupBy("response_id", "fetched_ts", "digest")
        .agg(schema_json)
        .groupBy("digest")
        .agg(schema_json, *stats)
    )
    return (
        schemas.withColumn(
            "pair", F.explode(F.from_json("shape", "array<array<string>>"))
        )
        .groupBy(F.get("pair", 0).alias("path"), F.get("pair", 1).alias("json_type"))
        .agg(
            F.sum("responses").alias("responses"),
            F.min("first").alias("first_fetched_ts"),
            F.max("last").alias("last_fetched_ts"),
        )
    )
