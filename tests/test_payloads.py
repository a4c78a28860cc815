"""Test payload parsing against a pure-Python reference. All bodies are synthetic, many deliberately malformed."""

from __future__ import annotations

import json
import random
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from hourmill.operators import drift, payloads
from hourmill.schemas import JOKE_RESPONSES, USER_RESPONSES
from tests.support import (
    make_timestamp,
    make_dataframe,
    make_joke_body,
    make_response,
    user,
    make_user_body,
    uuid,
    values,
)

COLUMNS = [field.column for field in payloads.USER_FIELDS]

RAW_VALUES = (
    *(
        "0",
        "-0",
        "7",
        "-7",
        "1.50",
        "1e3",
        "-0.0",
        "1E+400",
        "12.3455",
        "-12.3455",
        "0.00049999999999999999999",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "9223372036854775808",
        "1" * 45,
        "01",
        "+1",
        ".5",
        "1.",
        "-",
    ),
    *(
        "true",
        "false",
        "null",
        "{}",
        "[]",
        '{"a":1}',
        "[1]",
        "NaN",
        "Infinity",
        "'x'",
        "tru",
    ),
    *(
        '"true"',
        '"null"',
        '"{}"',
        '""',
        '" 7"',
        '"7\\n"',
        '"007"',
        '"-0"',
        '"1e3"',
        '"1."',
        '"٣"',
        '"+1"',
    ),
    *(
        '"99999999999999.9995"',
        '"100000000000000"',
        f'"0.{"9" * 60}"',
        f'"{"0" * 30}5"',
    ),
    *(
        '"\\u00e9\\ud83d\\ude00"',
        '"a\\\\"',
        '"\\":1.5,\\""',
        '"\\x"',
        '"tab\there"',
        '"\\u0000"',
        '"$1\\/"',
    ),
    *(f'"{uuid(9).upper()}"', f'"{uuid(9)}\\n"', f'"{uuid(9)[1:]}"'),
)


def inject_raw_value(document: str, raw: str) -> str:
    return document.replace('"@"', raw)


def make_corrupted_bodies(body: str) -> list[str]:
    """Return variants of a valid body with common leading or trailing junk and random single-character edits."""
    rng = random.Random(7)
    wrappers = (
        "{} x",
        "{}}}",
        "{},",
        "{},1",
        '{},"x"]',
        "{0}{0}",
        "[{}]",
        " \r\n\t{}\n",
        "\ufeff{}",
        "\f{}",
        "{}//",
    )
    bodies = [wrapper.format(body) for wrapper in wrappers]
    for _ in range(1500):
        position = rng.randrange(len(body))
        bodies.append(
            body[:position]
            + rng.choice(["", *'{}[]",:\\ 0-.e'])
            + body[position + rng.randrange(2) :]
        )
    return [*bodies, body[:-1], body[:-1] + ",}", "", " ", "null", "1", '"text"', None]


def generate_user_bodies() -> list[str | None]:
    paths = [field.path.replace(".", "__") for field in payloads.USER_FIELDS] + [
        "login",
        "location__street",
    ]
    valid_user_json = json.dumps(user())
    return [
        *(
            inject_raw_value(make_user_body(user(**{path: "@"})), raw)
            for path in paths
            for raw in RAW_VALUES
        ),
        *(make_user_body(user(**{path: ...})) for path in paths),
        *(
            inject_raw_value(template, raw)
            for template in ('{"results":"@"}', make_user_body("@", user(2)))
            for raw in RAW_VALUES
        ),
        *(
            inject_raw_value(make_user_body(user(), user(2, phone="@"), user(3)), raw)
            for raw in RAW_VALUES
        ),
        *make_corrupted_bodies(
            make_user_body(user(location__postcode=1.25, registered__age=10))
        ),
        f'{{"results":1,"results":[{valid_user_json}]}}',
        f'{{"results":[{valid_user_json}],"results":1}}',
        f'{{"results":[{valid_user_json[:-1]},"name":"gone"}}]}}',
        f'{{"results":[{valid_user_json[:-1]},"email":2.50}}]}}',
        f'{{"Results":[{valid_user_json}]}}',
        f'{{"\\u0072esults":[{valid_user_json}]}}',
        f'{{"results":{{"0":{valid_user_json}}}}}',
        make_user_body(user(login__uuid="bad", cell=None)),
        make_user_body(user(email='\\"' * 100_000, phone=1.5)),
    ]


def decode(body: str | None) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(
            body, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
    except (TypeError, ValueError):
        return None


def typed(column: str, text: object) -> object:
    if not isinstance(text, str):
        return None
    if column == "login_uuid":
        return (
            text.lower()
            if re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", text.lower())
            else None
        )
    if column in ("age", "location_street_number", "id"):
        limit = 2**63 if column == "id" else 2**31
        return (
            int(text)
            if re.fullmatch("-?[0-9]+", text) and -limit <= int(text) < limit
            else None
        )
    if "coordinates" in column:
        decimal_match = re.fullmatch(r"-?[0-9]{1,14}(\.[0-9]+)?", text)
        return (
            Decimal(text).quantize(Decimal("0.001"), ROUND_HALF_UP)
            if decimal_match
            else None
        )
    return text


def extract_fields(record: object, fields) -> dict[str, object]:
    field_values = {}
    for field in fields:
        value = record
        for name in field.path.split("."):
            value = value.get(name) if isinstance(value, dict) else None
        field_values[field.column] = value
    return field_values


def judge(record: object, fields) -> tuple:
    """Validate a record and return its rejection reason, invalid column and typed values."""
    field_values = extract_fields(record, fields)
    for reason, convert in (
        ("missing_field", lambda _, value: value),
        ("bad_value", typed),
    ):
        for column, value in field_values.items():
            if convert(column, value) is None:
                return reason, column, None
    return (
        None,
        None,
        tuple(typed(column, value) for column, value in field_values.items()),
    )


def results_of(body: str | None) -> list:
    document = decode(body)
    results = document.get("results") if isinstance(document, dict) else None
    return results if isinstance(results, list) else []


def collect_parse_results(parsed_df, columns) -> dict[int, tuple]:
    return {
        row.response_id: (
            row.reason,
            row.bad_column,
            None if row.reason else tuple(row[name] for name in columns),
        )
        for row in parsed_df.collect()
    }


@pytest.fixture(scope="module")
def bodies():
    return generate_user_bodies()


@pytest.fixture(scope="module")
def landed(spark, bodies):
    rows = [make_response(response_id, body) for response_id, body in enumerate(bodies)]
    return make_dataframe(spark, USER_RESPONSES, rows + rows[::5])


def test_first_user_and_rejection_reason_match_reference(landed, bodies):
    actual = collect_parse_results(payloads.parse_users(landed), COLUMNS)
    for response_id, body in enumerate(bodies):
        if results := results_of(body):
            expected = judge(results[0], payloads.USER_FIELDS)
        else:
            expected = (
                "no_results" if isinstance(decode(body), dict) else "bad_json",
                None,
                None,
            )
        assert actual[response_id] == expected, body
    assert len({reason for reason, _, _ in actual.values()}) == 5


def test_extract_all_users_preserves_result_index(landed, bodies):
    expected = [
        (response_id, result_index, *row)
        for response_id, body in enumerate(bodies)
        for result_index, record in enumerate(results_of(body))
        if (row := judge(record, payloads.USER_FIELDS)[2])
    ]
    assert (
        values(
            payloads.extract_all_users(landed), "response_id", "result_index", *COLUMNS
        )
        == expected
    )


def test_field_errors_are_counted_independently(landed, bodies):
    first_records = [
        extract_fields(results[0], payloads.USER_FIELDS)
        for results in map(results_of, bodies)
        if results
    ]
    expected = [
        (
            column,
            len(first_records),
            sum(record[column] is None for record in first_records),
            sum(
                record[column] is not None and typed(column, record[column]) is None
                for record in first_records
            ),
        )
        for column in sorted(COLUMNS)
    ]
    assert (
        values(
            drift.count_field_errors(landed),
            "column_name",
            "examined",
            "missing",
            "malformed",
        )
        == expected
    )


def test_joke_parsing_and_formatting_match_reference(spark):
    templates = (
        make_joke_body("@"),
        make_joke_body(1, "@"),
        make_joke_body("bad id", "Why?", "@"),
    )
    bodies = [
        inject_raw_value(template, raw) for template in templates for raw in RAW_VALUES
    ] + make_corrupted_bodies(make_joke_body(10, 2.5))
    responses_df = make_dataframe(
        spark,
        JOKE_RESPONSES,
        (make_response(n, body, status_code=None) for n, body in enumerate(bodies)),
    )
    actual = collect_parse_results(
        payloads.parse_jokes(responses_df), ["id", "type", "setup", "punchline"]
    )
    lines = dict(values(payloads.format_jokes(responses_df), "response_id", "line"))
    for response_id, body in enumerate(bodies):
        joke = decode(body)
        expected = (
            judge(joke, payloads.JOKE_FIELDS)
            if isinstance(joke, dict)
            else ("bad_json", None, None)
        )
        text_values = judge(joke, payloads.JOKE_TEXT_FIELDS)[2]
        assert actual[response_id] == expected, body
        assert lines.get(response_id) == (
            text_values and "Here is the joke: {}...{}".format(*text_values)
        ), body


def test_status_is_validated_first_and_rejected_body_is_preserved(spark):
    body = make_user_body(user())
    rows = [
        make_response(1, body, status_code=None),
        make_response(2, body, status_code=503),
        make_response(3, body),
    ]
    parsed_df = payloads.parse_users(make_dataframe(spark, USER_RESPONSES, rows * 2))
    assert values(payloads.unsound(parsed_df), "response_id", "reason", "body") == [
        (1, "no_answer", body),
        (2, "bad_status", body),
    ]


def test_bodies_exceeding_parser_limits_are_parsed_if_valid(spark):
    def nest_deeply(inner_json):
        return '[{"a]":' * 550 + inner_json + "}]" * 550

    long_number = "1" * 1500
    valid = [
        nest_deeply('"\\"[", "b": [1, {}]'),
        long_number,
        f"-0.{long_number}e5",
        nest_deeply(long_number),
    ]
    invalid = [
        nest_deeply("01"),
        nest_deeply("[1}"),
        nest_deeply("1")[:-1],
        nest_deeply('"open'),
        f"0{long_number}",
        f"{{{long_number}: 1}}",
        f"{long_number}.",
    ]
    bodies = [
        inject_raw_value(make_user_body(user(extra="@", phone=1.5)), raw)
        for raw in valid + invalid
    ]
    bodies.append(inject_raw_value(make_user_body(user(phone="@")), long_number))
    parsed_df = payloads.parse_users(
        make_dataframe(
            spark,
            USER_RESPONSES,
            (make_response(n, body) for n, body in enumerate(bodies)),
        )
    )
    expected = (
        [(None, "1.5")] * len(valid)
        + [("bad_json", None)] * len(invalid)
        + [(None, long_number)]
    )
    assert [
        row[1:] for row in values(parsed_df, "response_id", "reason", "phone")
    ] == expected


def test_registration_uses_logical_timestamp_and_account_age(spark):
    responses_df = make_dataframe(
        spark,
        USER_RESPONSES,
        [make_response(1, make_user_body(user()), logical_ts=make_timestamp(5, 23))],
    )
    row = payloads.sound(payloads.parse_users(responses_df)).first()
    assert (row.login_registration_ts, row.age, row.location_postcode) == (
        make_timestamp(5, 23),
        3,
        "00123",
    )


def test_optional_field_is_null_unless_string(spark):
    users = [
        user(nat="XY"),
        user(nat=5, phone=1.5),
        user(nat=None),
        user(nat=["XY"]),
        user(nat=""),
        user(),
    ]
    responses_df = make_dataframe(
        spark,
        USER_RESPONSES,
        (make_response(n, make_user_body(record)) for n, record in enumerate(users)),
    )
    rows = values(
        payloads.sound(payloads.parse_users(responses_df, ["nat"])),
        "response_id",
        "nat",
    )
    assert [nat for _, nat in rows] == ["XY", None, None, None, "", None]


@pytest.mark.parametrize("member", ["a b", "x'); --", "email", "Body", ""])
def test_invalid_optional_field_names_are_rejected(spark, member):
    with pytest.raises(ValueError):
        payloads.parse_users(make_dataframe(spark, USER_RESPONSES, []), [member])


def test_json_paths_are_profiled_at_any_depth(spark):
    nested_body = '{"d":' + "[" * 200 + "]" * 200 + "}"
    bodies = [
        '{"a":[1,2.5,"3",null,[],{"B.c":true}],"e":1,"e":{}}',
        '{"a":[7]}',
        nested_body,
        "[1]",
        '{"a":NaN}',
        "{} {}",
    ]
    rows = [make_response(n, body) for n, body in enumerate(bodies)] + [
        make_response(9, '{"z":1}', status_code=500)
    ]
    profile_rows = drift.profile_json_paths(
        make_dataframe(spark, USER_RESPONSES, rows * 2)
    ).collect()
    expected = Counter(
        {("$.a", "array"): 2, ("$.a[]", "number"): 2, ("$.a[].B.c", "boolean"): 1}
    )
    expected.update(
        [("$.a[]", json_type) for json_type in ("string", "null", "array", "object")]
        + [("$.e", "object")]
    )
    expected.update(("$.d" + "[]" * depth, "array") for depth in range(200))
    assert {
        (row.path, row.json_type): row.responses for row in profile_rows
    } == expected
    assert [
        (row.first_fetched_ts, row.last_fetched_ts)
        for row in profile_rows
        if row.path == "$.a"
    ] == [(rows[0]["fetched_ts"], rows[1]["fetched_ts"])]


def test_body_exceeding_recursion_limit_is_still_profiled(spark):
    nested_body = '{"":' * 12_000 + "1" + "}" * 12_000
    profile_df = drift.profile_json_paths(
        make_dataframe(
            spark,
            USER_RESPONSES,
            [make_response(1, nested_body), make_response(2, nested_body[:-1])],
        )
    )
    assert values(profile_df.groupBy("json_type", "responses").count()) == [
        ("number", 1, 1),
        ("object", 1, 11_999),
    ]
