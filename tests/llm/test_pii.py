"""Tests for PII detection. All addresses, card numbers and phone numbers are synthetic."""

from __future__ import annotations

import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from hourmill.llm.pii import find_personal_data, find_seed_spans
from tests.llm.support import documents, enumerate_texts, make_edge_case_rows

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text):
    for kind, pattern in PII_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(
                d if n % 2 == 0 else 2 * d - 9 * (d > 4)
                for n, d in enumerate(digits[::-1])
            )
            if (
                kind == "email"
                or (
                    kind == "ip"
                    and all(int(octet) <= 255 for octet in match[0].split("."))
                )
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield *match.span(), kind


def collect_pii_spans(spark, texts, **options):
    rows = find_personal_data(
        documents(spark, enumerate_texts(texts)), **options
    ).collect()
    spans = {row.doc_id: row.spans for row in rows}
    return [
        [(s.kind, text[s.start : s.end], s.validated) for s in spans[n]]
        for n, text in enumerate(texts)
    ]


@given(
    st.lists(
        st.sampled_from(
            [
                *"a@.+- (é٣0",
                "b@c.d",
                "1.2",
                ".255",
                ".256",
                "4242",
                "424242424242",
                "+49",
            ]
        )
    )
)
@settings(deadline=None, max_examples=1500)
def test_seed_spans_equal_validated_regex_matches(parts):
    text = "".join(parts)
    assert sorted(find_seed_spans(text)) == sorted(find_reference_spans(text))


def test_pathological_inputs_scan_in_linear_time():
    start_time = time.process_time()
    for text in (
        "a" * 500_000 + "@",
        "1" * 500_000,
        "1" * 9000 + ".1.1.1",
        "a@" * 200_000,
        "+1" + " " * 500_000,
    ):
        assert not list(find_seed_spans(text))
    assert time.process_time() - start_time < 5


def test_bootstrapping_finds_identifiers_in_unseen_formats(spark, large_table_plans):
    seed_texts = [f"Ring me on +44 20 7946 0{n:03d}" for n in range(100)]
    local_phone_texts = [f"ring me on 555-01{n:02d}" for n in range(12)]
    fax_texts = [f"Fax: 555-01{n:02d}" for n in range(12)]
    order_texts = [f"order 20240{n:03d} shipped" for n in range(30)]
    spans = collect_pii_spans(
        spark,
        [
            "é Fax: X99/1234",
            *seed_texts,
            *local_phone_texts,
            *fax_texts,
            *order_texts,
            *[local_phone_texts[0]] * 80,
        ],
    )
    assert spans[1] == [("phone", "+44 20 7946 0000", True)]
    assert spans[101] == spans[113] == spans[-1] == [("phone", "555-0100", False)]
    assert spans[0] == [("phone", "X99/1234", False)]
    assert spans[125:155] == [[]] * 30


def test_bootstrapping_iterates_until_convergence(spark):
    # Six seeds leave a context word just below the confidence threshold until the phone number
    # it shares with the previous context word is detected.
    context_words = "ring", "fax", "dial", "page", "text"
    chain_texts = [
        f"{word} 555-010{n}"
        for step, word in enumerate(context_words)
        for n in range(max(step - 1, 0), step + 1)
    ]
    seed_texts = [
        f"{word} +44 20 7946 000{n}" for word in context_words for n in range(6)
    ]
    assert collect_pii_spans(spark, chain_texts + seed_texts)[: len(chain_texts)] == [
        [("phone", text.split()[1], False)] for text in chain_texts
    ]


def test_custom_seeds_define_new_pii_kind(spark):
    seeds_df = spark.createDataFrame(
        [(f"MB-{n:05d}", "member") for n in range(9)], "value string, kind string"
    )
    spans = collect_pii_spans(
        spark, [f"Member MB-{n:05d}, a@mail.example" for n in range(10)], seeds=seeds_df
    )
    assert spans[9] == [
        ("member", "MB-00009", False),
        ("email", "a@mail.example", True),
    ]


def test_spans_with_same_start_are_ordered_by_kind(spark):
    assert [
        kind for kind, _, _ in collect_pii_spans(spark, ["10.0.0.1@mail.example"])[0]
    ] == ["email", "ip"]


def test_handles_edge_cases_and_empty_input(spark):
    rows = [*make_edge_case_rows(), *[(None, "at 192.0.2.1")] * 2]
    span_counts = [
        len(row.spans) for row in find_personal_data(documents(spark, rows)).collect()
    ]
    assert sorted(span_counts) == [0] * (len(rows) - 2) + [1, 1]
    assert find_personal_data(documents(spark, [])).count() == 0
