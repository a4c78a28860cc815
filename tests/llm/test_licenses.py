from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourmill.llm.license_templates import MENTION, NOTICE, Template
from hourmill.llm.licenses import TemplateMatcher, find_licenses
from hourmill.llm.words import WordArray
from tests.llm.support import (
    ascii_lower,
    documents,
    enumerate_texts,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
)

# The copyright holder is fictitious.
BSD_LICENSE_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
 * Redistributions of source code must retain the above copyright notice, this list of conditions and the
   following disclaimer.
 * Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
   following disclaimer in the documentation and/or other materials provided with the distribution.
 * Neither the name of Example Müller Ltd. nor the names of its contributors may be used to endorse or promote
   products derived from this software without specific prior written permission.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED."""
TEMPLATE_TO_REGEX = {
    "a [b] c": "a (b )?c ",
    "(a a|b [c (a|b)]) b": "(a a |b (c (a |b ))?)b ",
    "c <name> c a": r"c (\w ){1,12}c a ",
    "[a] [a] b b": "(a )?(a )?b b ",
}


def tokenize_license(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


@given(st.lists(st.lists(st.sampled_from("abcx"), max_size=20), min_size=1, max_size=3))
@settings(deadline=None, max_examples=300)
def test_template_matcher_agrees_with_equivalent_regexes(texts):
    expected, offset = [], 0
    for words in texts:
        for start in range(len(words)):
            for template_index, pattern in enumerate(TEMPLATE_TO_REGEX.values()):
                ends = [
                    n
                    for n in range(len(words) + 1)
                    if re.fullmatch(pattern, " ".join([*words[start:n], ""]))
                ]
                expected += [
                    [offset + start, template_index, offset + end] for end in ends[:1]
                ]
        offset += len(words)
    matcher = TemplateMatcher(
        [Template("label", NOTICE, markup) for markup in TEMPLATE_TO_REGEX]
    )
    assert matcher.find(WordArray(pa.array(map(" ".join, texts)))).tolist() == expected


@pytest.mark.parametrize("markup", ["a [b", "a ) b", "(a]", "[a]", ""])
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TemplateMatcher([Template("label", NOTICE, markup)])


def test_mandatory_wording_must_match_exactly(spark, small_chunks):
    cases = {
        BSD_LICENSE_TEXT: {"bsd-3-clause"},
        re.sub(r"(?s) \* Neither.*permission.", "", BSD_LICENSE_TEXT): {"bsd-2-clause"},
        BSD_LICENSE_TEXT.replace("are permitted", "are not permitted"): set(),
        "Licensed under the Apache License, Version 2.0.": {"apache-2.0"},
        "Licensed under the Apache License, Version 1.1.": set(),
        "LICENSED UNDER CC BY-NC-SA 4.0": {"cc-by-nc-sa-4.0"},
        "licensed under a Creative Commons Attribution 3.0 License": {"cc-by-3.0"},
        generate_text(1, 40_000)
        + "\nReleased under the GNU General Public License, version 3.": {"gpl-3.0"},
    }
    rows = (
        find_licenses(documents(spark, enumerate_texts(cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [
        {match.label for match in row.matches if match.confidence > MENTION}
        for row in rows
    ] == list(cases.values())


def test_matches_copyright_holder_of_any_length(spark):
    # The copyright holders are fictitious.
    holders = [generate_text(1, length) for length in (13, 5000)]
    license_texts = [
        re.sub(
            "Example Müller Ltd.|THE COPYRIGHT HOLDERS AND CONTRIBUTORS",
            holder,
            BSD_LICENSE_TEXT,
        )
        for holder in holders
    ]
    cases = {
        **dict.fromkeys(license_texts, ["bsd-3-clause"]),
        re.sub(r"(?s) \* Neither.*permission.", "", license_texts[0]): ["bsd-2-clause"],
        f"{license_texts[0]} {license_texts[0]}": ["bsd-3-clause"] * 2,
        license_texts[0].replace("may be used", "may not be used"): [],
    }
    rows = (
        find_licenses(documents(spark, enumerate_texts(cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [[match.label for match in row.matches] for row in rows] == list(
        cases.values()
    )
    assert rows[3].matches[0] == rows[0].matches[0]


def test_license_names_match_at_any_position_but_not_across_documents(spark):
    texts = ["é MIT_license; cc cc-by mit", "license mité license"]
    first, second = (
        find_licenses(documents(spark, enumerate_texts(texts), 1))
        .orderBy("doc_id")
        .collect()
    )
    assert [(match.label, match.start, match.end) for match in first.matches] == [
        ("mit", 1, 3),
        ("cc-by", 4, 6),
    ]
    assert second.matches == []


def test_handles_edge_cases_and_empty_input(spark):
    actual = collect_row_counts(
        find_licenses(documents(spark, make_edge_case_rows())), "doc_id", "n_words"
    )
    assert actual == Counter(
        (doc_id, len(tokenize_license(text))) for doc_id, text in make_edge_case_rows()
    )
    assert find_licenses(documents(spark, [])).count() == 0
