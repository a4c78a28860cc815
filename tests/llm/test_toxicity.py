"""Tests for toxicity filtering. The insults are synthetic test data and do not target anyone."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourmill.llm import automata
from hourmill.llm.corpus import read_documents, read_labels
from hourmill.llm.lexicon import FuzzyLexicon, max_edit_distance
from hourmill.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    documents,
    enumerate_texts,
    make_edge_case_rows,
    generate_text,
    collect_row_counts,
)

MODEL = ToxicityModel(
    {"idiot": 0.99, "worthless": 0.99, "dummkopf*": 0.99, "loser": 0.99},
    {"closer": "loser"},
)
LANGUAGES = "en", "de", "fr", "es"


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    """Return a model fitted on the sf0.1 dataset, along with the labelled rows."""
    dataset_dir = str(Path(data_dir).with_name("sf0.1"))
    docs_df = read_documents(spark, dataset_dir)
    labels_df = read_labels(spark, dataset_dir)
    return (
        fit_toxicity(docs_df, labels_df),
        docs_df.join(labels_df, "doc_id").orderBy("doc_id").collect(),
    )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


def stem_distance(word, stem):
    return min(edit_distance(word[:length], stem) for length in range(len(word)))


def find_nearest_term_reference(word, terms):
    distances = [
        stem_distance(word, term[:-1]) if "*" in term else edit_distance(word, term)
        for term in terms
    ]
    return min(
        (
            (edits, n)
            for n, edits in enumerate(distances)
            if edits <= max_edit_distance(terms[n])
        ),
        default=None,
    )


def find_lexicon_matches(lexicon, words):
    ends = np.cumsum([len(word) for word in words])
    return lexicon.find(
        np.array(list(map(ord, "".join(words)))),
        ends - [len(word) for word in words],
        ends,
    )


@given(
    st.lists(
        st.tuples(
            st.text("abé", min_size=1, max_size=11), st.sampled_from(["", "", "*"])
        ),
        max_size=6,
    ),
    st.lists(st.text("abéz😀", min_size=1, max_size=12), min_size=1, max_size=20),
)
@settings(deadline=None, max_examples=200)
def test_automaton_matches_brute_force_search(term_parts, words):
    terms = list(dict.fromkeys(map("".join, term_parts)))
    words = [
        *words,
        *(
            variant
            for term, _ in term_parts
            for variant in (term, f"z{term[1:]}", f"{term[2:]}b", f"a{term}z")
        ),
    ]
    nearest = [
        (n, find_nearest_term_reference(word, terms)) for n, word in enumerate(words)
    ]
    assert find_lexicon_matches(FuzzyLexicon(terms), words) == [
        (n, *match) for n, match in nearest if match
    ]


def test_automaton_resets_when_transition_table_is_full(monkeypatch):
    monkeypatch.setattr(automata, "_MOST_TRANSITIONS", 10)
    lexicon = FuzzyLexicon(["idiot"])
    assert [find_lexicon_matches(lexicon, ["idiots", "radio"]) for _ in range(2)] == [
        [(0, 1, 0)]
    ] * 2


def test_drops_misspelled_abuse_and_keeps_quoted_terms(spark):
    abusive = [
        "You IDIOT.",
        "what an id1ot",
        "such an id*ot",
        "utterly wrthles",
        "Ihr Dummkopfe!",
        "I said you are an idiot",
        '"Fine" he nods, idiot that he is, "go"',
        generate_text(1, 50_000) + " loser",
    ]
    benign = [
        'The review called him an "idiot" in print.',
        "Das Wort „Dummkopf“ ist alt.",
        "Le mot « idiot » vient du grec.",
        "come closer",
        "a laser",
        "an idiomatic phrase",
    ]
    filtered_df = drop_toxic(documents(spark, enumerate_texts(abusive + benign)), MODEL)
    assert sorted(row.text for row in filtered_df.collect()) == sorted(benign)
    assert filtered_df.columns == documents(spark, []).columns


def test_match_offsets_are_in_code_points(spark):
    [match] = (
        score_toxicity(documents(spark, [(1, "😀é Idiott")]), MODEL).first().matches
    )
    assert (match.word, match.term, match.edits, match.start) == (
        "idiott",
        "idiot",
        1,
        3,
    )


def test_ambiguous_term_is_downweighted_in_long_text(spark):
    texts = [
        "such trash",
        f"{generate_text(1, 500)} trash",
        f"{generate_text(1, 500)} trash scum",
    ]
    model = ToxicityModel({"trash": 0.9, "scum": 0.9}, dilution=0.1)
    assert collect_row_counts(
        drop_toxic(documents(spark, enumerate_texts(texts)), model), "doc_id"
    ) == {(1,): 1}


def test_repeated_matches_count_only_above_chance_rate(spark):
    dense, sparse = (
        " trash ".join(generate_text(n, gap) for n in range(20_000 // gap))
        for gap in (50, 1000)
    )
    clustered = f"{generate_text(1, 20_000)} {'trash ' * 5}{generate_text(2, 20_000)}"
    model = ToxicityModel({"trash": 0.9}, dilution=0.1, chance=0.01)
    assert collect_row_counts(
        drop_toxic(
            documents(spark, enumerate_texts([dense, sparse, clustered])), model
        ),
        "doc_id",
    ) == {(1,): 1}


@pytest.mark.parametrize("lang", LANGUAGES)
def test_fitted_model_classifies_long_toxic_and_clean_texts(spark, fitted, lang):
    model, rows = fitted
    concatenated = [
        " ".join(
            row.text or "" for row in rows if (row.lang, row.toxic) == (lang, toxic)
        )
        for toxic in (0, 1)
    ]
    texts = [" ".join((text.split() * 2)[:20_000]) for text in concatenated]
    assert [len(text.split()) for text in texts] == [20_000] * 2
    assert collect_row_counts(
        drop_toxic(documents(spark, enumerate_texts(texts)), model), "doc_id"
    ) == {(0,): 1}


def test_long_stem_allows_one_edit():
    words = ["dummkopfe", "dumkopfe", "d1mmkopfen", "d1mmk0pfe", "deppen", "d1ppen"]
    assert find_lexicon_matches(FuzzyLexicon(["dummkopf*", "depp*"]), words) == [
        (0, 0, 0),
        (1, 1, 0),
        (2, 1, 0),
        (4, 0, 1),
    ]


@pytest.mark.parametrize("lang", LANGUAGES)
def test_fitted_model_flags_texts_with_only_misspelled_terms(spark, fitted, lang):
    model, rows = fitted
    toxic_df = documents(
        spark,
        enumerate_texts(row.text for row in rows if (row.lang, row.toxic) == (lang, 1)),
    )
    matches = [
        match
        for row in score_toxicity(toxic_df, model).collect()
        for match in row.matches
    ]
    word_counts = Counter(
        match.word
        for match in matches
        if not match.edits and max_edit_distance(match.term)
    )
    insults = sorted(word_counts, key=lambda word: (-word_counts[word], word))[:3]
    # Synthetic misspellings: a digit, a mask character, a substituted letter and a deletion.
    typos = "1", "*", "k", ""
    texts = [
        " ".join(
            [generate_text(1, 30), *(f"{word[:3]}{typo}{word[4:]}" for word in insults)]
        )
        for typo in typos
    ]
    assert (
        drop_toxic(documents(spark, enumerate_texts(texts)), model)
        .select("text")
        .collect()
        == []
    )


def test_edge_case_rows_score_zero(spark):
    scored_df = score_toxicity(
        documents(spark, make_edge_case_rows()), ToxicityModel({"idiot": 0.99})
    )
    assert collect_row_counts(scored_df, "doc_id", "score") == Counter(
        (doc_id, 0.0) for doc_id, _ in make_edge_case_rows()
    )


def test_learned_lexicon_generalizes_to_unseen_texts(spark, large_table_plans):
    insults = ["wjerkhead", "xyclodpox", "qchumpy"]
    texts = [
        generate_text(n, 60, 300) + (f" {insults[n % 3]}" if n % 8 == 0 else " qchumps")
        for n in range(600)
    ]
    docs_df = documents(spark, [*enumerate_texts(texts), *make_edge_case_rows()])
    labels = [
        *((n, int(n % 8 == 0)) for n in range(400)),
        (None, 1),
        (401, None),
        (0, 1),
        (2**40, 1),
        (7777, 1),
    ]
    model = fit_toxicity(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert set(model.terms) == set(insults)
    assert model.ordinary == {"qchumps": "qchumpy"}
    flagged = collect_row_counts(
        score_toxicity(docs_df, model).filter("score >= 0.5"), "doc_id"
    )
    assert set(flagged) == {(n,) for n in range(0, 600, 8)}


def test_model_fitted_on_empty_input_flags_nothing(spark):
    model = fit_toxicity(
        documents(spark, []), spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert drop_toxic(documents(spark, [(1, "idiot")]), model).count() == 1
    assert score_toxicity(documents(spark, []), model).count() == 0
