import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfproof.llm import queries
from shelfproof.llm.crf import LinearChainCRF, chain_loss
from shelfproof.llm.personal_data import (
    find_personal_data,
    fit_tagger,
    redact_personal_data,
)
from shelfproof.llm.personal_examples import EXAMPLE_SCHEMA, generate_synthetic_examples
from shelfproof.llm.personal_patterns import PATTERN_KINDS, find_pattern_spans
from shelfproof.operators.reuse import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    sha256,
)
from tests.llm.gradients import assert_gradient
from tests.support import assert_same_rows, collect_by_key, collect_rows, table_rows

# All names, addresses and numbers here are synthetic test data.
REDACTIONS = {
    "é😀 write to ann.lee@mail.example.org now": "é😀 write to <EMAIL> now",
    "from 10.0.0.255 but not 10.0.0.256": "from <IP> but not 10.0.0.256",
    "pay 4111 1111 1111 1111, not 4111 1111 1111 1112": "pay <CARD>, not 4111 1111 1111 1112",
    "ring +1 (555) 555-0100 today": "ring <PHONE> today",
    "We met Dr. Zoé Quill at 12 Larch Street, twice.": "We met Dr. <NAME> at <ADDRESS>, twice.",
    "born on 03/04/1980, hired on 05/06/2010": "born on <BIRTH_DATE>, hired on 05/06/2010",
    "SSN: 000-12-3456 or tel (555) 555-0199": "SSN: <NATIONAL_ID> or tel <LOCAL_PHONE>",
    "The Northern Lights appear in Version 3.": "The Northern Lights appear in Version 3.",
}
FRAGMENTS = [*"a@@..+- (é_0", "a@b.c", "0.0.", "255", "256", "0000", "+1"]
INVALID_EXAMPLES = [(None, None), ("", []), ("x", [None, {"kind": "name"}])]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(generate_synthetic_examples(spark))


def reference_spans(text):
    def extract_digits(match):
        return [int(character) for character in match if character.isdigit()]

    def is_luhn_valid(match):
        indexed_digits = enumerate(reversed(extract_digits(match)))
        return (
            sum(
                sum(divmod(digit << position % 2, 10))
                for position, digit in indexed_digits
            )
            % 10
            == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: max(map(int, m.split("."))) <= 255,
        ),
        (
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 12 <= len(extract_digits(m)) <= 19 and is_luhn_valid(m),
        ),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(extract_digits(m)) <= 15),
    ]
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(PATTERN_KINDS, rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def path_score(model, features, path):
    transitions = zip([0, *path], [*path, 0])
    emission_score = sum(
        model.emissions[row, tag].sum() for row, tag in zip(features, path)
    )
    return emission_score + sum(
        model.transitions[transition] for transition in transitions
    )


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40))
def test_linear_time_search_matches_reference_regexes(parts):
    text = "".join(parts)
    assert sorted(find_pattern_spans(text)) == sorted(reference_spans(text))


def test_long_character_runs_avoid_quadratic_backtracking():
    text = "a" * 10**6 + "@ " + "1" * 10**6 + ".1.1.1 x@y.z"
    assert list(find_pattern_spans(text)) == [("email", len(text) - 5, len(text))]


@pytest.mark.parametrize("background", [0, 2, 5])
def test_decode_returns_highest_scoring_path(background):
    rng = np.random.default_rng(background)
    bounds = np.array([0, 1, 1, 7, 10])
    for _ in range(15):
        model = LinearChainCRF(2 * rng.normal(size=(8, 3)), rng.normal(size=(3, 3)))
        model.emissions[:4, 0] += background
        features = rng.integers(8, size=(10, 2))
        tags = model.decode(features, bounds)
        for a, b in zip(bounds, bounds[1:]):
            best_score = max(
                path_score(model, features[a:b], p)
                for p in product(range(3), repeat=b - a)
            )
            assert path_score(model, features[a:b], tags[a:b]) == pytest.approx(
                best_score
            )


def test_loss_matches_brute_force_negative_log_likelihood():
    rng = np.random.default_rng(0)
    features = rng.integers(4, size=(6, 2))
    tags = rng.integers(3, size=6)
    weights = rng.normal(size=21)
    bounds = np.array([0, 4, 5, 6])
    model = LinearChainCRF(weights[:12].reshape(4, 3), weights[12:].reshape(3, 3))
    expected = 0.0
    for a, b in zip(bounds, bounds[1:]):
        scores = [
            path_score(model, features[a:b], p) for p in product(range(3), repeat=b - a)
        ]
        expected += np.logaddexp.reduce(scores) - path_score(
            model, features[a:b], tags[a:b]
        )
    assert chain_loss(features, tags, bounds, 3, 0.0, weights)[0] == pytest.approx(
        expected
    )
    assert_gradient(
        lambda w: chain_loss(features, tags, bounds, 3, 0.1, w), weights, range(21)
    )


def test_tagger_is_accurate_on_held_out_examples(spark, tagger):
    examples = collect_rows(generate_synthetic_examples(spark, count=500, seed=1))
    corpus_df = make_documents_df(spark, enumerate(row["text"] for row in examples))
    actual = collect_by_key(find_personal_data(corpus_df, tagger), "doc_id")
    is_correct = [
        [span for span in actual[i]["spans"] if span["kind"] not in PATTERN_KINDS]
        == row["spans"]
        for i, row in enumerate(examples)
    ]
    assert np.mean(is_correct) > 0.95


def test_redaction_changes_only_personal_data(spark, tagger):
    corpus_df = make_edge_case_documents_df(spark, enumerate(REDACTIONS))
    expected = [
        row | {"text": REDACTIONS.get(row["text"], row["text"])}
        for row in collect_rows(corpus_df)
    ]
    assert_same_rows(redact_personal_data(corpus_df, tagger), expected)


def test_edge_cases_have_no_spans_and_empty_corpus_returns_no_rows(spark, tagger):
    actual_df = find_personal_data(make_edge_case_documents_df(spark), tagger)
    assert_same_rows(
        actual_df, [{"doc_id": row[0], "spans": []} for row in EDGE_CASE_ROWS]
    )
    assert find_personal_data(make_documents_df(spark, []), tagger).collect() == []


@pytest.mark.parametrize("examples", [[], INVALID_EXAMPLES])
def test_returns_only_pattern_matches_without_labelled_spans(spark, examples):
    untrained_tagger = fit_tagger(create_literal_df(spark, examples, EXAMPLE_SCHEMA))
    actual_df = find_personal_data(
        make_documents_df(spark, [(1, "Dr. Quill, a@b.c")]), untrained_tagger
    )
    assert collect_rows(actual_df)[0]["spans"] == [
        {"kind": "email", "start": 11, "end": 16}
    ]


def test_report_matches_reference_on_generated_documents(spark, larger_folder):
    actual = collect_by_key(queries.personal_data(spark, larger_folder), "doc_id")
    docs_with_extra_spans = 0
    for row in table_rows(larger_folder, "documents"):
        spans = reference_spans(row["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans)
            for kind in PATTERN_KINDS
        }
        assert (counts | {"base_sha256": sha256(serialized_spans)}).items() <= actual[
            row["doc_id"]
        ].items()
        docs_with_extra_spans += actual[row["doc_id"]]["spans"] != serialized_spans
    assert docs_with_extra_spans <= 2
