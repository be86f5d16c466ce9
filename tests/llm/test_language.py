import zlib

import numpy as np
import pytest

from shelfproof.llm import queries
from shelfproof.llm.language import fit_language_identifier, hash_ngrams
from shelfproof.llm.sampling import sample_per_label
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    random_text,
)
from tests.support import collect_by_key, collect_rows, table_rows

ALPHABETS = {"en": "abcdefghijklmnop", "el": "αβγδεζηθ", "xx": "klmnopqrstuvwxyz"}
TRAINING_ROWS = [
    (i, random_text(i, 25, ALPHABETS[lang]), lang)
    for i, lang in enumerate([*ALPHABETS] * 8)
]


def test_matches_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    def compute_kernel(left_texts, right_texts):
        left, right = (
            [set(hash_ngrams(t.encode(), 4)) for t in texts]
            for texts in (left_texts, right_texts)
        )
        return np.array(
            [[len(x & y) / np.sqrt(len(x) * len(y)) for y in right] for x in left]
        )

    train_texts = [row[1] for row in TRAINING_ROWS]
    test_texts = [random_text(i, 9, "cdeklmwxyβγ") for i in range(10)]
    targets = np.array(
        [[row[2] == lang for lang in sorted(ALPHABETS)] for row in TRAINING_ROWS], float
    )
    coefficients = np.linalg.solve(
        compute_kernel(train_texts, train_texts) + 0.1 * np.eye(len(train_texts)),
        targets,
    )

    model = fit_language_identifier(make_documents_df(spark, TRAINING_ROWS), ridge=0.1)
    predictions = collect_by_key(
        model.predict(make_documents_df(spark, enumerate(test_texts))), "doc_id"
    )
    for i, scores in enumerate(compute_kernel(test_texts, train_texts) @ coefficients):
        assert predictions[i]["lang_pred"] == sorted(ALPHABETS)[scores.argmax()]
        assert predictions[i]["score"] == pytest.approx(scores.max(), abs=1e-6)


def test_hash_ngrams_returns_distinct_ngrams_of_entire_text():
    assert len(hash_ngrams(b"Abab", 2)) == len({" ", "a", "b", " a", "ab", "ba", "b "})
    assert list(hash_ngrams(b"a" * 3_000_000 + b"z", 3)) == list(
        hash_ngrams(b"aaaz", 3)
    )


def test_handles_edge_case_rows(spark):
    corpus_df = make_edge_case_documents_df(spark, TRAINING_ROWS)
    predictions = collect_rows(
        fit_language_identifier(corpus_df, landmarks=9).predict(corpus_df)
    )
    assert len(predictions) == len(TRAINING_ROWS) + len(EDGE_CASE_ROWS)
    assert all(0 <= row["score"] <= 1 for row in predictions)
    undetermined = [
        (row["doc_id"], row["score"])
        for row in predictions
        if row["lang_pred"] == "und"
    ]
    assert set(undetermined) == {(i, 0) for i in (901, 902, 903, None, -5)}
    assert {
        row["lang_pred"] for row in predictions if row["doc_id"] in (906, 907, 910)
    } == {"en"}


def test_handles_empty_tables(spark):
    untrained_model = fit_language_identifier(make_documents_df(spark, []))
    assert untrained_model.predict(make_documents_df(spark, [])).collect() == []
    assert untrained_model.predict(
        make_documents_df(spark, [(1, "text")])
    ).collect() == [(1, "und", 0.0)]


def test_sample_is_capped_per_label_and_keeps_rare_labels(spark):
    rows = [(i, f"text {i % 300}", "en") for i in range(900)]
    rows += [(-1, "rare", "el"), (-2, "x", None)]
    sample_df = sample_per_label(make_documents_df(spark, rows), "lang", 40)
    assert dict(sample_df.groupBy("lang").count().collect()) == {"en": 40, "el": 1}


def test_held_out_accuracy_on_generated_documents(spark, larger_folder):
    predictions = collect_by_key(
        queries.document_languages(spark, larger_folder), "doc_id"
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % i) % 5 == 0)
        for i, row in predictions.items()
    )
    labels = {
        row["doc_id"]: row["lang"] for row in table_rows(larger_folder, "documents")
    }
    assert (
        np.mean(
            [
                r["lang_pred"] == labels[i]
                for i, r in predictions.items()
                if r["held_out"]
            ]
        )
        > 0.95
    )
