import math
import sys
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from shelfproof.llm import queries
from shelfproof.llm.lattice import END_MARKER, Vocabulary
from shelfproof.llm.likelihood import score_likelihood
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    lower_ascii,
    make_edge_case_documents_df,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, collect_rows, table_rows

VOCABULARY = Vocabulary(
    {b" a": 9, b"a": 7, b"b": 5, b"ab": 4, b"bab": 3, b" aba": 2, "é".encode(): 1}
)
PIECE_PROBABILITIES = dict(zip(VOCABULARY.pieces, np.exp(VOCABULARY.log_probabilities)))


def segmentations(data):
    if not data:
        yield []
    for size in range(1, len(data) + 1):
        if data[:size] in PIECE_PROBABILITIES:
            yield from ([data[:size], *tail] for tail in segmentations(data[size:]))


def weighted_segmentations(token):
    token_bytes = token if token == END_MARKER else b" " + token
    return [
        (math.prod(map(PIECE_PROBABILITIES.get, pieces)), pieces)
        for pieces in segmentations(token_bytes)
    ]


def reference_tokenize(text):
    return [*(word.encode() for word in split_words(lower_ascii(text))), END_MARKER]


def reference_word_model(rows, is_held_out):
    counts = Counter(
        t for row in rows if not is_held_out(row[0]) for t in reference_tokenize(row[1])
    )
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, tokens in ((row[0], reference_tokenize(row[1])) for row in rows):
        yield {
            "doc_id": doc_id,
            "held_out": is_held_out(doc_id),
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": counts.total(),
            "base_score": sum(
                math.log10((counts[token] + 1) / smoothed_total) for token in tokens
            ),
        }


def test_forward_backward_sums_over_all_segmentations():
    tokens = [b"abab", b"a", END_MARKER, "béz".encode(), b"babababa"]
    frequencies = [1, 2, 3, 4, 5]
    marginals, reference_counts = [], Counter()
    for token, frequency in zip(tokens, frequencies):
        paths = weighted_segmentations(token)
        marginals.append(sum(weight for weight, _ in paths))
        for weight, pieces in paths:
            for piece in pieces:
                reference_counts[piece] += frequency * weight / marginals[-1]
    assert VOCABULARY.log_marginals(pa.array(tokens)) == pytest.approx(
        np.log(marginals)
    )
    counts = VOCABULARY.expected_counts(pa.array(tokens), np.array(frequencies))
    assert counts == pytest.approx(
        [reference_counts[piece] for piece in VOCABULARY.pieces]
    )


def reference_log_marginal(token):
    token_bytes, log_forward = b" " + token, [0.0]
    for end in range(1, len(token_bytes) + 1):
        starts = (
            start
            for start in range(max(end - 4, 0), end)
            if token_bytes[start:end] in PIECE_PROBABILITIES
        )
        path_log_probs = [
            log_forward[start] + math.log(PIECE_PROBABILITIES[token_bytes[start:end]])
            for start in starts
        ]
        log_forward.append(np.logaddexp.reduce(path_log_probs))
    return log_forward[-1]


@pytest.mark.parametrize(
    "sizes", [[100_000], range(300, 600)], ids=["one word", "many lengths"]
)
@pytest.mark.parametrize(
    "syllables", [[b"ab"], [b"a", b"b", b"z"]], ids=["overlapping", "mixed"]
)
def test_long_words_are_scored_exactly_without_per_byte_python_loop(sizes, syllables):
    rng = np.random.default_rng(0)
    tokens = [b"".join(rng.choice(syllables, size))[:size] for size in sizes]
    event_counts = Counter()
    sys.setprofile(lambda frame, event, arg: event_counts.update([event]))
    try:
        log_marginals = VOCABULARY.log_marginals(pa.array(tokens))
        piece_counts = VOCABULARY.expected_counts(
            pa.array(tokens), np.ones(len(tokens))
        )
    finally:
        sys.setprofile(None)
    assert event_counts["c_call"] < sum(sizes) / 2
    assert log_marginals == pytest.approx(
        [reference_log_marginal(token) for token in tokens], rel=1e-9
    )
    for byte in b" abz":
        byte_count = piece_counts @ [piece.count(byte) for piece in VOCABULARY.pieces]
        assert byte_count == pytest.approx(
            sum((b" " + token).count(byte) for token in tokens)
        )


def test_uses_vocabulary_scores_unchanged_without_adaptation(spark):
    result_df = score_likelihood(
        make_documents_df(spark, [(1, "Abab\n b")]), VOCABULARY, adaptations=0
    )
    paths = segmentations(b" abab b" + END_MARKER)
    marginal = sum(math.prod(map(PIECE_PROBABILITIES.get, pieces)) for pieces in paths)
    assert result_df.first().score == pytest.approx(math.log10(marginal))


@pytest.mark.parametrize("common_words", [20, 200_000])
def test_edge_case_scores_are_independent_of_common_word_limit(spark, common_words):
    rows = [(i, random_text(i, 30, "ab") + " " + "ab" * 40) for i in range(20)]
    corpus_df = make_edge_case_documents_df(spark, rows)
    is_held_out = col("doc_id") % 3 == 0
    result_df = score_likelihood(
        corpus_df, VOCABULARY, is_held_out, 1, 50.0, common_words
    )

    rows += EDGE_CASE_ROWS
    expected = list(
        reference_word_model(
            rows, lambda doc_id: doc_id is not None and doc_id % 3 == 0
        )
    )
    train_tokens = [
        t
        for row, e in zip(rows, expected)
        if not e["held_out"]
        for t in reference_tokenize(row[1])
    ]
    piece_counts = VOCABULARY.expected_counts(
        pa.array(train_tokens), np.ones(len(train_tokens))
    )
    adapted_vocabulary = VOCABULARY.reweighted(piece_counts, 50.0)
    for row, expected_row in zip(rows, expected):
        expected_row["score"] = adapted_vocabulary.log_marginals(
            pa.array(reference_tokenize(row[1]))
        ).sum() / math.log(10)
    assert_same_rows(result_df, expected)


def test_handles_empty_training_set(spark):
    assert score_likelihood(make_documents_df(spark, []), VOCABULARY).collect() == []
    (row,) = collect_rows(
        score_likelihood(
            make_documents_df(spark, [(1, None)]), VOCABULARY, held_out=True
        )
    )
    assert (
        row["n_tokens"],
        row["n_known"],
        row["train_tokens"],
        row["base_score"],
    ) == (1, 0, 0, 0)
    assert row["score"] == pytest.approx(math.log10(PIECE_PROBABILITIES[END_MARKER]))


def test_report_matches_reference_on_generated_documents(spark, sample_folder):
    rows = [
        (row["doc_id"], row["text"]) for row in table_rows(sample_folder, "documents")
    ]
    expected = list(
        reference_word_model(rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2)
    )
    actual = collect_rows(queries.text_likelihoods(spark, sample_folder))
    assert all(-math.inf < row.pop("score") < 0 for row in actual)
    assert_same_rows(actual, expected)
