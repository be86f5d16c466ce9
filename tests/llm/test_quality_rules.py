import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfproof.llm import queries
from shelfproof.llm.quality_rules import (
    evaluate_quality,
    fit_fences,
    compute_quality_metrics,
    merge_sketches,
    build_metric_sketch,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    random_text,
    split_words,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_executed_plan,
    table_rows,
)


def brute_force(doc_id, text, *_):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_edge_case_metrics_match_brute_force_without_python_udfs(spark):
    rows = [(i, random_text(i, 5 * i, "ab").replace("ab", " ")) for i in range(1, 30)]
    rows += [
        (40, "a b\n\n \na b\r\na b\n \n#<x>"),
        (41, "a a a a a"),
        (42, "a a a a a a"),
    ]
    rows += [(43 + n, f"a b c d e {random_text(1, 39 + n)} a b c d e") for n in (0, 1)]
    expected = [brute_force(*row) for row in [*rows, *EDGE_CASE_ROWS]]
    assert [row["base_failed"] for row in expected if row["doc_id"] in (43, 44)] == [
        True,
        False,
    ]

    corpus_df = make_edge_case_documents_df(spark, rows)
    assert not re.search(
        "Python|Pandas|Arrow", get_executed_plan(compute_quality_metrics(corpus_df))
    )
    evaluated_df = evaluate_quality(corpus_df)
    assert_same_rows(evaluated_df.select(*expected[0]), expected)
    assert evaluated_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_outlier_thresholds_are_computed_per_group(spark):
    def make_table_text(seed):
        return random_text(seed, 40).replace(" ", " | ")

    rows = [(i, random_text(i, 40), "en", "news") for i in range(60)]
    rows += [(100 + i, random_text(100 + i, 40), "en", "blogs") for i in range(200)]
    rows += [(400 + i, make_table_text(i), "en", None) for i in range(60)]
    rows += [
        (500, make_table_text(500), "en", "news"),
        (501, random_text(501, 40).upper(), "en", "news"),
    ]
    rows += [
        (502, make_table_text(502), "en", "tiny"),
        (503, random_text(503, 40), "en", "tiny"),
    ]
    actual = collect_by_key(evaluate_quality(make_documents_df(spark, rows)), "doc_id")
    assert {i for i, row in actual.items() if not row["kept"]} == {500, 501, 502}
    assert "symbols" in actual[500]["failed_rules"]
    assert actual[501]["failed_rules"] == ["capitals"]


def test_sketches_are_mergeable_and_estimate_quartiles(spark):
    rows = [(i, f"{random_text(i, 20)} {'#' * i}") for i in range(200)]
    metrics_df = compute_quality_metrics(make_documents_df(spark, rows))
    partial_sketches = [
        build_metric_sketch(metrics_df.where(col("doc_id") % 2 == parity))
        for parity in (0, 1)
    ]
    merged_df = merge_sketches(partial_sketches[0].union(partial_sketches[1]))
    assert_same_rows(merged_df, build_metric_sketch(metrics_df))
    q1, q3 = np.quantile(np.arange(200) / 21, [0.25, 0.75])
    upper_fence = fit_fences(merged_df, fence_width=1.0).first().fences.symbols.high
    assert upper_fence == pytest.approx(2 * q3 - q1, rel=0.02)


def test_empty_corpus_returns_no_rows(spark):
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []


def test_report_keeps_high_quality_and_drops_low_quality_documents(
    spark, larger_folder
):
    actual = collect_by_key(queries.quality_verdicts(spark, larger_folder), "doc_id")
    for row in table_rows(larger_folder, "documents"):
        assert (
            brute_force(row["doc_id"], row["text"]).items()
            <= actual[row["doc_id"]].items()
        )
    labels = table_rows(larger_folder, "labels")
    low_quality, high_quality = (
        [actual[row["doc_id"]] for row in labels if row["quality"] == q] for q in (0, 1)
    )
    assert (
        np.mean([row["kept"] for row in high_quality if not row["base_failed"]]) > 0.98
    )
    assert np.mean([row["kept"] for row in low_quality]) < 0.05
