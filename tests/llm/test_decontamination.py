import math
import re
import string
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, lit, regexp_extract_all, translate

from shelfproof.llm import decontamination, queries
from shelfproof.llm.decontamination import find_contamination
from shelfproof.operators.reuse import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    lower_ascii,
    make_edge_case_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, evaluate, get_executed_plan

QUESTION = random_text(1, 30)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, " ".join(QUESTION.split()[5:17])),
    (3, "Été, two?"),
    (4, "solo"),
    (5, "five words in a row"),
    (6, None),
    (7, "?!"),
    (None, random_text(2, 12)),
]
ROWS = [
    (
        1,
        f"{random_text(11, 8)} {QUESTION.upper().replace(' ', ' - ')} {random_text(12, 8)}",
    ),
    (2, " ".join(QUESTION.split()[:9])),
    (3, " ".join(QUESTION.split()[20:])),
    (4, "été two, and ÉTÉ two, but only Été TWO"),
    (5, "Solo"),
    (6, "five words in a row five words in a row; five words in a"),
    (7, random_text(2, 12)),
    (8, replace_random_words(QUESTION, 3, seed=1)),
]


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_literal_df(spark, items, "item_id long, text string")
    )


def brute_force(rows, items, shingle_words=4, containment="1"):
    def tokenize(text):
        return re.findall(decontamination.WORD_PATTERN, lower_ascii(text))

    def is_match(window, candidate):
        width = min(shingle_words, len(window))
        offsets = range(len(window) - width + 1)
        n_matching = sum(
            window[i : i + width] == candidate[i : i + width] for i in offsets
        )
        return n_matching >= math.ceil(Fraction(containment) * len(offsets))

    item_words = [(item_id, tokenize(text)) for item_id, text in items]
    windows = [
        (i, w[s : s + 10])
        for i, w in item_words
        if w
        for s in range(max(len(w) - 9, 1))
    ]
    for doc_id, text in {row[:2] for row in rows}:
        words = tokenize(text)
        hits = {
            (item_id, start, start + len(window))
            for item_id, window in windows
            if set(window) & set(words)
            for start in range(len(words) - len(window) + 1)
            if is_match(window, words[start : start + len(window)])
        }
        yield {
            "doc_id": doc_id,
            "n_words": len(words),
            "hits": [
                {"start": start, "end": end}
                for start, end in sorted({hit[1:] for hit in hits})
            ],
            "item_ids": sorted({hit[0] for hit in hits} - {None}),
            "n_hit": len(
                {position for _, start, end in hits for position in range(start, end)}
            ),
        }


def test_tokenizer_lowercases_and_splits_on_ascii_only(spark):
    # Deliberately malformed UTF-8 sequences.
    invalid_utf8 = [
        b"A\x80\xbfB \xc0\x80\xf5\xffC",
        b"END\xc3",
        b"END\xe2\x82",
        b"A\xed\xa0\x80 B",
    ]
    valid_texts = [
        f"Ab{chr(code)}Iz"
        for code in [*range(0x180), 0x212A, 0xFFFF, 0x1F600, 0x10FFFF]
    ]
    rows = [
        (raw,)
        for raw in [
            None,
            b"",
            *invalid_utf8,
            *map(str.encode, [*valid_texts, "ΟΔΟΣ ÉTÉ"]),
        ]
    ]
    text = col("raw").cast("string")
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    reference_expr = regexp_extract_all(
        lowercased, lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0
    )
    words = evaluate(spark, decontamination._split_words(text), "raw binary", rows)
    assert words == evaluate(spark, reference_expr, "raw binary", rows)


def test_word_pattern_has_no_character_ranges():
    assert "-" not in decontamination.WORD_PATTERN


def test_hits_match_hand_computed_values(spark):
    rows_by_id = collect_by_key(
        find_contamination(
            make_documents_df(spark, ROWS), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ),
        "doc_id",
    )
    assert [rows_by_id[i]["n_hit"] for i in range(1, 8)] == [30, 0, 10, 2, 1, 10, 12]
    assert [rows_by_id[i]["item_ids"] for i in (1, 2, 3, 7)] == [[9, 10], [], [10], []]


def test_edge_cases_match_brute_force_without_python_udfs(spark):
    result_df = find_contamination(
        make_edge_case_documents_df(spark, ROWS),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
    ).drop("version")
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", get_executed_plan(result_df)
    )
    assert_same_rows(
        result_df, list(brute_force([*ROWS, *EDGE_CASE_ROWS], BENCHMARK_ITEMS))
    )


@pytest.mark.parametrize("containment", ["1", "0.7"])
def test_handles_benchmark_too_large_to_broadcast(
    spark, like_a_cluster, monkeypatch, containment
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 0)
    rows = [*ROWS, *EDGE_CASE_ROWS[:5]]
    result_df = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        10,
        2,
        float(containment),
    )
    assert_same_rows(
        result_df.drop("version"),
        list(brute_force(rows, BENCHMARK_ITEMS, 2, containment)),
    )


def test_tokenizes_once_and_materializes_only_matches(spark, tmp_path):
    folder = str(tmp_path / "texts")
    make_documents_df(
        spark, [(1, QUESTION), (2, random_text(3, 5_000)), (3, None)]
    ).write.parquet(folder)
    result_df = find_contamination(
        spark.read.parquet(folder), make_benchmark_df(spark, BENCHMARK_ITEMS[:1])
    )
    assert not any(folder in file for file in result_df.inputFiles())
    materialized_df = spark.read.option("mergeSchema", True).parquet(
        *result_df.inputFiles()
    )
    counts_df = (
        materialized_df.groupBy("doc_id")
        .agg(count("position"), count("context"))
        .dropna()
    )
    assert sorted(map(tuple, counts_df.collect())) == [
        (1, 27, 27),
        (2, 1, 0),
        (3, 1, 0),
    ]


def test_finds_partial_matches_of_common_passage_with_edge_cases(spark, like_a_cluster):
    passage_rows = [
        (
            100 + i,
            f"{random_text(100 + i, i)} {replace_random_words(QUESTION, i % 4, i)}",
        )
        for i in range(40)
    ]
    rows = [*passage_rows, *EDGE_CASE_ROWS[:-2]]
    result_df = find_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        10,
        2,
        0.7,
    )
    assert_same_rows(
        result_df.drop("version"), list(brute_force(rows, BENCHMARK_ITEMS, 2, "0.7"))
    )


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    uncontaminated_rows = find_contamination(
        make_documents_df(spark, ROWS), make_benchmark_df(spark, [])
    ).collect()
    assert [row.n_hit for row in uncontaminated_rows] == [0] * len(ROWS)


def test_report_matches_reference_sql(spark, sample_folder):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(
                str(Path(sample_folder, f"{table}.parquet"))
            ).create_view(table)
        expected = pa.table(connection.sql(queries.BENCHMARK_OVERLAP_SQL)).to_pylist()
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, sample_folder), expected)
