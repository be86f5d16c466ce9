import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfproof.llm.queries import PACKING_TOKENIZER, get_tokenizer_path
from shelfproof.operators.reuse import create_literal_df
from shelfproof.sinks.deliveries import get_current_delivery
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    make_edge_case_documents_df,
    random_text,
)
from tests.support import assert_same_rows, collect_rows

QUESTION = random_text(50, 14)
# The email address is synthetic test data.
ROWS = [
    (1, random_text(1, 100)),
    (2, replace_random_words(random_text(1, 100), 1, seed=0)),
    (3, "too short"),
    (4, f"{random_text(4, 40)} {QUESTION}"),
    (5, f"{random_text(5, 40)} ann@example.org"),
    (6, random_text(6, 40).upper()),
    (7, random_text(6, 40)),
    *((10 + i, random_text(10 + i, 50)) for i in range(10)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    make_documents_df(spark, ROWS).write.parquet(str(path / "documents.parquet"))
    benchmark_df = create_literal_df(
        spark, [(1, QUESTION)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_each_stage_consumes_previous_stage_output(
    spark, folder, tmp_path, monkeypatch
):
    """Document 7 is kept because its uppercase duplicate is filtered out before deduplication."""
    expected = [ROWS[0], (5, f"{random_text(5, 40)} <EMAIL>"), *ROWS[6:]]
    monkeypatch.setattr("sys.argv", ["corpus_pipeline.py", folder, str(tmp_path)])
    corpus_pipeline.main()
    delivery = get_current_delivery(spark, tmp_path)
    sequences = {
        row.sequence_id: row.ids for row in delivery.read("sequences").collect()
    }
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    texts = []
    for segment in delivery.read("layout").collect():
        token_ids = np.frombuffer(sequences[segment.sequence_id], "<u4")[
            segment.offset :
        ][: segment.length]
        texts.append((segment.doc_id, tokenizer.decode(token_ids[:-1].tolist())))
    assert sorted(texts) == expected


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("quality_rules", [0, 1, 2, 3, 10, 11, 13]),
        ("near_dedup", [6]),
        ("decontamination", []),
        ("personal_data", []),
    ],
)
def test_stages_preserve_all_columns_of_edge_case_rows(spark, folder, stage, dropped):
    corpus_df = make_edge_case_documents_df(spark)
    expected = [
        row for index, row in enumerate(collect_rows(corpus_df)) if index not in dropped
    ]
    assert_same_rows(
        dict(corpus_pipeline.STAGES)[stage](spark, corpus_df, folder), expected
    )


def test_all_edge_case_rows_are_packed(spark, folder):
    packed_df = corpus_pipeline.pack_sequences(
        spark, make_edge_case_documents_df(spark), folder
    )
    assert packed_df.filter("piece = 0").count() == len(EDGE_CASE_ROWS)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_corpus_returns_no_rows(spark, folder, stage):
    assert stage(spark, make_documents_df(spark, []), folder).collect() == []
