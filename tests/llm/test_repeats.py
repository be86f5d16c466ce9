import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfproof.llm import queries, repeats
from shelfproof.llm.repeats import remove_repeats
from shelfproof.llm.suffix_index import SuffixIndex
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    random_text,
    sha256,
)
from tests.support import assert_same_rows, collect_by_key, table_rows
from tests.test_resilience import losing_shuffle_output


def brute_force(rows, size):
    texts = [(row[1] or "").encode() for row in rows]
    counts = Counter(
        text[i : i + size] for text in texts for i in range(len(text) - size + 1)
    )
    for (doc_id, *_), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if counts[text[i : i + size]] > 1:
                removal_mask[i : i + size] = b"x" * size
        yield {
            "doc_id": doc_id,
            "n_bytes": len(text),
            "removed": [
                {"start": m.start(), "end": m.end()}
                for m in re.finditer(b"x+", removal_mask)
            ],
            "kept": bytes(
                byte for byte, is_removed in zip(text, removal_mask) if not is_removed
            ),
        }


@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=6, max_size=200), st.integers(1, 9)
)
def test_index_marks_exactly_the_repeated_suffixes(values, batch_size):
    text = np.array(values, np.uint8)
    positions = np.arange(len(values) - 4)
    index = SuffixIndex(text, depth=5)
    batches = np.array_split(positions, range(batch_size, len(positions), batch_size))
    for batch in batches:
        index.add(batch)

    counts = Counter(bytes(text[p : p + 5]) for p in positions)
    expected = [counts[bytes(text[p : p + 5])] > 1 for p in positions]
    assert list(index.repeated[positions]) == expected
    assert sum(
        2**k for k, level in enumerate(index.levels) if level is not None
    ) == len(batches)
    for level in (level for level in index.levels if level is not None):
        prefixes = [bytes(text[p : p + 5]) for p in level]
        assert prefixes == sorted(set(prefixes))


def test_removed_passages_are_at_least_200_bytes_and_never_span_documents(spark):
    passage = random_text(1, 100)
    texts = [
        f"A{passage[:200]}B",
        f"C{passage[:200]}D",
        f"E{passage[300:499]}",
        passage[300:499],
    ]
    texts += [
        "F" + random_text(2, 50)[:150],
        random_text(2, 50)[150:],
        random_text(2, 50),
    ]
    actual = collect_by_key(
        remove_repeats(make_documents_df(spark, enumerate(texts))), "doc_id"
    )
    assert [actual[i]["kept"] for i in (0, 1)] == [b"AB", b"CD"]
    assert actual[0]["removed"] == [{"start": 1, "end": 201}]
    assert not any(actual[i]["removed"] for i in range(2, 7))


@pytest.mark.parametrize("size", [11, 200])
def test_edge_cases_and_small_batches_match_brute_force(spark, like_a_cluster, size):
    rng = random.Random(size)
    source = random_text(3, 900, "abé")
    starts = [rng.randrange(len(source)) for _ in range(60)]
    rows = [
        (i, random_text(i, 9) + source[s : s + rng.randint(5, 330)])
        for i, s in enumerate(starts)
    ]
    rows += [
        (100, "ab" * 101),
        (101, "q" * 200),
        (103, "r" * 201),
        (104, "stu" * 40_000),
    ]
    rows += [(102, random_text(4, 50) + "|" + random_text(4, 50))]
    actual_df = remove_repeats(
        make_edge_case_documents_df(spark, rows),
        size,
        batch_suffixes=97,
        shard_suffixes=900,
    )
    assert_same_rows(actual_df, list(brute_force([*rows, *EDGE_CASE_ROWS], size)))


@pytest.mark.parametrize(("one_in", "noticed"), [(2, True), (1000, False)])
def test_hot_passage_is_split_even_if_sampling_misses_it(
    spark, monkeypatch, one_in, noticed
):
    monkeypatch.setattr(repeats, "_SAMPLE_ONE_IN", one_in)
    rows = [
        (
            i,
            f"{random_text(i + 10, 20)} {random_text(5, 45)} {random_text(-i - 999, 20)}",
        )
        for i in range(400)
    ]
    corpus_df = make_documents_df(spark, rows)
    assert (
        bool(
            len(repeats._find_hot_anchors(repeats.select_key_and_text(corpus_df), 200))
        )
        == noticed
    )
    assert_same_rows(
        remove_repeats(corpus_df, shard_suffixes=500), list(brute_force(rows, 200))
    )


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_report_recovers_from_lost_shuffle_output(spark, like_a_cluster, sample_folder):
    rows = [
        (row["doc_id"], row["text"]) for row in table_rows(sample_folder, "documents")
    ]
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["removed"]),
            "kept_sha256": sha256(row["kept"]),
        }
        for row in brute_force(rows, 200)
    ]
    with losing_shuffle_output(spark):
        assert_same_rows(queries.repeated_passages(spark, sample_folder), expected)
