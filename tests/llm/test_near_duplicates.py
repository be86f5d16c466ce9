from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col

from shelfproof.llm import near_duplicates, queries
from shelfproof.llm.components import connected_components
from shelfproof.llm.corpus import select_key_and_text
from shelfproof.llm.joins import with_texts
from shelfproof.llm.minhash import MinHasher, SimilarityConfig
from shelfproof.llm.near_duplicates import find_near_duplicate_groups
from shelfproof.llm.overlap_bounds import within_reach
from shelfproof.operators.reuse import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    lower_ascii,
    make_edge_case_documents_df,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, collect_by_key, table_rows

STRICT_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85)


def brute_force(rows, similarity):
    def build_shingles(text):
        words = split_words(lower_ascii(text))
        size = similarity.shingle_words
        return {
            tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
        } - {()}

    shingle_sets = [(row[0], build_shingles(row[1])) for row in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    threshold = Fraction(str(similarity.threshold))
    for (a, x), (b, y) in combinations(
        [pair for pair in shingle_sets if pair[0] is not None], 2
    ):
        overlap = len(x & y)
        if overlap and overlap >= threshold * (len(x) + len(y) - overlap):
            groups.update(dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b]))
    return [
        {"doc_id": i, "n_shingles": len(shingles), "component_id": min(groups[i])}
        | {"kept": min(groups[i]) == i}
        for i, shingles in shingle_sets
    ]


def test_similarity_threshold_is_inclusive(spark):
    words = random_text(1, 22).split()
    rows = [
        (1, " ".join(words)),
        (2, "\n".join(words[:19]).upper()),
        (3, " ".join(words[4:])),
    ]
    rows += [(4, "a b"), (5, "A\tB"), (6, "b a"), (7, "a")]
    actual = collect_by_key(
        find_near_duplicate_groups(make_documents_df(spark, rows), STRICT_SIMILARITY),
        "doc_id",
    )
    assert [actual[i]["n_shingles"] for i in range(1, 8)] == [20, 17, 16, 1, 1, 1, 1]
    assert [actual[i]["component_id"] for i in range(1, 8)] == [1, 1, 3, 4, 4, 6, 7]


def test_edge_cases_and_long_chain_match_brute_force(spark):
    words = random_text(2, 400).split()
    chain = [((7 * i) % 30, " ".join(words[8 * i : 8 * i + 120])) for i in range(30)]
    rows = [
        *chain,
        (50, random_text(908, 50)),
        (51, random_text(907, 70)),
        (52, random_text(909, 60)),
        (53, ""),
    ]
    expected = brute_force([*rows, *EDGE_CASE_ROWS], SimilarityConfig())
    assert {row["component_id"] for row in expected[:30]} == {0}
    assert_same_rows(
        find_near_duplicate_groups(make_edge_case_documents_df(spark, rows)).drop(
            "version"
        ),
        expected,
    )


def test_multi_block_buckets_match_brute_force(spark, like_a_cluster):
    """Cover clusters that share buckets but fall below the threshold, plus many exact duplicates."""
    base_texts = [
        replace_random_words(random_text(3, 150), 4, seed) for seed in range(25)
    ]
    rows = [
        (i, replace_random_words(base_texts[i % 25], 1 + i % 4, seed=100 + i))
        for i in range(150)
    ]
    rows += [(1000 + i, random_text(4, 40)) for i in range(100)]
    expected = brute_force(rows, STRICT_SIMILARITY)
    assert 20 < sum(row["kept"] for row in expected) < 140
    actual_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), STRICT_SIMILARITY, block_documents=6
    )
    assert_same_rows(actual_df.drop("version"), expected)


def test_boilerplate_bucket_is_pruned_without_losing_matches(spark, monkeypatch):
    """With a single band, near-duplicates can only be matched within the oversized bucket."""
    similarity = SimilarityConfig(3, 0.85, miss_probability=0.2, band_rows=1, batches=1)
    rows = [
        (i, f"{random_text(6, 150)} {random_text(1000 + i, 30)}") for i in range(200)
    ]
    rows += [(500 + i, f"{text} more") for i, text in rows[:20]]
    row_counts = []

    def spy_within_reach(members_df, *args):
        pruned_df = within_reach(members_df, *args)
        row_counts.extend([members_df.count(), pruned_df.count()])
        return pruned_df

    monkeypatch.setattr(near_duplicates, "within_reach", spy_within_reach)
    actual_df = find_near_duplicate_groups(
        make_documents_df(spark, rows), similarity, block_documents=3
    )
    assert_same_rows(actual_df.drop("version"), brute_force(rows, similarity))
    assert similarity.bands == 1 and row_counts[0] > 100 and 0 < row_counts[1] <= 40


def test_overlap_bound_keeps_pair_exactly_at_threshold(spark):
    """Each text has 34 shared shingles plus the listed number of unique shingles."""
    unique_counts_by_bucket = {0: [3, 3, 4], 1: [0, 6, 7]}
    rows = [
        (10 * bucket + i, bucket, 34 + n_unique, 34 + min(unique_counts))
        for bucket, unique_counts in unique_counts_by_bucket.items()
        for i, n_unique in enumerate(unique_counts)
    ]
    texts = [
        (i, f"{random_text(7, 36)} {random_text(100 + i, size - 34)}")
        for i, _, size, _ in rows
    ]
    corpus_df = select_key_and_text(make_documents_df(spark, texts))
    members_df = (
        create_literal_df(
            spark, rows, "doc_id long, bucket long, n_shingles long, smallest long"
        )
        .join(corpus_df.drop("text"), "doc_id")
        .withColumn("component_id", col("doc_id"))
    )
    candidates_df = within_reach(members_df, corpus_df, MinHasher(STRICT_SIMILARITY))
    assert sorted(row.doc_id for row in candidates_df.collect()) == [0, 1, 10, 11]


def test_duplicate_rows_are_fetched_once_for_verification(spark, monkeypatch):
    rows = [(1, random_text(8, 40))] * 500 + [(2, f"{random_text(8, 40)} more")]
    fetched_dfs = []

    def spy_with_texts(keys_df, corpus_df):
        fetched_dfs.append(with_texts(keys_df, corpus_df))
        return fetched_dfs[-1]

    monkeypatch.setattr(near_duplicates, "with_texts", spy_with_texts)
    actual = find_near_duplicate_groups(
        make_documents_df(spark, rows), STRICT_SIMILARITY
    ).collect()
    assert [row.component_id for row in actual] == [1] * 501
    assert sorted(
        row.doc_id for texts_df in fetched_dfs for row in texts_df.collect()
    ) == [1, 2]


def test_empty_corpus_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_agreement_bound_matches_beta_posterior():
    similarity = SimilarityConfig(threshold=0.8, miss_probability=1e-3)
    grid = np.linspace(0, 1, 200_001)

    def match_probability(agreements):
        density = grid**agreements * (1 - grid) ** (64 - agreements)
        return density[grid >= 0.8 + 0.2 / 256].sum() / density.sum()

    bound = similarity.fewest_agreements(64)
    assert match_probability(bound - 1) < 1e-3 <= match_probability(bound)


def test_signatures_prune_dissimilar_pairs_and_keep_similar_pairs():
    hasher = MinHasher(STRICT_SIMILARITY)
    text = random_text(5, 300)
    variants = [
        replace_random_words(text, edits, seed)
        for edits in (8, 40)
        for seed in range(50)
    ]
    _, signatures = hasher.sign(hasher.shingle_sets(pa.array([text, *variants])))
    candidate_pairs = hasher.plausible(
        signatures, np.array([(0, i) for i in range(1, 101)])
    )
    assert list(candidate_pairs[:, 1]) == list(range(1, 51))


def test_connected_components_of_path_and_star_graphs(spark):
    path = np.random.default_rng(0).permutation(40).tolist()
    edges = [*zip(path, path[1:]), *((500, i) for i in range(100, 200)), (900, 900)]
    actual = connected_components(
        create_literal_df(spark, edges, "left long, right long")
    ).collect()
    expected = [(i, 0) for i in range(1, 40)] + [
        (i, 100) for i in [*range(101, 200), 500]
    ]
    assert sorted(map(tuple, actual)) == expected


def test_report_matches_brute_force_on_generated_documents(spark, larger_folder):
    rows = [
        (row["doc_id"], row["text"]) for row in table_rows(larger_folder, "documents")
    ]
    assert_same_rows(
        queries.near_duplicates(spark, larger_folder),
        brute_force(rows, STRICT_SIMILARITY),
    )
