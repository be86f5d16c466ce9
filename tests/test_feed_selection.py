"""Tests for feed scoring, digests and seen-link state. All entries and links are synthetic."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfproof import FeedPolicy
from shelfproof.operators.keywords import KeywordDictionary
from shelfproof.plans.feeds import digest, jobs, queries
from shelfproof.plans.feeds.selection import FeedMonitor
from shelfproof.sinks.documents import list_document_parts
from shelfproof.sources.tables import read_table
from shelfproof.storage import Folder
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_sql_to_rows,
    utc,
    write_tables,
)

MONDAY = utc("2025-09-01T08:00")
NEXT_MONDAY = utc("2025-09-08T08:00")
SOURCES = [
    (1, "dependances", "Releases", "feed:1"),
    (2, "recherche", "Papers", "feed:2"),
    (3, "ecosysteme", "Blog", "feed:3"),
]
TERMS = [
    (1, "stock ledger", 6),
    (2, "ledger", 3),
    (3, "harvest", 3),
    (4, "karaoke", -3),
]


def write_feed_tables(folder, *entries):
    rows = [(entry_id, *entry) for entry_id, entry in enumerate(entries)]
    return write_tables(
        folder, feed_sources=SOURCES, feed_terms=TERMS, feed_entries=rows
    )


def read_digest_text(spark, folder, day):
    parts = list_document_parts(Folder(spark, folder), day)
    return "".join(Path(part.path).read_text(encoding="utf-8") for part in parts)


def test_feed_collect_filters_and_deduplicates_entries(spark, tmp_path):
    folder = write_feed_tables(
        tmp_path,
        (1, MONDAY, "karaoke", "any release"),
        (2, MONDAY, "Harvest", "too weak for research, then kept from a blog"),
        (3, MONDAY, "Harvest", "too weak for research, then kept from a blog"),
        (
            2,
            MONDAY,
            "Stock LEDGER at the karaoke",
            "a bad word does not outweigh the topic",
        ),
        (3, MONDAY, "A poem", "no term"),
        (
            3,
            MONDAY,
            "Late",
            "term beyond the excerpt",
            None,
            None,
            "x " * 200 + "harvest",
        ),
        (
            3,
            MONDAY,
            "Late",
            "term after long markup",
            None,
            None,
            "<br>" * 50_000 + "harvest",
        ),
        (1, MONDAY, "Old", "stale", utc("2025-08-25T07:59")),
        (1, NEXT_MONDAY, "Again", "any release"),
    )
    assert sorted(collect_by_key(queries.feed_collect(spark, folder), "entry_id")) == [
        0,
        2,
        3,
        6,
    ]


def test_large_dictionary_matches_inline_dictionary(
    spark, like_a_cluster, awkward_folder
):
    labels_df, terms_df = (
        read_table(spark, awkward_folder, t) for t in ("feed_labels", "feed_terms")
    )
    terms_df = terms_df.union(
        spark.sql("SELECT 1L, '', 1 UNION ALL SELECT 2L, '🍷', 2")
    )
    large_dictionary = KeywordDictionary(terms_df, inline_terms=3, block_characters=20)
    assert not large_dictionary.is_inline
    text_col = col("summary")
    assert_same_rows(
        large_dictionary.match(labels_df, text_col),
        KeywordDictionary(terms_df).match(labels_df, text_col),
    )


def test_digests_are_rendered_and_overwritten_on_rerun(spark, tmp_path):
    folder = write_feed_tables(
        tmp_path / "in",
        (
            3,
            MONDAY,
            "Ledger",
            "https://blog.example/1",
            utc("2025-08-30"),
            None,
            "<p>Harvest</p>",
        ),
        (1, MONDAY, None, "https://code.example/2", None, None, "Bug fixes"),
        (3, NEXT_MONDAY, "A poem", "https://blog.example/3"),
    )
    jobs.run_digests(spark, folder, tmp_path / "out")
    assert read_digest_text(spark, tmp_path / "out", "2025-09-01").split("\n\n") == [
        "# Nouveautés du 01/09/2025",
        "Sur 7 jours, **2** à lire. "
        "Score minimal : aucun (dependances) / 6 (recherche) / 3 (autres).",
        "## dependances",
        "### [(sans titre)](https://code.example/2)",
        "*Releases · date inconnue · pertinence 0*",
        "Bug fixes",
        "## ecosysteme",
        "### [Ledger](https://blog.example/1)",
        "*Blog · 30/08/2025 · pertinence 6*\n*Termes déclencheurs : ledger, harvest*",
        "Harvest",
        *digest.FOOTER.split("\n\n"),
        "",
    ]
    assert digest.NO_ENTRIES_MESSAGE in read_digest_text(
        spark, tmp_path / "out", "2025-09-08"
    )

    jobs.run_digests(spark, folder, tmp_path / "out", FeedPolicy(window_days=1))
    rerun_text = read_digest_text(spark, tmp_path / "out", "2025-09-01")
    assert "**1**" in rerun_text
    assert "blog.example" not in rerun_text


def test_digest_preserves_block_order_across_part_files(
    spark, like_a_cluster, awkward_folder, tmp_path
):
    jobs.run_digests(spark, awkward_folder, tmp_path)
    days = ["2025-10-27", "2025-11-03"]
    assert sum(
        len(list_document_parts(Folder(spark, tmp_path), day)) for day in days
    ) > len(days)
    text = "".join(read_digest_text(spark, tmp_path, day) for day in days)
    blocks = run_sql_to_rows(awkward_folder, "feed_digest_markdown")
    blocks.sort(key=lambda block: text.index(block["markdown"]))
    for run_at in {block["run_at"] for block in blocks}:
        block_numbers = [
            block["block_no"] for block in blocks if block["run_at"] == run_at
        ]
        assert block_numbers == sorted(block_numbers)


def test_seen_links_start_empty_and_persist_across_runs(spark, tmp_path):
    def run_merge(**options):
        delivery = jobs.run_seen_links_merge(
            spark, folder, tmp_path / "state", **options
        )
        return {
            row["link"]: row["is_new"]
            for row in collect_rows(delivery.read("seen_links"))
        }

    folder = write_feed_tables(
        tmp_path / "in", (1, MONDAY, "", "a"), (1, MONDAY, "", "z")
    )
    assert run_merge() == {"a": True, "z": True}
    write_tables(folder, feed_entries=[(9, 1, NEXT_MONDAY, "", "b")])
    assert run_merge(limit=2) == {"b": True, "z": False}


def test_evicted_link_is_not_reported_as_new_again(spark, tmp_path):
    def run_merge():
        delivery = jobs.run_seen_links_merge(spark, folder, tmp_path / "state", limit=2)
        return {
            row["link"]: row["is_new"]
            for row in collect_rows(delivery.read("seen_links"))
        }

    folder = write_feed_tables(
        tmp_path / "in", *((1, MONDAY, "", link) for link in "abcxyz")
    )
    write_tables(folder, seen_links=[(link, utc("2025-01-01")) for link in "xyz"])
    assert run_merge() == {"c": True, "b": True}
    assert run_merge() == {"c": False, "b": False}
    next_entries = [(10 + i, 1, NEXT_MONDAY, "", link) for i, link in enumerate("adz")]
    write_tables(folder, feed_entries=next_entries)
    assert run_merge() == {"d": True, "c": False}


def test_summary_length_limits_scored_text(spark, tmp_path):
    folder = write_feed_tables(
        tmp_path,
        (3, MONDAY, "", "split by the cut", None, None, "a <b>fine</b> harvest"),
        (3, MONDAY, None, "jargon beyond it", None, None, "ledger and karaoke"),
        (1, MONDAY, "", "always kept", None, None, "ledger for the harvest karaoke"),
        (3, MONDAY, "", "short", None, None, "harvest"),
        (9, MONDAY, "", "unknown source", None, None, "a fine harvest"),
    )
    entries_df = read_table(spark, folder, "feed_entries")
    default_monitor, short_monitor = (
        FeedMonitor.read(spark, folder, FeedPolicy(summary_length=n)) for n in (400, 10)
    )
    assert sorted(
        collect_by_key(default_monitor.new_entries(entries_df), "entry_id")
    ) == [0, 2, 3]
    assert sorted(
        collect_by_key(short_monitor.new_entries(entries_df), "entry_id")
    ) == [1, 2, 3]
    assert default_monitor.truncation_effects(entries_df).isEmpty()
    assert sorted(short_monitor.truncation_effects(entries_df).collect()) == [
        (0, "ecosysteme", ["harvest"], 0, 3, "lost"),
        (1, "ecosysteme", ["karaoke"], 3, 0, "let_in"),
        (2, "dependances", ["harvest", "karaoke"], 3, 3, "none"),
    ]


@pytest.mark.parametrize("tables", ["larger_folder", "sample_folder", "awkward_folder"])
def test_fitted_weights_approach_minimum_log_loss(spark, request, tables):
    folder = request.getfixturevalue(tables)
    terms = collect_rows(queries.feed_term_weights_fit(spark, folder))
    labels = run_sql_to_rows(folder, "scored_labels")
    design_matrix = np.array(
        [[1.0, *(t["term"] in label["text"] for t in terms)] for label in labels]
    )
    targets = np.array([label["relevant"] for label in labels])
    weights = np.array(
        [terms[0]["intercept"], *(term["fitted_weight"] for term in terms)]
    )

    assert [term["matches"] for term in terms] == design_matrix.sum(axis=0)[1:].tolist()
    assert all(term["fitted_weight"] == 0 for term in terms if not term["matches"])
    min_loss = brute_force.min_log_loss(design_matrix, targets)
    assert brute_force.log_loss(design_matrix, targets, weights) < min_loss + 0.02


@pytest.mark.parametrize("count", [0, 600])
def test_weights_are_finite_for_empty_or_single_class_labels(spark, tmp_path, count):
    labels = [
        (key, "recherche", "ledger" if key % 2 else "", None, True)
        for key in range(count)
    ]
    folder = write_tables(tmp_path, feed_terms=TERMS, feed_labels=labels)
    terms = collect_rows(queries.feed_term_weights_fit(spark, folder))
    assert len(terms) == len(TERMS)
    assert np.isfinite(
        [[term["fitted_weight"], term["intercept"]] for term in terms]
    ).all()
