"""Test that incremental jobs match batch results regardless of batch boundaries or crashes."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from shelfproof import FeedPolicy
from shelfproof.cli import main
from shelfproof.plans.detection.queries import isolation_forest_outliers
from shelfproof.plans.feeds.digest import NO_ENTRIES_MESSAGE
from shelfproof.plans.feeds.queries import feed_parse_documents
from shelfproof.settings import ParameterError
from shelfproof.sinks.documents import list_document_parts
from shelfproof.storage import Folder
from shelfproof.streaming import anomalies, feeds, live_catalog, queries, updates
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_sql_to_rows,
    table_rows,
    utc,
    write_tables,
)


@contextmanager
def crashing_after(written: str):
    """Inject and expect a crash right after the job commits a path ending in `written`."""
    original_rename = Folder.rename

    def rename_then_fail(source, target):
        original_rename(source, target)
        if target.path.endswith(written):
            raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "rename", rename_then_fail)
        with pytest.raises((StreamingQueryException, OSError), match="power cut"):
            yield


@pytest.fixture
def interrupted(spark, tmp_path):
    """Return a runner that feeds a table to a job in three batches, crashing in the second."""

    def run(job, table_name, crash_after, **options):
        tables = make_edge_case_tables()
        rows = tables.pop(table_name)
        folder = write_tables(tmp_path / "in", **tables, **{table_name: rows[0::3]})
        job(spark, folder, tmp_path / "out", **options)
        write_tables(folder, **{table_name: rows[1::3] + rows[:9]})
        with crashing_after(crash_after):
            job(spark, folder, tmp_path / "out", **options)
        write_tables(folder, **{table_name: rows[2::3] + rows[:9]})
        return job(spark, folder, tmp_path / "out", **options)

    return run


def assert_matches_sql_result(df, folder, query_name):
    expected = run_sql_to_rows(folder, query_name)
    assert_same_rows(df.select(*expected[0]), expected)


def test_corrections_match_sql_after_crash(interrupted, awkward_folder):
    tables = interrupted(updates.run_corrections, "erp_updates", "register/batch_id=1")
    assert_matches_sql_result(
        tables.register.read(), awkward_folder, "erp_stream_corrections"
    )
    cleaned = collect_by_key(tables.cleaned.read(), "update_id")
    assert sorted(cleaned) == list(range(300))
    assert (
        sum(row["corrections"] for row in cleaned.values())
        == tables.register.read().count()
    )


def test_quarantine_matches_sql_after_crash(interrupted, awkward_folder):
    tables = interrupted(updates.run_quarantine, "erp_updates", "quarantine/batch_id=1")
    valid_df = tables.sound.read()
    quarantined_df = tables.quarantine.read()
    assert_matches_sql_result(
        valid_df.unionByName(quarantined_df), awkward_folder, "erp_stream_quarantine"
    )
    assert {row["tier"] for row in collect_rows(valid_df)} == {"ok", "alert"}
    assert all(row["reasons"] for row in collect_rows(quarantined_df))


@pytest.mark.parametrize("crash_after", ["suspect_products/batch_id=1", "v000002"])
def test_daily_alerts_match_sql_after_crash(interrupted, awkward_folder, crash_after):
    delivery = interrupted(updates.run_daily_alerts, "erp_updates", crash_after)
    assert_matches_sql_result(
        delivery.read("daily"), awkward_folder, "price_alerts_daily_stream"
    )


@pytest.mark.parametrize("crash_after", ["changes/batch_id=1", "snapshots/v000002"])
def test_upsert_matches_sql_after_crash(interrupted, awkward_folder, crash_after):
    catalog_table = interrupted(
        live_catalog.run_upsert, "erp_updates", crash_after, batches_per_snapshot=2
    )
    assert_matches_sql_result(
        catalog_table.read(), awkward_folder, "catalog_stream_upsert"
    )


def test_multiple_batches_read_shop_once_and_keep_only_ids_in_state(
    spark, tmp_path, monkeypatch
):
    tables = make_edge_case_tables()
    read_shop = updates.read_shop
    calls = []
    folder = write_tables(tmp_path / "in", **tables)
    write_tables(folder, erp_updates=tables["erp_updates"][:50])
    monkeypatch.setattr(
        updates, "read_shop", lambda *args: calls.append(1) or read_shop(*args)
    )
    outputs = updates.run_quarantine(spark, folder, tmp_path / "out", files_per_batch=1)
    assert (outputs.sound.batch_ids(), len(calls)) == ([0, 1], 1)
    state_df = spark.read.format("statestore").load(str(tmp_path / "out/checkpoint"))
    assert state_df.select("key.*").columns == ["update_id"]
    assert "price" not in state_df.schema.simpleString()


def test_new_links_match_sql_after_crash(interrupted, awkward_folder):
    links_table = interrupted(feeds.run_new_links, "feed_entries", "links/batch_id=1")
    links = collect_by_key(links_table.read(), "link")
    assert links.keys() == {
        row["link"] for row in run_sql_to_rows(awkward_folder, "feed_collect")
    }
    entries_by_id = collect_by_key(
        run_sql_to_rows(awkward_folder, "judged_entries"), "entry_id"
    )
    for row in links.values():
        entry = entries_by_id[row["entry_id"]]
        assert row.items() <= entry.items()
        assert not (entry["too_old"] or entry["low_score"])


def test_forest_scoring_matches_single_run_after_crash(
    spark, interrupted, awkward_folder
):
    scores = collect_rows(
        interrupted(anomalies.run_scoring, "erp_updates", "scores/batch_id=1").read()
    )
    assert_same_rows(scores, queries.forest_stream_scoring(spark, awkward_folder))
    scorable_ids = {
        row["update_id"]
        for row in run_sql_to_rows(awkward_folder, "enriched_versions")
        if None not in (row["sku"], row["price"]) and (row["purchase_price"] or 0) > 0
    }
    assert collect_by_key(scores, "update_id").keys() == scorable_ids - {None}
    assert len({row["threshold"] for row in scores}) == 1


def test_noop_update_gets_same_score_as_its_product(spark, tmp_path):
    tables = make_edge_case_tables()
    now = utc("2025-11-01")
    tables["erp_updates"] = [
        (row[0], row[0], now, now, *row[1:]) for row in tables["erp_products"]
    ]
    folder = write_tables(tmp_path, **tables)
    scored_df = queries.forest_stream_scoring(spark, folder).drop(
        "update_id", "threshold"
    )
    assert_same_rows(scored_df, isolation_forest_outliers(spark, folder))


def test_forest_scoring_returns_no_rows_without_products(spark, tmp_path):
    folder = write_tables(tmp_path, **{**make_edge_case_tables(), "erp_products": []})
    assert collect_rows(queries.forest_stream_scoring(spark, folder)) == []


def test_feed_digest_matches_sql_over_parsed_pages(spark, larger_folder, tmp_path):
    parsed = collect_rows(
        feed_parse_documents(spark, larger_folder).orderBy("document_id", "entry_no")
    )
    static_tables = ("feed_sources", "feed_terms", "seen_links")
    folder = write_tables(
        tmp_path,
        feed_entries=[
            {**entry, "entry_id": entry_id} for entry_id, entry in enumerate(parsed)
        ],
        **{name: table_rows(larger_folder, name) for name in static_tables},
    )
    entries_by_id = collect_by_key(
        run_sql_to_rows(folder, "judged_entries"), "entry_id"
    )
    expected = [
        entries_by_id[row["entry_id"]]
        for row in run_sql_to_rows(folder, "feed_collect")
    ]
    digest_df = queries.feed_digest_run(spark, larger_folder)
    assert len(expected) > 100
    assert_same_rows(
        digest_df, [{name: row[name] for name in digest_df.columns} for row in expected]
    )


def test_feed_digest_handles_empty_input(spark, empty_folder):
    assert collect_rows(queries.feed_digest_run(spark, empty_folder)) == []


class TestDigestJob:
    """Test the digest job on three weekly batches of synthetic feed pages."""

    FEEDS = {
        "feed_sources": [
            (1, "recherche", "Papers", "feed:1"),
            (2, "ecosysteme", "Blog", "feed:2"),
        ],
        "feed_terms": [(1, "ledger", 3), (2, "audit", 6)],
    }

    @staticmethod
    def page(document_id, source_id, day, *items):
        pub_date = "<pubDate>30 Nov 2025 12:00 GMT</pubDate>"
        item_tags = (
            f"<item><title>{title}</title><link>{link}</link>{pub_date}</item>"
            for link, title in items
        )
        return (
            document_id,
            source_id,
            utc(day),
            f"<rss><channel>{''.join(item_tags)}</channel></rss>",
        )

    @pytest.fixture
    def weeks(self):
        return [
            [
                self.page(
                    1,
                    1,
                    "2025-12-01",
                    ("a", "audit"),
                    ("b", "ledger"),
                    ("a", "audit 2"),
                ),
                self.page(2, 9, "2025-12-01", ("unknown source", "audit")),
                (3, 2, utc("2025-12-01"), None),
            ],
            [self.page(4, 2, "2025-12-07", ("a", "audit"), ("b", "ledger"))],
            [
                self.page(5, 2, "2025-12-14", ("stale", "audit")),
                (6, 1, utc("2025-12-14"), "<rss>"),
            ],
        ]

    @staticmethod
    def text(archive, day):
        parts = list_document_parts(archive.digests, day)
        return "".join(Path(part.path).read_text(encoding="utf-8") for part in parts)

    def test_incremental_runs_with_crash_match_single_run(self, spark, tmp_path, weeks):
        folder = write_tables(tmp_path / "in", **self.FEEDS)
        output_dir = tmp_path / "out"
        feeds.run_digest(
            spark, write_tables(folder, feed_documents=weeks[0]), output_dir
        )
        with crashing_after("entries/batch_id=1"):
            feeds.run_digest(
                spark, write_tables(folder, feed_documents=weeks[1]), output_dir
            )
        archive = feeds.run_digest(
            spark, write_tables(folder, feed_documents=weeks[2]), output_dir
        )

        single_run_df = queries.feed_digest_run(spark, folder)
        assert_same_rows(
            archive.entries.read().select(*single_run_df.columns), single_run_df
        )
        assert sorted(
            single_run_df.select("link", "title", "source_name", "terms").collect()
        ) == [
            ("a", "audit", "Papers", ["audit"]),
            ("b", "ledger", "Blog", ["ledger"]),
        ]
        assert "[audit](a)" in self.text(archive, "2025-12-01")
        assert self.text(archive, "2025-12-07").count("###") == 1
        assert NO_ENTRIES_MESSAGE in self.text(archive, "2025-12-14")
        failed_pages_df = archive.pages.read().filter(col("reason").isNotNull())
        assert dict(failed_pages_df.select("document_id", "status").collect()) == {
            3: "unreachable",
            6: "unreadable",
        }

    def test_output_is_independent_of_arrival_order_batching_and_crashes(
        self, spark, tmp_path, weeks
    ):
        folder = write_tables(tmp_path / "in", **self.FEEDS)
        seen_files = set()
        duplicate_link_page = self.page(7, 2, "2025-12-01", ("a", "ledger"))
        for minute, pages in enumerate([weeks[1], [duplicate_link_page], weeks[0]]):
            write_tables(folder, feed_documents=pages)
            (new_file,) = (
                set(Path(folder, "feed_documents.parquet").iterdir()) - seen_files
            )
            os.utime(new_file, (0, new_file.stat().st_mtime - 3600 + 60 * minute))
            seen_files.add(new_file)

        def run_and_collect(output_name, **options):
            archive = feeds.run_digest(spark, folder, tmp_path / output_name, **options)
            entries_df = archive.entries.read().selectExpr(
                "link", "string(day)", "source_name"
            )
            texts = [self.text(archive, day) for day in ("2025-12-01", "2025-12-07")]
            return sorted(entries_df.collect()), texts

        baseline = run_and_collect("at once")
        assert baseline[0] == [
            ("a", "2025-12-01", "Papers"),
            ("b", "2025-12-07", "Blog"),
        ]
        assert run_and_collect("file by file", files_per_batch=1) == baseline
        for crash_after in ("pages/batch_id=0", "2025-12-01/v000001"):
            with crashing_after(crash_after):
                run_and_collect("crashed", files_per_batch=1)
        assert run_and_collect("crashed") == baseline

    def test_late_pages_are_merged_into_their_daily_digest(
        self, spark, tmp_path, weeks
    ):
        seen_links = [("old", utc("2025-01-01"))]
        folder = write_tables(tmp_path / "in", **self.FEEDS, seen_links=seen_links)
        feeds.run_digest(
            spark, write_tables(folder, feed_documents=weeks[0]), tmp_path / "out"
        )
        late_page = self.page(7, 2, "2025-12-01", ("c", "ledger"), ("old", "audit"))
        write_tables(folder, feed_documents=[late_page])
        archive = feeds.run_digest(spark, folder, tmp_path / "out")
        text = self.text(archive, "2025-12-01")
        assert all(part in text for part in ("**2**", "(a)", "(c)"))

    def test_dry_run_shows_new_entries_and_writes_nothing(
        self, spark, tmp_path, weeks, capsys
    ):
        folder = write_tables(tmp_path / "in", **self.FEEDS)
        output_dir = tmp_path / "out"
        write_tables(folder, feed_documents=weeks[0])
        assert feeds.preview_digest(spark, folder, output_dir).count() == 4
        assert not output_dir.exists()

        feeds.run_digest(spark, folder, output_dir, FeedPolicy(window_days=30))
        paths_before = sorted(output_dir.rglob("*"))
        write_tables(folder, feed_documents=weeks[1] + weeks[2])
        main(["preview", folder, str(output_dir), "--days", "30"])
        stdout = capsys.readouterr().out
        assert [part in stdout for part in ("(b)", "(stale)", "(a)", "01/12")] == [
            1,
            1,
            0,
            0,
        ]
        assert sorted(output_dir.rglob("*")) == paths_before

    @pytest.mark.parametrize("salvage", [False, True])
    def test_ingests_pages_from_raw_xml_files(
        self, spark, like_a_cluster, tmp_path, salvage
    ):
        folder = write_tables(tmp_path / "in", **self.FEEDS)
        day_dir = Path(folder, "feed_documents.xml", "2025-12-01")
        day_dir.mkdir(parents=True)

        def make_xml(link):
            return self.page(0, 0, "2025-12-01", (link, "audit d'été"))[-1]

        (day_dir / "1.xml").write_bytes(make_xml("a").encode("utf-8-sig"))
        (day_dir / "2-second page.xml").write_bytes(make_xml("b").encode("latin-1"))
        (day_dir / "2-cut.xml").write_bytes(make_xml("c").encode()[:-12])
        (day_dir / "notes.xml").write_bytes(make_xml("not a page").encode())

        policy = FeedPolicy(salvage=salvage)
        output_dir = tmp_path / "out"
        preview_count = (
            feeds.preview_digest(spark, folder, output_dir, policy)
            .filter("text LIKE '###%'")
            .count()
        )
        archive = feeds.run_digest(spark, folder, output_dir, policy)
        entries = collect_by_key(archive.entries.read(), "link")
        assert sorted(entries) == (["a", "b", "c"] if salvage else ["a", "b"])
        assert preview_count == len(entries)
        actual = {(entry["title"], entry["run_at"]) for entry in entries.values()}
        assert actual == {("audit d'été", utc("2025-12-01"))}
        (misnamed,) = archive.pages.read().filter("status = 'misnamed'").collect()
        assert "notes.xml" in misnamed.reason
        assert archive.digests.names("2") == ["2025-12-01"]

        with pytest.raises(ParameterError, match="both"):
            feeds.run_digest(spark, write_tables(folder, feed_documents=[]), output_dir)
