"""Tests for skewed tables where one key covers a third of the rows, enough to trigger salting."""

import pytest
from pyspark.sql.functions import expr

from shelfproof.operators.joins import find_hot_keys
from shelfproof.operators.keywords import KeywordDictionary
from shelfproof.operators.ranking import with_mean_ranks
from shelfproof.plans.catalog.build import ShopLookup, filter_product_posts
from shelfproof.plans.catalog.repairs import suggest_link_repairs
from shelfproof.sources.schemas import TABLE_SCHEMAS
from shelfproof.sources.tables import read_table
from tests.support import (
    max_partition_fraction,
    session_settings,
    table_rows,
    write_tables,
)

REPLICATION_FACTOR = 4_000


@pytest.fixture(scope="module")
def skewed_folder(larger_folder, tmp_path_factory):
    tables = {name: table_rows(larger_folder, name) for name in TABLE_SCHEMAS}
    folder = write_tables(tmp_path_factory.mktemp("skewed"), **tables)
    ids = range(10**9, 10**9 + REPLICATION_FACTOR)
    base_update = tables["erp_updates"][0]
    base_entry = tables["feed_entries"][0]
    return write_tables(
        folder,
        erp_products=[(key, 1, float(key % 50), 3, "instock", 9.0) for key in ids],
        web_links=[
            (key, "much posted" if key in ids[:2] else "much linked") for key in ids
        ],
        web_posts=[("much linked", 2.0, "wine", "product")]
        + [("much posted", 5.0, "gin", "product")] * REPLICATION_FACTOR,
        erp_updates=[
            {**base_update, "update_id": key, "product_id": ids[0]} for key in ids
        ],
        erp_staging=[(key, "12") for key in ids],
        feed_entries=[
            {**base_entry, "entry_id": key, "link": "home page"} for key in ids
        ],
    )


def test_detects_hot_keys(spark, skewed_folder):
    links_df, posts_df, updates_df = (
        read_table(spark, skewed_folder, name)
        for name in ("web_links", "web_posts", "erp_updates")
    )
    assert find_hot_keys(links_df, "id_web") == ["much linked"]
    assert find_hot_keys(links_df, "product_id") == []
    assert find_hot_keys(filter_product_posts(posts_df), "sku") == ["much posted"]
    assert find_hot_keys(updates_df, "product_id") == [10**9]


class TestPartitionBalance:
    """A third of 30,000 rows have `key` 0; each of the 16 partitions should hold about 6%."""

    @pytest.fixture
    def rows(self, spark, like_a_cluster):
        with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
            yield spark.range(0, 30_000, 1, 16).selectExpr(
                "id", "IF(id % 3 = 0, 0, id) AS key"
            )

    @staticmethod
    def posts(df, sku_column):
        type_exprs = ["'wine' AS product_type", "'product' AS post_type"]
        return df.selectExpr(
            f"string({sku_column}) AS sku", "double(id) AS total_sales", *type_exprs
        )

    def test_mean_ranks_with_tied_values(self, rows):
        ranked_df = with_mean_ranks(rows, ["key"], "id", max_broadcast=0)
        assert ranked_df.filter("rank_key = 5000.5").count() == 10_000
        assert max_partition_fraction(ranked_df.dropna()) < 0.125

    def test_link_repairs_with_unmatched_hot_key(self, rows):
        links_df = rows.selectExpr("id AS product_id", "key || '.0' AS id_web")
        suggestions_df = suggest_link_repairs(
            ShopLookup.of(links_df, self.posts(rows, "id"))
        )
        assert suggestions_df.filter("suggested_sku = '0'").count() == 10_000
        assert max_partition_fraction(suggestions_df) < 0.125

    def test_large_dictionary_match_with_repeated_text(self, spark, rows):
        terms_df = spark.sql(
            "VALUES (1L, '<0>', 5), (2L, '<', 1) AS t(term_id, term, weight)"
        )
        matched_df = KeywordDictionary(terms_df, inline_terms=1).match(
            rows, expr("'<' || key || '>'")
        )
        assert dict(matched_df.groupBy("score").count().collect()) == {
            6: 10_000,
            1: 20_000,
        }
        assert max_partition_fraction(matched_df.filter("score > 0")) < 0.125
