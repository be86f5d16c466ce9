"""Tests for batch job outputs, validation failures and atomic publishing."""

import pytest
from pyspark.sql.functions import raise_error
from shelfproof.cli import JOBS, main
from shelfproof.operators.reuse import materialize
from shelfproof.plans.catalog.build import enrich
from shelfproof.plans.feeds.jobs import run_digests
from shelfproof.plans.intake.jobs import run_new_products, run_staging
from shelfproof.plans.reports.jobs import compute_control_totals, run_reports
from shelfproof.registry import get_named_queries
from shelfproof.sinks.deliveries import get_current_delivery, publish
from shelfproof.sources.schemas import PRODUCT_COLUMNS
from shelfproof.sources.tables import read_table
from shelfproof.storage import SHARED_FOLDER_SETTING, Folder
from tests.support import assert_same_rows, collect_by_key, make_workbook, write_tables

CONFLICTING_POST = ("a", 99.0, "wine", "product")


@pytest.fixture
def shop(tmp_path):
    return write_tables(
        tmp_path / "in",
        erp_products=[
            (1, 1, -24.0, 10, "instock", 10.0),
            (2, 1, 12.0, 5, "instock", 77.0),
            (3, 0, 24.0, -1, "instock", 10.0),
        ],
        web_links=[(1, "a"), (2, "b"), (3, None)],
        web_posts=[
            ("a", 5.0, "wine", "product"),
            ("a", 5.0, "wine", "attachment"),
            ("b", 1.0, "gin", "product"),
            ("unlinked", 1.0, "gin", "product"),
            ("unlinked", 2.0, "gin", "product"),
        ],
    )


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def test_intake_deduplicates_new_products_and_assigns_every_row_a_status(
    spark, shop, out
):
    header = list(PRODUCT_COLUMNS)
    base_cells = ["1", "-24", "2", "instock", "10"]
    sheet = [header, [11, 1, -24, 2, "instock", 10], [12, 1, 24, 2, "instock", 10]]
    sheet += [[13, 1, 48, 0, "outofstock", 10], [14, 1, None, 1, "instock", 10]]
    files = [
        make_workbook(sheet),
        make_workbook([header[:3], [13, 1, 5]]),
        b"no workbook",
    ]
    write_tables(
        shop,
        erp_staging=[
            (key, id_, *base_cells)
            for key, id_ in enumerate(["n/a", "1", "11.0", "12"])
        ],
        erp_workbooks=[
            (key, "new.xlsx", None, content) for key, content in enumerate(files)
        ],
        web_links=[(11, "a")],
    )
    nulls = (None,) * 5
    price_columns = "price,prix_ht,taux_marge,taux_marque"
    assert sorted(
        get_named_queries()["new_products_intake"](spark, shop).collect()
    ) == [
        ("staging", 0, 0, None, "no_id", *nulls),
        ("staging", 1, 0, 1, "known", *nulls),
        ("staging", 2, 0, 11, "ok", 24.0, 2, 50.0, 20.0, ""),
        ("staging", 3, 0, 12, "conflict", *nulls),
        ("workbook", 0, 2, 11, "copy", *nulls),
        ("workbook", 0, 3, 12, "conflict", *nulls),
        ("workbook", 0, 4, 13, "alert", 48.0, 0, 75.0, 0.0, ""),
        ("workbook", 0, 5, 14, "block", None, 1, None, 10.0, price_columns),
        ("workbook", 1, 2, 13, "bad_file", *nulls),
    ]
    delivery = run_new_products(spark, shop, out)
    catalog = collect_by_key(delivery.read("catalog"), "product_id")
    assert (sorted(catalog), catalog[11]["ca_ht"]) == ([1, 2, 3, 11, 13], 100)
    assert delivery.read("corrections").select("product_id", "champ").collect() == [
        (11, "price")
    ]
    assert sorted(collect_by_key(delivery.read("bad_files"), "file_id")) == [1, 2]


def test_staging_reports_raw_text_of_failed_cells(spark, tmp_path, out):
    folder = write_tables(
        tmp_path, erp_staging=[(1, "7", "yes", " 9,5", "", "instock", None)]
    )
    cells = collect_by_key(
        run_staging(spark, folder, out).read("failed_cells"), "column_name"
    )
    assert {name: cell["cell_text"] for name, cell in cells.items()} == {
        "onsale_web": "yes",
        "price": " 9,5",
    }


def test_failed_publish_does_not_expose_partial_output(spark, out):
    first_delivery = publish(spark, out, {"a": spark.range(3), "b": spark.range(3)})
    failing_df = spark.range(3).select(raise_error("disk full").cast("int"))
    with pytest.raises(Exception, match="disk full"):
        publish(spark, out, {"a": spark.range(9), "b": failing_df})
    assert get_current_delivery(spark, out).read("a").count() == 3
    publish(spark, out, {"a": spark.range(5)})
    assert (
        get_current_delivery(spark, out).read("a").count(),
        first_delivery.read("a").count(),
    ) == (5, 3)


def test_rename_does_not_overwrite_existing_target(spark, tmp_path):
    for name in ("mine", "theirs"):
        (tmp_path / name).mkdir()
    with pytest.raises(FileExistsError):
        Folder(spark, tmp_path / "mine").rename(Folder(spark, tmp_path / "theirs"))
    assert Folder(spark, tmp_path).names() == ["mine", "theirs"]


def test_materialize_writes_to_shared_folder(spark):
    (file,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert shared_dir.removeprefix("file:") in file


def test_cli_runs_jobs_and_reports_validation_failures(
    spark, shop, out, tmp_path, capsys
):
    assert main(["build", shop, out, "--vat-rate", "0.5"]) == 0
    catalog_df = get_current_delivery(spark, out).read("catalog")
    assert collect_by_key(catalog_df, "product_id")[1]["prix_ht"] == 16

    assert main(["to-csv", out, str(tmp_path / "csv")]) == 0
    csv_df = spark.read.csv(
        str(tmp_path / "csv/v000001/catalog"), catalog_df.schema, header=True
    )
    assert_same_rows(csv_df, catalog_df)

    assert main(["build", shop, out, "--strict"]) == 1
    assert "unlinked" in capsys.readouterr().err


def test_cli_reports_invalid_option_and_missing_table(spark, shop, out, capsys):
    assert main(["build", shop, out, "--vat-rate", "-1"]) == 2
    assert "vat_rate" in capsys.readouterr().err
    assert main(["stream-alerts", shop, out]) == 2
    assert "erp_updates" in capsys.readouterr().err


@pytest.mark.parametrize("command", [[], *([name] for name in JOBS)], ids=str)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*command, "--help"])
    assert "usage: shelfproof" in capsys.readouterr().out
