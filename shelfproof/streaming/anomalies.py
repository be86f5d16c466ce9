"""Detect anomalies in ERP updates with an isolation forest trained once on the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfproof.operators.forest import with_forest_score
from shelfproof.operators.joins import with_group_stats
from shelfproof.operators.outliers import standardise
from shelfproof.plans.catalog.build import read_catalog
from shelfproof.plans.detection.detectors import (
    FEATURES,
    PriceSets,
    filter_scorable_products,
    with_raw_features,
)
from shelfproof.settings import DEFAULT_SEED
from shelfproof.sinks.batches import BatchTable
from shelfproof.sinks.deliveries import Delivery, get_current_delivery, publish
from shelfproof.storage import Folder, tidy_up_after
from shelfproof.streaming.runner import process_available
from shelfproof.streaming.updates import Enricher, stream_deduplicated_updates


@tidy_up_after()
def save_model(
    catalog: DataFrame, folder: str | Folder, seed: int = DEFAULT_SEED
) -> Delivery:
    """Fit a forest on the catalog and publish it with its `scaling` and alert `threshold`."""
    price_sets = PriceSets.of_catalog(catalog, seed)
    tables = {
        "forest": price_sets.forests(),
        "scaling": price_sets.scaling().drop("seed"),
        "threshold": price_sets.forest_scores().select("seed", "threshold").distinct(),
    }
    return publish(catalog.sparkSession, folder, tables)


def score_rows(df: DataFrame, model: Delivery) -> DataFrame:
    """Return the scorable catalog rows with `score`, `threshold` and `is_outlier` added.

    Returns no rows if the model was trained on an empty catalog.
    """
    scorable_df = with_group_stats(
        filter_scorable_products(df), model.read("threshold")
    ).dropna(subset=["threshold"])
    features_df = standardise(
        with_raw_features(scorable_df), FEATURES, model.read("scaling")
    )
    return (
        with_forest_score(features_df, model.read("forest"), FEATURES)
        .select(*df.columns, "score", "threshold")
        .withColumn("is_outlier", col("score") > col("threshold"))
    )


@tidy_up_after()
def run_scoring(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | Folder,
    files_per_batch: int | None = None,
) -> BatchTable:
    """Append anomaly scores for incoming updates to the `scores` table, without blocking any.

    The first run fits and saves the model, and later runs load it.
    """
    output = Folder(spark, output_folder)
    scores = BatchTable(output / "scores")
    model = get_current_delivery(spark, output / "model")
    if model is None:
        model = save_model(read_catalog(spark, input_folder), output / "model")
    enricher = Enricher(spark, input_folder)

    def score_batch(updates: DataFrame, batch_id: int) -> None:
        scored_df = score_rows(enricher.enrich(updates), model)
        output_columns = [
            "update_id",
            "product_id",
            "price",
            "score",
            "threshold",
            "is_outlier",
        ]
        scores.append(scored_df.select(*output_columns), batch_id)

    process_available(
        stream_deduplicated_updates(spark, input_folder, files_per_batch),
        output,
        score_batch,
    )
    return scores
