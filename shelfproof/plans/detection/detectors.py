"""The detectors of price errors, and the sets of prices that they examine."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    stddev_samp,
    try_divide,
    when,
)

from shelfproof.functions.indicators import is_implausible
from shelfproof.functions.numeric import log_price, has_multiple_values
from shelfproof.operators import outliers
from shelfproof.operators.forest import fit_forests, with_forest_score
from shelfproof.operators.joins import with_group_stats
from shelfproof.operators.lof import LocalOutlierFactor
from shelfproof.operators.reuse import (
    materialize,
    get_target_parallelism,
    broadcast_or_materialize,
    ensure_min_partitions,
)
from shelfproof.operators.sampling import uniform_hash
from shelfproof.plans.catalog.build import filter_listed
from shelfproof.settings import (
    DEFAULT_ASSUMPTIONS,
    DEFAULT_LIMITS,
    DEFAULT_SEED,
    Assumptions,
    OutlierLimits,
)

FEATURES = ("log_price", "log_purchase", "ratio", "log_sales")
BASE_COLUMNS = ("product_id", "price", "purchase_price", "total_sales")

_BY_SEED = ["seed"]

# So many products place a quantile of the forest's scores to within about one percent of the rows.
_PILOT_SAMPLE_SIZE = 2_000


def filter_scorable_products(catalog: DataFrame) -> DataFrame:
    """The shop products with a price and a positive purchase price; gaps are validation's job."""
    return filter_listed(catalog).filter(
        col("price").isNotNull() & (col("purchase_price") > 0)
    )


def with_raw_features(products: DataFrame) -> DataFrame:
    """Add the four `FEATURES`, not yet standardised."""
    price = col("price")
    cost = col("purchase_price")
    return products.withColumns(
        {
            "log_price": log_price(price),
            "log_purchase": log_price(cost),
            "ratio": price / cost,
            "log_sales": log1p(greatest("total_sales", lit(0.0))),
        }
    )


def with_price_zscores(prices: DataFrame) -> DataFrame:
    """Add `z` and `z_log`, the z-scores of the price and of its logarithm within each seed."""
    scales = {"z": col("price"), "z_log": log_price(col("price"))}
    return outliers.with_zscores(prices, scales, _BY_SEED)


class PriceSets:
    """One or more versions of the examinable products, told apart by `seed`.

    Every statistic and model is fitted per seed, so all versions are examined in the same jobs.
    What several detectors need is computed once, even when they run side by side.
    """

    def __init__(
        self,
        rows: DataFrame,
        assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
        limits: OutlierLimits = DEFAULT_LIMITS,
    ):
        # The alias keeps a detector from reaching other columns, such as the truth, by name.
        self.rows = rows.select("seed", *BASE_COLUMNS).alias("prices")
        self.limits = limits
        self._assumptions = assumptions
        self._results: dict[str, DataFrame] = {}
        self._locks: dict[str, Lock] = defaultdict(Lock)

    @classmethod
    def of_catalog(
        cls,
        catalog: DataFrame,
        seed: int = DEFAULT_SEED,
        assumptions: Assumptions = DEFAULT_ASSUMPTIONS,
    ) -> PriceSets:
        """The catalog's own prices as a single set."""
        rows = filter_scorable_products(catalog).select(
            lit(seed).alias("seed"), *BASE_COLUMNS
        )
        return cls(materialize(rows), assumptions)

    def breaks_rule(self) -> Column:
        """The price rule on the taxed price, the basis on which the detectors are compared."""
        bounds = self._assumptions.ratio_min, self._assumptions.ratio_max
        return is_implausible(col("price"), col("purchase_price"), *bounds)

    def zscores(self) -> DataFrame:
        """The rows with `z` and `z_log`, the z-scores of the price and of its logarithm."""
        return self._once("zscores", lambda: with_price_zscores(self.rows))

    def is_extreme(self, zscore: str) -> Column:
        return outliers.is_extreme(col(zscore), self.limits.z_limit)

    def with_fences(self, rows: DataFrame) -> DataFrame:
        """Add the price's quartiles and fences to `rows` or to `zscores`."""
        return outliers.with_fences(rows, "price", _BY_SEED, self.limits.fence_width)

    def scaling(self) -> DataFrame:
        """Mean and standard deviation of each feature, per seed."""
        raw = with_raw_features(self.rows)
        return self._once(
            "scaling",
            lambda: broadcast_or_materialize(
                outliers.fit_scaling(raw, FEATURES, _BY_SEED)
            ),
        )

    def features(self) -> DataFrame:
        """The rows with their standardised `FEATURES`."""
        raw = with_raw_features(self.rows)
        return outliers.standardise(raw, FEATURES, self.scaling(), _BY_SEED)

    def forests(self) -> DataFrame:
        """The isolation forest of each seed."""
        return self._once(
            "forests",
            lambda: materialize(fit_forests(self.features(), FEATURES, "product_id")),
        )

    def forest_scores(self) -> DataFrame:
        """The rows with their forest `score`, its `threshold` and `is_outlier`."""

        def compute() -> DataFrame:
            scores = materialize(self._scored(ensure_min_partitions(self.rows)))
            return outliers.flag_top_fraction(scores, "score", _BY_SEED)

        return self._once("forest_scores", compute)

    def forest_verdicts(self) -> DataFrame:
        """The rows with just the `is_outlier` of `forest_scores`, which takes far less disk."""

        def compute() -> DataFrame:
            rate = (
                _PILOT_SAMPLE_SIZE * self.scaling().count() / max(self.rows.count(), 1)
            )
            if not 0 < rate < 0.1:
                return self.forest_scores().drop("score", "threshold")
            sample = self.rows.filter(uniform_hash("product_id") < rate)
            # Dealt by seed, so that a task unpacks only some of the forests.
            sample = sample.repartition(
                get_target_parallelism(sample.sparkSession), "seed"
            )
            scores = self._scored(ensure_min_partitions(self.rows))
            pilot = materialize(self._scored(sample))
            return outliers.flag_top_fraction_with_sample(
                scores, pilot, "score", _BY_SEED
            )

        return self._once("forest_verdicts", compute)

    def outlier_factors(self, exact: bool = True) -> DataFrame:
        """The prices with their local outlier factor `lof`, its `threshold` and `is_outlier`."""
        method = LocalOutlierFactor(FEATURES, "product_id", "seed")
        if exact:
            points = with_raw_features(self.rows).drop("purchase_price", "total_sales")
            factors = method.transform_versions(points, self.scaling())
        else:
            points = self.features().drop("purchase_price", "total_sales")
            factors = materialize(method.transform(points, exact=False).drop(*FEATURES))
        return outliers.flag_top_fraction(factors, "lof", _BY_SEED)

    def _scored(self, rows: DataFrame) -> DataFrame:
        features = outliers.standardise(
            with_raw_features(rows), FEATURES, self.scaling(), _BY_SEED
        )
        return with_forest_score(features, self.forests(), FEATURES).drop(*FEATURES)

    def _once(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        with self._locks[name]:
            if name not in self._results:
                self._results[name] = compute()
            return self._results[name]


# A detector returns the `seed` and `product_id` of each row that it flags, once.
Detector = Callable[[PriceSets], DataFrame]


def by_zscore(prices: PriceSets) -> DataFrame:
    """Prices far from the mean."""
    return prices.zscores().filter(prices.is_extreme("z"))


def by_log_zscore(prices: PriceSets) -> DataFrame:
    """Prices far from the mean on the logarithmic scale, which tames their long tail."""
    return prices.zscores().filter(prices.is_extreme("z_log"))


def by_fences(prices: PriceSets) -> DataFrame:
    """Prices outside the interquartile fences."""
    fenced = prices.with_fences(prices.rows)
    return fenced.withColumn("side", outliers.fence_side(col("price"))).dropna(
        subset=["side"]
    )


def by_ratio_rule(prices: PriceSets) -> DataFrame:
    """Prices that are an unusual multiple of the purchase price."""
    return prices.rows.filter(prices.breaks_rule())


def by_forest(prices: PriceSets) -> DataFrame:
    """The products that random cuts isolate most easily."""
    return prices.forest_verdicts().filter("is_outlier")


def by_outlier_factor(prices: PriceSets) -> DataFrame:
    """The products that lie most apart compared with their nearest neighbours."""
    return prices.outlier_factors().filter("is_outlier")


def by_rule_or_forest(prices: PriceSets) -> DataFrame:
    """The rule for the errors it was written for, and the forest for the unforeseen ones."""
    return prices.forest_verdicts().filter(prices.breaks_rule() | col("is_outlier"))


FORMULA_DETECTORS: Mapping[str, Detector] = {
    "zscore": by_zscore,
    "zscore_log": by_log_zscore,
    "iqr": by_fences,
    "ratio_rule": by_ratio_rule,
}
DETECTORS: Mapping[str, Detector] = {
    **FORMULA_DETECTORS,
    "isolation_forest": by_forest,
    "lof": by_outlier_factor,
    "hybrid": by_rule_or_forest,
}


def find_zscore_outliers(prices: PriceSets) -> DataFrame:
    """The rows that are extreme on either scale, with both z-scores and both verdicts."""
    verdicts = {"by_z": prices.is_extreme("z"), "by_log": prices.is_extreme("z_log")}
    return prices.zscores().withColumns(verdicts).filter(col("by_z") | col("by_log"))


def compute_detector_agreement(prices: PriceSets) -> DataFrame:
    """The `products` for each combination of the four formula detectors' verdicts, per seed."""
    return (
        prices.with_fences(prices.zscores())
        .groupBy(
            "seed",
            prices.breaks_rule().alias("by_rule"),
            prices.is_extreme("z").alias("by_z"),
            prices.is_extreme("z_log").alias("by_log"),
            outliers.fence_side(col("price")).isNotNull().alias("by_fences"),
        )
        .agg(count("*").alias("products"), avg("price").alias("mean_price"))
    )


def compute_upper_thresholds(products: DataFrame) -> DataFrame:
    """One row: where high prices turn extreme by z-score and by fence, and how many are."""
    price = col("price")
    prices = products.select(price).dropna()
    deviation = when(has_multiple_values(price), stddev_samp(price)).when(
        count(price) > 1, 0.0
    )
    mean = when(has_multiple_values(price), avg(price)).otherwise(F.max(price))
    moments = prices.agg(mean.alias("mean"), deviation.alias("std"))
    beyond_z = price > col("mean") + outliers.Z_LIMIT * col("std")
    beyond_fence = count_if(outliers.fence_side(price) == "high")
    return with_group_stats(outliers.with_fences(prices, "price"), moments).agg(
        count("*").alias("n"),
        F.max("mean").alias("mean"),
        F.max("std").alias("std"),
        count_if(beyond_z).alias("z_outliers"),
        F.min(when(beyond_z, price)).alias("z_min_price"),
        F.max("fence_high").alias("fence_high"),
        beyond_fence.alias("fence_outliers"),
        try_divide(beyond_fence, count("*")).alias("fence_share"),
    )
