"""Build the demand model's seven numeric features from enriched sales.

Sold and returned amounts are excluded: they would leak the label and are not available in forecast
requests. Mean weights and category codes are fitted on a small aggregate of the sales history and
can be saved, so requests are transformed without fitting anything on them.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.encoding import encode_levels, fit_levels
from shelfcast.operators.imputation import fill_from_means, fit_group_means
from shelfcast.plans.prepare.dimensions import (
    Lookups,
    enrich_sales,
    with_weight_per_piece,
)
from shelfcast.session import run_concurrently
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.stored import Outputs
from shelfcast.workspace import materialize

ATTRIBUTES = (
    "week",
    "short_name",
    "client_type",
    "pieces",
    "weight",
    "weight_per_piece",
    "state",
)
CATEGORIES = ("week", "short_name", "client_type", "state")

# Impute a missing weight with the mean for its short name, falling back to its client type.
WEIGHT_STAGES = {"by_name": "short_name", "by_type": "client_type"}

# Assume one piece per pack when the product name has no piece count.
DEFAULT_PIECES = 1.0

# Sentinel for a missing feature. It is below every valid value, so one tree split isolates it.
MISSING_FEATURE = -1

# Historical features encode every category. Forecast features keep the week numeric: a future week
# has no code, and as a number it is treated like the latest known week instead of as missing.
HISTORY_FEATURES = tuple(
    f"{name}_code" if name in CATEGORIES else name for name in ATTRIBUTES
)
FORECAST_FEATURES = ("week", *HISTORY_FEATURES[1:])


def count_by_attributes(enriched: DataFrame) -> DataFrame:
    """Count rows in one pass, at the grain needed to fit mean weights and category codes.

    Weeks and states use a separate grouping set from products and client types (flagged by
    `has_weights`), which keeps each task's partial aggregate small enough to fit in memory.
    """
    weight_cols = ["short_name", "client_type", "weight"]
    week_state_cols = ["week", "state"]
    counts = enriched.groupingSets(
        [weight_cols, week_state_cols], *weight_cols, *week_state_cols
    ).agg(F.expr("count(*) AS n_rows"), F.expr("grouping(weight) = 0 AS has_weights"))
    return materialize(counts)


def fit_weight_means(counts: DataFrame) -> DataFrame:
    """Compute mean product weights for both imputation stages, weighting each row by `n_rows`."""
    return fit_group_means(counts, "weight", WEIGHT_STAGES, weight="n_rows")


def impute(
    df: DataFrame, means: DataFrame, stages: dict[str, str] = WEIGHT_STAGES
) -> DataFrame:
    """Fill missing pieces and weights, and recompute the weight per piece."""
    df = df.fillna({"pieces": DEFAULT_PIECES})
    return with_weight_per_piece(fill_from_means(df, means, "weight", stages))


@dataclass(frozen=True)
class FeatureSpace:
    """Imputation means and category codes fitted on a sales history."""

    means: DataFrame
    levels: DataFrame

    @classmethod
    def fit(cls, enriched: DataFrame) -> "FeatureSpace":
        """Fit on enriched sales."""
        counts = count_by_attributes(enriched)
        means = fit_weight_means(counts.filter("has_weights"))
        return cls(means, fit_levels(counts, CATEGORIES, weight="n_rows"))

    @classmethod
    def fit_cells(cls, cells: DataFrame) -> "FeatureSpace":
        """Fit on enriched sales that are already aggregated into cells."""
        return cls(
            fit_weight_means(cells), fit_levels(cells, CATEGORIES, weight="n_rows")
        )

    @classmethod
    def load(cls, outputs: Outputs) -> "FeatureSpace":
        """Load the feature space written by `save`."""
        return cls(outputs.read("imputation_means"), outputs.read("category_levels"))

    def save(self, outputs: Outputs) -> "FeatureSpace":
        """Compute and publish both tables, and return a feature space backed by them."""
        publish_tasks = [
            lambda: outputs.publish("imputation_means", self.means),
            lambda: outputs.publish("category_levels", self.levels),
        ]
        return FeatureSpace(*run_concurrently(outputs.spark, publish_tasks))

    def encode(self, imputed: DataFrame, feature_cols: tuple[str, ...]) -> DataFrame:
        """Add a `features` struct to imputed rows, leaving the existing columns unchanged."""
        encoded = encode_levels(
            imputed, self.levels, [c for c in CATEGORIES if c not in feature_cols]
        )
        fields = ", ".join(
            f"coalesce({name}, {MISSING_FEATURE}) AS {name}" for name in feature_cols
        )
        return encoded.select(*imputed.columns, F.expr(f"struct({fields}) AS features"))

    def describe(self, enriched: DataFrame, feature_cols: tuple[str, ...]) -> DataFrame:
        """Impute and encode enriched rows."""
        return self.encode(impute(enriched, self.means), feature_cols)


def build_training_table(enriched: DataFrame, means: DataFrame) -> DataFrame:
    """Return the seven attributes and the label of each enriched sale, after imputation."""
    return impute(enriched, means).select("row_id", *ATTRIBUTES, "demand")


def missing_weights_by_stage(means: DataFrame) -> DataFrame:
    """Count sales with a missing weight before and after each stage, using the means table."""
    return means.groupBy("stage").agg(
        F.expr("sum(n_missing) AS missing_before"),
        F.expr("sum(if(fill_weight IS NULL, n_missing, 0)) AS missing_after"),
    )


def _publish_means(enriched: DataFrame, outputs: Outputs) -> DataFrame:
    grouped = enriched.groupBy(*WEIGHT_STAGES.values(), "weight")
    counts = materialize(grouped.agg(F.count("*").alias("n_rows")))
    return outputs.publish("imputation_means", fit_weight_means(counts))


def imputation_means(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the group means used to impute weights, with the number of sales each one fills."""
    return _publish_means(
        enrich_sales(Inputs(spark, data_dir)), Outputs(spark, out_dir)
    )


def category_levels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the category code of every week, short name, client type and state with sales."""
    levels = fit_levels(enrich_sales(Inputs(spark, data_dir)), CATEGORIES)
    return Outputs(spark, out_dir).publish("category_levels", levels)


def training_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the training table, its imputation means and the missing weight counts per stage."""
    enriched = enrich_sales(Inputs(spark, data_dir), reused=True)
    outputs = Outputs(spark, out_dir)
    means = _publish_means(enriched, outputs)
    publish_tasks = [
        lambda: outputs.publish(
            "training_table", build_training_table(enriched, means)
        ),
        lambda: outputs.publish("missing_weights", missing_weights_by_stage(means)),
    ]
    return run_concurrently(spark, publish_tasks)[0]


def feature_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each sale's `features` struct and label, along with the fitted feature space."""
    enriched = enrich_sales(Inputs(spark, data_dir), reused=True)
    outputs = Outputs(spark, out_dir)
    feature_space = FeatureSpace.fit(enriched).save(outputs)
    encoded = feature_space.describe(enriched, HISTORY_FEATURES).select(
        "row_id", "features", "demand"
    )
    return outputs.publish("feature_matrix", encoded).select(
        "row_id", "features.*", "demand"
    )


def horizon_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build features for forecast requests using means and codes fitted on the sales history."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    lookups = Lookups.build(inputs)
    FeatureSpace.fit(lookups.enrich(inputs.sales)).save(outputs)
    requests = lookups.enrich(inputs.requests, row_key="request_id")
    encoded = FeatureSpace.load(outputs).describe(requests, FORECAST_FEATURES)
    return encoded.select("request_id", "features.*")
