"""The end-to-end analysis as a single resumable job."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numbers import round_to_tenth
from shelfcast.operators.boosting import Boosting
from shelfcast.operators.cells import aggregate_to_cells
from shelfcast.operators.encoding import fit_levels
from shelfcast.operators.metrics import compare_means
from shelfcast.plans.forecast.model import (
    CELL_ATTRIBUTES,
    DEEP,
    MODEL_FOLDER,
    DemandModel,
    TrainingSet,
    publish_fit,
)
from shelfcast.plans.prepare.dimensions import (
    Lookups,
    build_clients,
    build_products,
    require_unique_clients,
)
from shelfcast.plans.prepare.features import (
    CATEGORIES,
    HISTORY_FEATURES,
    FeatureSpace,
    build_training_table,
    fit_weight_means,
)
from shelfcast.plans.quality.profiles import missing_values_by_stage
from shelfcast.session import run_concurrently
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import CORE_TABLES
from shelfcast.sources.stored import Outputs


@dataclass(frozen=True)
class StageCache:
    """Cache of stage outputs for one analysis, keyed by `label`. Stages are built only on a miss."""

    outputs: Outputs
    label: str

    def finished(self, name: str) -> bool:
        """Return whether the current version of the named output has this cache's label."""
        parts = self.outputs.table(name).parts()
        return bool(parts) and parts[-1].label == self.label

    def table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Return the stored table, building and writing it first on a cache miss."""
        if self.finished(name):
            return self.outputs.read(name)
        return self.outputs.table(name).write(build(), partition_by, self.label)


def demand_analysis_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Boosting = DEEP,
) -> DataFrame:
    """Train and save a model from the four raw inputs, and compare weekly actual and predicted demand.

    Every stage is written to the output folder. A rerun with the same input files and settings
    skips completed stages; if either has changed, it publishes new versions.
    """
    inputs = Inputs(spark, data_dir)
    run_signature = f"{inputs.describe_files(*CORE_TABLES)} {settings}"
    stages = StageCache(
        Outputs(spark, out_dir), sha256(run_signature.encode()).hexdigest()[:16]
    )

    enriched = _enrich(stages, inputs)
    cells = stages.table(
        "history_cells", lambda: aggregate_to_cells(enriched, CELL_ATTRIBUTES, "demand")
    )
    feature_space = FeatureSpace(
        stages.table("imputation_means", lambda: fit_weight_means(cells)),
        stages.table(
            "category_levels", lambda: fit_levels(cells, CATEGORIES, weight="n_rows")
        ),
    )
    # The model trains on the aggregated cells, so the row-level tables can be written concurrently.
    model, feature_matrix, _ = run_concurrently(
        spark,
        [
            lambda: _train(stages, cells, feature_space, settings),
            lambda: _build_feature_matrix(stages, enriched, feature_space),
            lambda: stages.table(
                "missing_value_profile", lambda: missing_values_by_stage(enriched)
            ),
        ],
    )
    predictions = stages.table("predictions", lambda: _predict(model, feature_matrix))
    return stages.table(
        "weekly_comparison",
        lambda: compare_means(predictions, "demand", "prediction", ["week"]),
    )


def _enrich(stages: StageCache, inputs: Inputs) -> DataFrame:
    clients = stages.table(
        "client_dimension", lambda: build_clients(inputs.client_list)
    )
    products = stages.table(
        "product_dimension", lambda: build_products(inputs.product_list)
    )

    def build_enriched_sales() -> DataFrame:
        require_unique_clients(clients)
        return Lookups(clients, products, inputs.depots).enrich(
            inputs.sales, names=True
        )

    return stages.table("enriched_sales", build_enriched_sales, partition_by=["week"])


def _build_feature_matrix(
    stages: StageCache, enriched: DataFrame, feature_space: FeatureSpace
) -> DataFrame:
    training_table = stages.table(
        "training_table", lambda: build_training_table(enriched, feature_space.means)
    )
    columns = ("row_id", "week", "features", "demand")
    return stages.table(
        "feature_matrix",
        lambda: feature_space.encode(training_table, HISTORY_FEATURES).select(*columns),
    )


def _train(
    stages: StageCache,
    cells: DataFrame,
    feature_space: FeatureSpace,
    settings: Boosting,
) -> DemandModel:
    spark = stages.outputs.spark
    model_dir = stages.outputs.path(MODEL_FOLDER)
    if stages.finished(MODEL_FOLDER):
        return DemandModel.load(spark, model_dir)
    training = TrainingSet.for_history(cells, feature_space)
    model = training.fit(settings)
    publish_fit(training, model, stages.outputs)
    model.save(spark, model_dir, stages.label)
    return model


def _predict(model: DemandModel, feature_matrix: DataFrame) -> DataFrame:
    return model.trees.predict(feature_matrix).withColumn(
        "prediction", round_to_tenth(F.col("prediction"))
    )
