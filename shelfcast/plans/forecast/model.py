"""The demand model: weight imputation means, category encodings and boosted trees, trained and saved together."""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.boosting import (
    Boosting,
    Ensemble,
    Examples,
    fit_trees,
    load_trees,
)
from shelfcast.operators.cells import CellTotals, aggregate_to_cells
from shelfcast.plans.prepare.features import (
    ATTRIBUTES,
    FORECAST_FEATURES,
    HISTORY_FEATURES,
    FeatureSpace,
)
from shelfcast.session import run_concurrently, create_local_dataframe
from shelfcast.sources.stored import Outputs, PartFolder
from shelfcast.workspace import materialize

SHALLOW = Boosting(max_depth=2, n_rounds=50)
MEDIUM = Boosting(max_depth=4, n_rounds=50)
DEEP = Boosting(max_depth=32, n_rounds=50)
DEEPEST = Boosting(max_depth=128, n_rounds=200)

# Hyperparameters for forecasting future weeks. Tuned on week 7 to keep the backtest weeks held out.
FORECASTING = Boosting(max_depth=12, n_rounds=4, learning_rate=0.7)

MODEL_FOLDER = "demand_model"

# Weight per piece is derived from the other attributes and is recomputed after imputation.
CELL_ATTRIBUTES = tuple(name for name in ATTRIBUTES if name != "weight_per_piece")


def build_history_cells(enriched: DataFrame) -> DataFrame:
    """Aggregate enriched sales into materialized cells. Training needs no other pass over the sales."""
    return materialize(aggregate_to_cells(enriched, CELL_ATTRIBUTES, "demand"))


@dataclass(frozen=True)
class DemandModel:
    """A fitted feature space and tree ensemble that predict demand for enriched rows."""

    space: FeatureSpace
    features: tuple[str, ...]
    settings: Boosting
    trees: Ensemble

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "DemandModel":
        """Load the latest fully written model version from `model_dir`."""
        versions = PartFolder(spark, model_dir)
        latest_version = versions.newest()
        metadata = versions.note(latest_version)
        settings = Boosting(**metadata["settings"])
        return cls(
            FeatureSpace.load(Outputs(spark, latest_version.path)),
            tuple(metadata["features"]),
            settings,
            load_trees(spark, f"{latest_version.path}/trees", settings),
        )

    def save(self, spark: SparkSession, model_dir: str, label: str = "model") -> None:
        """Save the model as a new version in `model_dir`, with its hyperparameters and feature names."""

        def write_artifacts(path: str) -> None:
            steps = [
                lambda: self.trees.save(f"{path}/trees"),
                lambda: self.space.save(Outputs(spark, path)),
            ]
            run_concurrently(spark, steps)

        metadata = {"features": self.features, "settings": asdict(self.settings)}
        PartFolder(spark, model_dir).add(write_artifacts, metadata, label)

    def first_rounds(self, n_rounds: int) -> "DemandModel":
        """Return the model truncated to its first `n_rounds` boosting rounds."""
        settings = replace(self.settings, n_rounds=n_rounds)
        return replace(self, settings=settings, trees=self.trees.first_rounds(n_rounds))

    def score(self, enriched: DataFrame) -> DataFrame:
        """Add the unrounded `prediction` to enriched rows. Each row is scored independently."""
        return self.trees.predict(self.space.describe(enriched, self.features))


@dataclass(frozen=True)
class TrainingSet:
    """Prepared training data that can be reused across fits."""

    space: FeatureSpace
    features: tuple[str, ...]
    examples: Examples

    @classmethod
    def for_history(
        cls, cells: DataFrame, feature_space: FeatureSpace | None = None
    ) -> "TrainingSet":
        """Prepare `build_history_cells` output for in-sample modelling, fitting `feature_space` on it if not given."""
        feature_space = feature_space or FeatureSpace.fit_cells(cells).save(
            Outputs(cells.sparkSession)
        )
        return cls(
            feature_space,
            HISTORY_FEATURES,
            Examples.of(feature_space.describe(cells, HISTORY_FEATURES)),
        )

    @classmethod
    def for_forecasts(cls, cells: DataFrame) -> "TrainingSet":
        """Prepare `build_history_cells` output for forecasting future weeks."""
        feature_space = FeatureSpace.fit_cells(cells).save(Outputs(cells.sparkSession))
        return cls(
            feature_space,
            FORECAST_FEATURES,
            Examples.of(feature_space.describe(cells, FORECAST_FEATURES)),
        )

    @property
    def totals(self) -> CellTotals:
        """Summary statistics of the labelled training rows."""
        return self.examples.totals

    def fit(self, settings: Boosting) -> DemandModel:
        """Train a model."""
        return DemandModel(
            self.space, self.features, settings, fit_trees(self.examples, settings)
        )


def rmse_by_round(
    spark: SparkSession, totals: CellTotals, rss: list[float], rmse_column: str
) -> DataFrame:
    """Convert the RSS of each boosting round to a DataFrame with `round_no` and the RMSE in `rmse_column`."""
    rows = [
        (round_no, totals.rmse(round_rss))
        for round_no, round_rss in enumerate(rss, start=1)
    ]
    return create_local_dataframe(spark, rows, f"round_no int, {rmse_column} double")


def publish_fit(training: TrainingSet, model: DemandModel, outputs: Outputs) -> None:
    """Write a model's training error per round, and its hyperparameters with its final RMSE and R squared."""
    totals = training.totals
    rss = model.trees.rss_by_round(training.examples)
    settings = (
        model.settings.max_depth,
        model.settings.n_rounds,
        model.settings.learning_rate,
    )
    metrics = create_local_dataframe(
        outputs.spark,
        [(*settings, totals.n_rows, totals.rmse(rss[-1]), totals.r2(rss[-1]))],
        "max_depth int, n_rounds int, learning_rate double, n_rows bigint, rmse double, r2 double",
    )
    outputs.publish(
        "training_errors", rmse_by_round(outputs.spark, totals, rss, "train_rmse")
    )
    outputs.publish("model_metrics", metrics)
