"""Demand forecasting from lag features of each client and product.

The tree model uses only attributes, so it cannot distinguish a large shop from a small one of the
same type. Here the features are the historical demand of a row's client, product and client-product
pair, and a linear model uses them to predict the residual from the most granular mean available.
The model specification was selected on weeks 6 to 8.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.operators.joins import (
    estimate_hot_keys,
    lookup_join,
    null_safe_join,
    salted_join,
)
from shelfcast.operators.metrics import rmse
from shelfcast.operators.stacking import union_tables
from shelfcast.plans.forecast.baselines import HISTORY_LEVELS
from shelfcast.session import run_concurrently
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.stored import Outputs, PartFolder
from shelfcast.workspace import materialize

LAGGED_MODEL_FOLDER = "lagged_model"
LAG_FEATURES = (
    "pair_rows",
    "pair_mean",
    "last_week",
    "last_mean",
    "product_mean",
    "client_mean",
)
ROW_COLUMNS = ("week", "client_id", "product_id")
PAIR, PRODUCT, CLIENT = (
    HISTORY_LEVELS[level] for level in ("pair", "product", "client")
)
CLIENT_LEVELS = ("client", "pair")
HAS_WEEK_AND_DEMAND = "week IS NOT NULL AND demand IS NOT NULL"

# Linear model terms; nulls are treated as 0. As a pair's history grows, weight shifts from the
# product mean, scaled by client size, to the pair's own mean.
PAIR_SHRINKAGE_WEIGHT = "pair_rows / (pair_rows + 1)"
CLIENT_SHRINKAGE_WEIGHT = "client_rows / (client_rows + 5)"
TERMS = (
    f"{PAIR_SHRINKAGE_WEIGHT} * pair_mean",
    f"(1 - {PAIR_SHRINKAGE_WEIGHT}) * pair_mean",
    f"(1 - {PAIR_SHRINKAGE_WEIGHT}) * last_mean",
    f"{PAIR_SHRINKAGE_WEIGHT} * product_mean",
    f"(1 - {PAIR_SHRINKAGE_WEIGHT}) * product_mean",
    f"(1 - {PAIR_SHRINKAGE_WEIGHT}) * product_mean * {CLIENT_SHRINKAGE_WEIGHT} * client_mean",
    "if(pair_rows = 0, product_mean, 0)",
    f"if(pair_rows = 0, product_mean * {CLIENT_SHRINKAGE_WEIGHT}, 0)",
    f"if(pair_rows = 0, product_mean * {CLIENT_SHRINKAGE_WEIGHT} * client_mean, 0)",
    "if(product_rows = 0, 1, 0)",
    f"if(product_rows = 0, {CLIENT_SHRINKAGE_WEIGHT}, 0)",
    f"if(product_rows = 0, {CLIENT_SHRINKAGE_WEIGHT} * client_mean, 0)",
)

FALLBACK_MEAN = "coalesce(pair_mean, product_mean, client_mean, 0)"

# Ridge regularization strength, expressed as a number of pseudo-observations with zero residual.
PRIOR_ROWS = 1000

# Sorting this many sales takes about 0.5 GB per task. Spark would size partitions by shuffle bytes, but sales
# compress so well that those partitions would spill.
SORTED_ROWS_PER_TASK = 1_000_000


def with_past_demand(df: DataFrame, row_key: str) -> DataFrame:
    """Add the same lag features as `PastDemand.describe`, using the rows of `df` with a `demand` as history.

    Rows are shuffled once, before the feature columns widen them, and cumulative client and pair totals are
    computed within each partition. Features for products, and for the few hot clients and pairs that span
    partitions, are joined from lookup tables.
    """
    n_partitions = _sort_partition_count(df)
    salted = _salt_hot_keys(df, row_key, n_partitions)
    lookup_sources = {"product": df} | {
        level: salted.filter(f"_busy_{level}") for level in CLIENT_LEVELS
    }

    def build_weekly_lookup(level: str) -> DataFrame:
        keys = HISTORY_LEVELS[level]
        weekly, names = _with_cumulative_features(
            _aggregate_weekly(_as_totals(lookup_sources[level]), keys), level, keys
        )
        return materialize(weekly.select(*keys, "week", *names))

    steps = [partial(build_weekly_lookup, level) for level in lookup_sources]
    lookups = dict(
        zip(lookup_sources, run_concurrently(df.sparkSession, steps), strict=True)
    )
    features_df = salted.repartition(n_partitions, *CLIENT, "_slice")
    for level in CLIENT_LEVELS:
        keys, base_columns = (
            HISTORY_LEVELS[level],
            features_df.drop(f"_busy_{level}").columns,
        )
        cumulative, names = _with_cumulative_features(
            _as_totals(features_df), level, [*keys, "_slice"]
        )
        hot_lookup = F.broadcast(
            lookups[level].withColumnsRenamed(
                {name: f"_whole_{name}" for name in names}
            )
        )
        feature_exprs = (
            f"if(_busy_{level}, _whole_{name}, {name}) AS {name}" for name in names
        )
        features_df = null_safe_join(
            cumulative, hot_lookup, [*keys, "week"]
        ).selectExpr(*base_columns, *feature_exprs)
    return lookup_join(
        features_df.drop("_slice"),
        lookups["product"],
        [*PRODUCT, "week"],
        spread_by=row_key,
    )


def _sort_partition_count(df: DataFrame) -> int:
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(df.count() / SORTED_ROWS_PER_TASK),
        2,
    )


def _find_hot_keys(df: DataFrame, n_partitions: int = 1) -> dict[str, DataFrame]:
    """Return the result of `estimate_hot_keys` for the client and pair levels."""
    steps = [
        partial(materialize, estimate_hot_keys(df, HISTORY_LEVELS[level], n_partitions))
        for level in CLIENT_LEVELS
    ]
    return dict(
        zip(CLIENT_LEVELS, run_concurrently(df.sparkSession, steps), strict=True)
    )


def _salt_hot_keys(df: DataFrame, row_key: str, n_partitions: int) -> DataFrame:
    """Add the hot-key flags `_busy_client` and `_busy_pair`, and the salt column `_slice`.

    Hot clients are salted by product, so a pair is split across salt values only if it is itself hot.
    """
    joined = df
    for level, hot_keys in _find_hot_keys(df, n_partitions).items():
        salt_counts = F.broadcast(
            hot_keys.withColumnRenamed("_slices", f"_{level}_slices")
        )
        joined = null_safe_join(joined, salt_counts, HISTORY_LEVELS[level])
    salt_hash = f"xxhash64(product_id, if(_pair_slices IS NULL, 0, pmod(xxhash64(`{row_key}`), _pair_slices)))"
    salting_exprs = (
        "_client_slices IS NOT NULL AS _busy_client",
        "_pair_slices IS NOT NULL AS _busy_pair",
        f"int(pmod({salt_hash}, coalesce(_client_slices, 1))) AS _slice",
    )
    return joined.selectExpr(*df.columns, *salting_exprs)


def _with_cumulative_features(
    totals: DataFrame, level: str, keys: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Add a level's lag features, computed from `n` and `total` over each key's prior weeks.

    Returns the DataFrame and the feature column names.
    """
    window = Window.partitionBy(*keys).orderBy("_week")
    prior_weeks = window.rangeBetween(Window.unboundedPreceding, -1)
    current_week = window.rangeBetween(0, 0)
    totals = totals.withColumn("_week", F.expr("bigint(week)"))

    def mean(frame: WindowSpec) -> Column:
        return F.sum("total").over(frame) / F.sum("n").over(frame)

    features = {
        f"{level}_rows": F.coalesce(F.sum("n").over(prior_weeks), F.lit(0)),
        f"{level}_mean": mean(prior_weeks),
    }
    if level == "pair":
        totals = totals.withColumn("_week_mean", mean(current_week))
        features["last_week"] = F.max(F.expr("nvl2(n, week, NULL)")).over(prior_weeks)
        features["last_mean"] = F.last("_week_mean", ignorenulls=True).over(prior_weeks)
    return totals.withColumns(features), list(features)


def _as_totals(sales: DataFrame) -> DataFrame:
    """Add the per-row count `n` and demand `total`. Both are null if the week or the demand is null."""
    return sales.withColumns(
        {
            "n": F.expr(f"if({HAS_WEEK_AND_DEMAND}, 1, NULL)"),
            "total": F.expr("nvl2(week, demand, NULL)"),
        }
    )


def _aggregate_weekly(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return totals.groupBy(*keys, "week").agg(
        F.expr("sum(n) n"), F.expr("sum(total) total")
    )


def _collect_weekly_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    weeks = F.expr("sort_array(collect_list(struct(week, n, total))) AS weeks")
    return _aggregate_weekly(totals, keys).groupBy(*keys).agg(weeks)


def _expand_to_pair_and_client(salted: DataFrame) -> DataFrame:
    """Explode each sale's totals into a pair-level row and a client-level row with a null `product_id`.

    `_of_pair` marks the pair-level row, and `_busy` flags keys that are hot at the row's level.
    """
    exploded = _as_totals(salted).withColumn(
        "_of_pair", F.expr("explode(array(true, false))")
    )
    product_id = F.expr("if(_of_pair, product_id, NULL)")
    is_hot = F.expr("if(_of_pair, _busy_pair, _busy_client)")
    return exploded.withColumns({"product_id": product_id, "_busy": is_hot})


def _weekly_sums_sql(weeks_expr: str) -> list[str]:
    """Return SQL expressions that sum `n` and `total` over an array of weekly totals."""
    return [
        f"aggregate({weeks_expr}.{name}, 0L, (sum, more) -> sum + more)"
        for name in ("n", "total")
    ]


def _merge_early_weeks(
    histories: DataFrame, first_week: int | None, keep_last: bool
) -> DataFrame:
    """Sum each key's `weeks` before `first_week` into one entry. With `keep_last`, the last of them stays separate.

    Features for rows from `first_week` onwards are unchanged, and a long history costs no more to shuffle than a
    short one.
    """
    n_early = F.aggregate(
        "weeks.week",
        F.lit(0),
        lambda acc, week: acc + (week < F.lit(first_week)).cast("int"),
    )
    n, total = _weekly_sums_sql("slice(weeks, 1, _n_merged)")
    merged = f"struct(weeks[0].week AS week, {n} AS n, {total} AS total)"
    weeks = F.expr(
        f"if(_n_merged > 1, concat(array({merged}), slice(weeks, _n_merged + 1, size(weeks))), weeks)"
    )
    return (
        histories.withColumn("_n_merged", n_early - int(keep_last))
        .withColumn("weeks", weeks)
        .drop("_n_merged")
    )


@dataclass(frozen=True)
class PastDemand:
    """History tables for pairs, products and clients. Each key has a sorted `weeks` array of labelled sales totals."""

    tables: Mapping[str, DataFrame]

    @classmethod
    def of(cls, sales: DataFrame) -> "PastDemand":
        """Aggregate weekly pair and client totals in one shuffle, then roll the pairs up to products.

        The few hot clients and pairs that span partitions are aggregated separately.
        """
        labelled = sales.filter(HAS_WEEK_AND_DEMAND).select(*ROW_COLUMNS, "demand")
        n_partitions = _sort_partition_count(labelled)
        keys = [*PAIR, "_of_pair"]
        salted = _salt_hot_keys(labelled, "week", n_partitions)
        partitioned = salted.filter("NOT (_busy_client AND _busy_pair)").repartition(
            n_partitions, *CLIENT, "_slice"
        )
        regular_totals = _collect_weekly_totals(
            _expand_to_pair_and_client(partitioned).filter("NOT _busy"),
            [*keys, "_slice"],
        ).drop("_slice")
        hot_totals = _collect_weekly_totals(
            _expand_to_pair_and_client(
                salted.filter("_busy_client OR _busy_pair")
            ).filter("_busy"),
            keys,
        )
        all_totals = materialize(regular_totals.union(hot_totals))
        pairs = all_totals.filter("_of_pair").select(*PAIR, "weeks")
        clients = all_totals.filter("NOT _of_pair").select(*CLIENT, "weeks")
        products = materialize(
            _collect_weekly_totals(pairs.select(*PRODUCT, F.inline("weeks")), PRODUCT)
        )
        return cls({"pair": pairs, "product": products, "client": clients})

    def describe(self, df: DataFrame, row_key: str) -> DataFrame:
        """Add `LAG_FEATURES`, `product_rows` and `client_rows`, computed from the weeks before each row's week.

        Each key's history is one array, so even a hot client is a single lookup row. The pair and client tables grow
        with the sales, so they are shuffled rather than broadcast, after merging the weeks that precede all of `df`.
        """
        first_week = df.select(F.min("week")).first()[0]
        hot_keys = _find_hot_keys(df)
        for level in (*CLIENT_LEVELS, "product"):
            keys = HISTORY_LEVELS[level]
            if level in CLIENT_LEVELS:
                histories = _merge_early_weeks(
                    self.tables[level], first_week, keep_last=level == "pair"
                )
                joined = salted_join(
                    df, histories, keys, "left", row_key, hot_keys[level]
                )
            else:
                joined = lookup_join(df, self.tables[level], keys, spread_by=row_key)
            n, total = _weekly_sums_sql("weeks")
            feature_exprs = [
                f"coalesce({n}, 0) AS {level}_rows",
                f"try_divide({total}, {n}) AS {level}_mean",
            ]
            if level == "pair":
                last_entry = "try_element_at(weeks, -1)"
                feature_exprs += [
                    f"{last_entry}.week AS last_week",
                    f"{last_entry}.total / {last_entry}.n AS last_mean",
                ]
            prior_weeks_df = joined.withColumn(
                "weeks", F.expr("filter(weeks, past -> past.week < week)")
            )
            df = prior_weeks_df.selectExpr(*df.columns, *feature_exprs)
        client_columns = ("client_rows", "client_mean")
        return df.select(*df.drop(*client_columns).columns, *client_columns)


@dataclass(frozen=True)
class Blend:
    """A linear model of the residual from `FALLBACK_MEAN`, with an intercept and one weight per term."""

    intercept: float
    weights: Sequence[float]

    @classmethod
    def fit(cls, features_df: DataFrame) -> "Blend":
        """Fit a weighted ridge regression on all rows. Large sales have higher variance, so they get less weight."""
        train_df = features_df.select(
            F.expr(f"demand - {FALLBACK_MEAN} AS label"),
            F.expr(f"1 / sqrt(1 + greatest({FALLBACK_MEAN}, 0)) AS weight"),
            array_to_vector(F.array(*_term_columns())).alias("features"),
        )
        n_rows, label_mean, label_stddev = train_df.selectExpr(
            "count(*)", "avg(label)", "stddev_pop(label)"
        ).first()
        if not label_stddev:
            return cls(label_mean or 0.0, [0.0] * len(TERMS))
        reg_param = PRIOR_ROWS / n_rows * label_stddev
        model = LinearRegression(
            weightCol="weight", regParam=reg_param, solver="normal"
        ).fit(train_df)
        return cls(model.intercept, model.coefficients.toArray().tolist())

    def prediction(self) -> Column:
        """Return the predicted demand for a row with lag features. It is never null or negative."""
        weighted_terms = (
            weight * term
            for weight, term in zip(self.weights, _term_columns(), strict=True)
        )
        return F.greatest(
            sum(weighted_terms, F.expr(FALLBACK_MEAN) + self.intercept), F.lit(0.0)
        ).alias("prediction")


def _term_columns() -> list[Column]:
    return [F.expr(f"coalesce(double({term}), 0)") for term in TERMS]


def build_history_features(
    sales: DataFrame,
) -> tuple[PastDemand, DataFrame, int | None]:
    """Return the history tables, materialized lag features and latest week of the sales with a week and a demand."""
    history = PastDemand.of(sales)
    labelled = sales.filter(HAS_WEEK_AND_DEMAND)
    features_df = materialize(
        with_past_demand(labelled.select("row_id", *ROW_COLUMNS, "demand"), "row_id")
    )
    return history, features_df, features_df.select(F.max("week")).first()[0]


def lagged_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute client and product lag features for every sale and request, using only prior weeks."""
    inputs = Inputs(spark, data_dir)
    sources = {
        "sale": inputs.sales.selectExpr("row_id AS source_id", *ROW_COLUMNS, "demand"),
        "request": inputs.requests.selectExpr(
            "request_id AS source_id", *ROW_COLUMNS, "NULL::int AS demand"
        ),
    }
    features_df = with_past_demand(union_tables(sources, "source"), "source_id")
    return features_df.select("source", "source_id", "week", *LAG_FEATURES)


def train_lagged_model(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Backtest the lagged demand model on the latest week, then refit it on all weeks and save it.

    Writes the RMSE of the model and of the group-mean baseline on the same rows, and returns the
    backtest predictions.
    """
    outputs = Outputs(spark, out_dir)
    history, features_df, latest_week = build_history_features(
        Inputs(spark, data_dir).sales
    )
    train_df = features_df.filter(F.col("week") < latest_week)
    test_df = features_df.filter(F.col("week") == latest_week)
    backtest_model, final_model = run_concurrently(
        spark, [partial(Blend.fit, train_df), partial(Blend.fit, features_df)]
    )

    global_mean = train_df.select(F.avg("demand")).scalar()
    baseline = F.coalesce(
        *(f"{level}_mean" for level in HISTORY_LEVELS), global_mean
    ).alias("baseline")
    backtest = outputs.publish(
        "lagged_backtest",
        test_df.select(
            "row_id", "week", "demand", backtest_model.prediction(), baseline
        ),
    )
    metrics = (
        rmse("demand", "prediction").alias("model_rmse"),
        rmse("demand", "baseline").alias("baseline_rmse"),
    )
    outputs.publish(
        "lagged_errors",
        backtest.groupBy("week").agg(F.count("*").alias("n_rows"), *metrics),
    )

    def write_history(path: str) -> None:
        run_concurrently(
            spark,
            [
                partial(Outputs(spark, path).publish, *table)
                for table in history.tables.items()
            ],
        )

    metadata = {"intercept": final_model.intercept, "weights": final_model.weights}
    PartFolder(spark, outputs.path(LAGGED_MODEL_FOLDER)).add(
        write_history, metadata, "model"
    )
    return backtest


def score_lagged_requests(
    spark: SparkSession, data_dir: str, out_dir: str
) -> DataFrame:
    """Write forecasts from the lagged demand model saved in `out_dir`, partitioned by week. Does not read sales."""
    requests = Inputs(spark, data_dir).requests
    outputs = Outputs(spark, out_dir)
    versions = PartFolder(spark, outputs.path(LAGGED_MODEL_FOLDER))
    latest_version = versions.newest()
    history = PastDemand(
        {
            level: Outputs(spark, latest_version.path).read(level)
            for level in HISTORY_LEVELS
        }
    )
    prediction = Blend(**versions.note(latest_version)).prediction()
    forecasts = history.describe(requests, "request_id").select(
        *requests.columns, prediction
    )
    return outputs.publish("lagged_forecasts", forecasts, partition_by=["week"])


def lagged_demand_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the lagged demand model and return forecasts for the held-out latest week and all requests."""
    output_dir = Outputs(spark, out_dir).folder
    output_columns = ("week", "demand", "prediction")
    backtest = train_lagged_model(spark, data_dir, output_dir)
    requests = score_lagged_requests(spark, data_dir, output_dir).withColumn(
        "demand", F.lit(None).cast("int")
    )
    sources = {
        "backtest": backtest.selectExpr("row_id AS source_id", *output_columns),
        "request": requests.selectExpr("request_id AS source_id", *output_columns),
    }
    return union_tables(sources, "source")
