"""Command-line interface with one subcommand per job and options derived from the job's signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.boosting import Boosting
from shelfcast.plans.clients import discovery, names, rules
from shelfcast.plans.forecast import (
    analysis,
    backtests,
    baselines,
    estimates,
    fitting,
    horizon,
    lagged,
    replenishment,
)
from shelfcast.plans.ingest import exporting, loading, querying
from shelfcast.plans.prepare import dimensions, features, history
from shelfcast.plans.quality import audits, catalogue, profiles
from shelfcast.plans.reports import (
    brands,
    charts,
    exploratory,
    measures,
    patterns,
    products,
    shares,
)
from shelfcast.plans.upkeep import new_clients, sales_feed
from shelfcast.session import build_session
from shelfcast.streaming import launch

Job = Callable[..., DataFrame]

JOBS: tuple[Job, ...] = (
    loading.load_source_files,
    loading.load_inbox,
    loading.sales_csv_load,
    loading.client_csv_load,
    loading.csv_reject_summary,
    loading.csv_type_inference,
    querying.csv_sql_query,
    querying.query_sales_files,
    querying.query_csv_tables,
    exporting.extract_sample,
    exporting.csv_export_round_trip,
    dimensions.client_dimension,
    dimensions.product_dimension,
    dimensions.enriched_sales,
    features.imputation_means,
    features.category_levels,
    features.training_table,
    features.feature_matrix,
    features.horizon_features,
    history.sample_reproducible,
    history.sales_in_week_order,
    history.sales_keep_first,
    profiles.schema_profile,
    profiles.distinct_counts,
    profiles.lookup_distinct_counts,
    profiles.approx_distinct_counts,
    profiles.missing_value_profile,
    audits.duplicate_key_audit,
    audits.repeated_client_ids,
    audits.adjusted_demand_audit,
    audits.join_coverage_audit,
    catalogue.product_alias_groups,
    catalogue.pack_size_audit,
    catalogue.state_spelling_audit,
    names.client_name_frequency,
    names.keyword_name_frequency,
    names.client_type_frequency,
    names.unclassified_name_terms,
    names.approx_frequent_names,
    rules.rule_chain_relabel,
    rules.keyword_rule_hits,
    rules.rule_change_impact,
    discovery.client_type_discovery,
    shares.demand_by_product,
    shares.demand_by_client_type,
    shares.demand_by_state,
    shares.top_products_per_state_week,
    shares.client_demand_ranking,
    brands.brand_demand_by_client_type,
    brands.brand_mix_vs_overall,
    brands.brand_drill_down,
    patterns.pattern_demand_search,
    measures.grouped_measure_summary,
    charts.weekly_mean_demand,
    charts.share_bar_series,
    charts.correlation_matrix,
    products.product_level_order,
    products.return_rate_by_product,
    products.approx_demand_quantiles,
    products.approx_client_reach,
    products.sampled_demand_shares,
    exploratory.demand_report,
    estimates.estimate_residuals,
    estimates.estimate_metrics,
    estimates.weekly_actual_vs_estimate,
    estimates.estimate_error_by_segment,
    baselines.mean_cascade_forecast,
    baselines.baseline_backtest,
    baselines.depot_stock_plan,
    baselines.horizon_cold_start,
    baselines.id_effects_fit,
    fitting.feature_error_floor,
    fitting.demand_model_fit,
    fitting.model_parameter_sweep,
    fitting.training_log,
    fitting.feature_importance,
    backtests.holdout_backtest,
    backtests.sample_vs_full_fit,
    backtests.model_vs_staff,
    backtests.early_stopped_fit,
    horizon.train_forecast_model,
    horizon.score_requests,
    horizon.horizon_forecast,
    lagged.lagged_demand_features,
    lagged.train_lagged_model,
    lagged.score_lagged_requests,
    lagged.lagged_demand_forecast,
    replenishment.shelf_replenishment,
    analysis.demand_analysis_run,
    sales_feed.sales_feed_merge,
    sales_feed.weekly_summary_refresh,
    new_clients.client_dimension_merge,
    launch.watch_sales_files,
    launch.watch_feed,
    launch.watch_clients,
    launch.watch_weekly_demand,
    launch.watch_segment_demand,
    launch.watch_estimate_error,
    launch.watch_requests,
)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        "shelfcast", description="Demand analytics and forecasting."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_options(parameter)
            )
        subparser.add_argument(
            "--save", metavar="DIR", help="write the result here, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job selected on the command line and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    job, output_path, n_rows, conf = (
        options.pop(name) for name in ("job", "save", "show", "conf")
    )
    spark = spark or build_session(
        settings=dict(setting.split("=", 1) for setting in conf)
    )
    result_df = job(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
        result_df = spark.read.parquet(output_path)
    result_df.show(n_rows, truncate=60)


def _argument_options(parameter: inspect.Parameter) -> dict:
    """Return the `add_argument` keyword arguments for a job parameter."""
    default = parameter.default
    if parameter.annotation == Sequence[querying.CsvTable]:
        return {
            "required": True,
            "action": "append",
            "nargs": 3,
            "metavar": ("NAME", "PATH", "SEPARATOR"),
        }
    if default is parameter.empty:
        return {"required": True}
    if default is None:
        return {}
    is_multi_value = isinstance(default, tuple)
    example = default[0] if is_multi_value else default
    kwargs = {
        "default": default,
        "nargs": "+" if is_multi_value else None,
        "help": "default: %(default)s",
    }
    if isinstance(example, Boosting):
        return kwargs | {
            "type": lambda text: _parse_boosting_overrides(example, text),
            "metavar": "NAME=VALUE,...",
        }
    return kwargs | {"type": type(example)}


def _parse_boosting_overrides(base: Boosting, text: str) -> Boosting:
    """Return a copy of `base` with overrides parsed from a string such as ``max_depth=6,n_rounds=20``."""
    field_types = {field.name: field.type for field in fields(Boosting)}
    overrides = dict(item.split("=") for item in text.split(","))
    if not overrides.keys() <= field_types.keys():
        raise argparse.ArgumentTypeError(f"the settings are {', '.join(field_types)}")
    return replace(
        base, **{name: field_types[name](value) for name, value in overrides.items()}
    )
