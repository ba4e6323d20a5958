"""Full and sampled CSV exports of sales."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.sampling import sample_exact
from shelfcast.plans.prepare.dimensions import Lookups
from shelfcast.plans.prepare.history import SAMPLE_SEED
from shelfcast.sources.csv_files import read_csv, write_csv
from shelfcast.sources.inputs import Inputs, replace_nans_with_null
from shelfcast.sources.schemas import TABLE_SCHEMAS
from shelfcast.sources.stored import Outputs, PartFolder

EXPORT_COLUMNS = (
    "row_id",
    "week",
    "client_name",
    "short_name",
    "weight",
    "state",
    "demand",
)
EXTRACT_SIZE = 1_000_000


def extract_sample(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    size: int = EXTRACT_SIZE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Draw a uniform sample of exact size from sales CSV files and write it to a new CSV directory.

    Returns the sample as read back from the written files.
    """
    schema = TABLE_SCHEMAS["weekly_sales"]
    sales = replace_nans_with_null(
        read_csv(spark, input_path, schema, position_column="row_id"), schema
    )
    write_csv(sample_exact(sales, size, "row_id", seed), output_path)
    return read_csv(spark, output_path, schema)


def csv_export_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the enriched sales as CSV and return the rows read back from the exported files."""
    inputs = Inputs(spark, data_dir)
    enriched = (
        Lookups.build(inputs).enrich(inputs.sales, names=True).select(*EXPORT_COLUMNS)
    )
    schema = dict(enriched.dtypes)
    exports = PartFolder(spark, Outputs(spark, out_dir).path("sales_export"))
    export = exports.add(lambda path: write_csv(enriched, path), note=schema)
    return read_csv(spark, export.path, schema, line_feeds=True)
