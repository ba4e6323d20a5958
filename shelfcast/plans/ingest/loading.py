"""Loading and profiling of incoming CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import csv_fields
from shelfcast.operators.ranking import category_share
from shelfcast.operators.stacking import union_tables
from shelfcast.session import run_concurrently
from shelfcast.sources import deliveries
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.intake import DELIVERED_SCHEMAS, Intake
from shelfcast.sources.schemas import CORE_TABLES
from shelfcast.sources.stored import Outputs


def load_source_files(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Load the four core tables from ``<table>.csv`` directories of files without row ids.

    Each file is parsed using its own header, and a missing column fails the job. Row ids are
    assigned in file order, continuing after previously loaded files, so a `row_id` never changes.
    `out_dir` can then be used as the data directory of any job. Returns all stored records, each
    with its `table_name` and `record_no`.
    """
    intake = Intake(Outputs(spark, out_dir))
    merged_schema = {
        name: dtype
        for schema in DELIVERED_SCHEMAS.values()
        for name, dtype in schema.items()
    }

    def load_table(table: str) -> DataFrame:
        intake.load_table(table, f"{source_dir}/{table}.csv")
        aligned_columns = (
            name if name in DELIVERED_SCHEMAS[table] else f"NULL::{dtype} AS {name}"
            for name, dtype in merged_schema.items()
        )
        return intake.records(table).selectExpr("row_id AS record_no", *aligned_columns)

    loaded_tables = run_concurrently(
        spark, [partial(load_table, table) for table in CORE_TABLES]
    )
    return union_tables(
        dict(zip(CORE_TABLES, loaded_tables, strict=True)), "table_name"
    )


def load_inbox(spark: SparkSession, inbox_dir: str, out_dir: str) -> DataFrame:
    """Load new files from a shared inbox directory, routing each file to a table based on its header.

    Files with a missing column or a malformed record are rejected, and the rest load as in
    `load_source_files`. Returns the manifest: every file seen so far with its table, outcome, missing
    columns and errors, and whether it was `altered` after loading. Files that need attention sort first.
    """
    intake = Intake(Outputs(spark, out_dir))
    intake.load_inbox(inbox_dir)
    altered = intake.altered_files(inbox_dir).selectExpr(
        "file_name", "'loaded' AS outcome", "true AS altered"
    )
    manifest = (
        intake.manifest()
        .join(altered, ["file_name", "outcome"], "left")
        .fillna({"altered": False})
    )
    return manifest.orderBy(F.desc("outcome"), F.desc("altered"), "file_name")


def sales_csv_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load incoming sales files into a typed table partitioned by week, and quarantine invalid lines.

    Columns are matched by header name. Previously loaded files are skipped.
    """
    target = deliveries.sales_deliveries(Outputs(spark, out_dir))
    Inputs(spark, data_dir).deliver("sales_csv_lines", target)
    return target.accepted()


def client_csv_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load incoming client files into a typed table, and quarantine invalid lines.

    Case and whitespace in names are preserved. Previously loaded files are skipped.
    """
    target = deliveries.client_deliveries(Outputs(spark, out_dir))
    Inputs(spark, data_dir).deliver("client_csv_lines", target)
    return target.accepted()


def csv_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each incoming sales file by validation outcome: accepted, or the rejection reason."""
    validated = deliveries.validate_sales_lines(
        Inputs(spark, data_dir).read("sales_csv_lines")
    )
    counts = (
        validated.filter("NOT is_header")
        .groupBy("file_name", "outcome")
        .agg(F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id"))
    )
    return counts.withColumn("pct", category_share("n_lines", within=["file_name"]))


def infer_column_types(lines: DataFrame, separator: str = ",") -> DataFrame:
    """Return one row per file and header field, with its `n_values` and `inferred_type`.

    Uses every line whose field count matches its header, without sampling.
    """
    headers = deliveries.file_headers(lines, separator)
    field_counts = headers.selectExpr(
        "file_name", "header_id", "array_size(names) AS n_names"
    )
    values = (
        deliveries.split_lines(lines, field_counts, separator)
        .filter("NOT is_header AND array_size(fields) = n_names")
        .selectExpr("file_name", "posexplode(fields) AS (place, field)")
        .filter(~csv_fields.is_missing("field"))
    )
    type_index = csv_fields.infer_type_index(
        csv_fields.without_enclosing_quotes(F.col("field"))
    )
    column_stats = values.groupBy("file_name", "place").agg(
        F.count("*").alias("n_values"), F.max(type_index).alias("widest")
    )
    columns = headers.selectExpr(
        "file_name", "posexplode(names) AS (place, column_name)"
    )
    return (
        columns.join(column_stats, ["file_name", "place"], "left")
        .fillna(0, subset=["n_values", "widest"])
        .select(
            "file_name",
            F.expr("place + 1 AS column_no"),
            "column_name",
            "n_values",
            F.get(F.lit(list(csv_fields.INFERRED_TYPES)), "widest").alias(
                "inferred_type"
            ),
        )
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each incoming sales file to detect schema drift."""
    return infer_column_types(Inputs(spark, data_dir).read("sales_csv_lines"))
