"""Ad hoc SQL queries over CSV files, without loading them first."""

from collections.abc import Mapping, Sequence
from functools import partial
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import run_concurrently
from shelfcast.sources.csv_files import read_csv
from shelfcast.sources.deliveries import read_lines, validate_sales_lines
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import HEADER_NAMES, SALE_COLUMNS

DEMAND_BY_WEEK_AND_CHANNEL = """
    SELECT Semana AS week, Canal_ID AS channel_id,
           count(*) AS n_rows, sum(Demanda_uni_equil) AS total_demand
    FROM file
    GROUP BY Semana, Canal_ID
"""

# Temp views are session-scoped, so a lock prevents view name collisions between threads.
_VIEW_LOCK = Lock()


class CsvTable(NamedTuple):
    """A CSV file, or a directory of CSV files with the same columns, and its SQL table name."""

    name: str
    path: str
    separator: str = ","


def run_statement(
    spark: SparkSession, statement: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run any Spark SQL statement, including DESCRIBE and EXPLAIN, with `tables` registered as temp views.

    The views exist only while the statement is analysed. Any temp views they shadow are restored afterwards.
    """
    with _VIEW_LOCK:
        existing = map(
            spark.catalog.getTable, filter(spark.catalog.tableExists, tables)
        )
        shadowed_views = {
            view.name: spark.table(view.name) for view in existing if view.isTemporary
        }
        try:
            for name, df in tables.items():
                df.createOrReplaceTempView(name)
            return spark.sql(statement)
        finally:
            for name in tables:
                spark.catalog.dropTempView(name)
            for name, df in shadowed_views.items():
                df.createTempView(name)


def query_csv_tables(
    spark: SparkSession, query: str, tables: Sequence[CsvTable]
) -> DataFrame:
    """Run a SQL statement over arbitrary CSV tables, inferring each schema from its header and values."""
    dfs = run_concurrently(
        spark,
        [
            partial(read_csv, spark, path, sep=separator)
            for _, path, separator in tables
        ],
    )
    return run_statement(
        spark, query, {name: df for (name, *_), df in zip(tables, dfs, strict=True)}
    )


def query_sales_lines(lines: DataFrame, query: str, separator: str = ",") -> DataFrame:
    """Run a Spark SQL statement over the valid sales lines, exposed as the table ``file``.

    The table's columns are typed and use the CSV header names.
    """
    columns = [f"{name} AS {HEADER_NAMES[name]}" for name in SALE_COLUMNS]
    accepted = validate_sales_lines(lines, separator).filter("outcome = 'accepted'")
    return run_statement(
        lines.sparkSession, query, {"file": accepted.selectExpr(*columns)}
    )


def query_sales_files(
    spark: SparkSession, path: str, query: str, separator: str = ","
) -> DataFrame:
    """Run a Spark SQL query over the sales CSV files at a path, exposed as the table ``file``."""
    return query_sales_lines(read_lines(spark, path), query, separator)


def csv_sql_query(
    spark: SparkSession,
    data_dir: str,
    query: str = DEMAND_BY_WEEK_AND_CHANNEL,
    separator: str = ",",
) -> DataFrame:
    """Run a SQL query over the incoming sales files. Defaults to demand per week and channel."""
    return query_sales_lines(
        Inputs(spark, data_dir).read("sales_csv_lines"), query, separator
    )
