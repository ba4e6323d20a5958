"""Read a job's input tables from a folder."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.sources.csv_files import read_csv
from shelfcast.sources.deliveries import LoadedDeliveries, read_lines
from shelfcast.sources.schemas import (
    DELIVERED_LINE_COLUMNS,
    POSITION_COLUMNS,
    TABLE_SCHEMAS,
    Columns,
    MissingColumnsError,
    to_ddl,
)
from shelfcast.sources.stored import StoredTable
from shelfcast.workspace import get_path_fingerprint, exists


def replace_nans_with_null(df: DataFrame, columns: Columns) -> DataFrame:
    """Replace NaN with null in double columns so missing values have a single representation."""
    double_columns = [
        name for name, data_type in columns.items() if data_type == "double"
    ]
    if not double_columns:
        return df
    return df.withColumns(
        {name: F.expr(f"nanvl(`{name}`, NULL)") for name in double_columns}
    )


class Inputs:
    """An input folder with one ``<table>.parquet`` or ``<table>.csv`` file or subfolder per table.

    Only the tables a job uses are required. A table of delivered lines may also be supplied as raw
    files in a ``<table>.csv`` subfolder. The output folder of `load_source_files`, which stores each
    table under ``<table>``, is also supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def locate(self, table: str) -> str | None:
        """Return the table's path, or None if it does not exist."""
        paths = (
            f"{self.folder}/{table}{extension}"
            for extension in (".parquet", ".csv", "")
        )
        return next((path for path in paths if exists(self.spark, path)), None)

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema, replacing NaN with null. Raise if a column is missing."""
        columns = TABLE_SCHEMAS[table]
        path = self._require(table)
        if path.endswith(".parquet"):
            # With an explicit schema, Spark would silently read a missing column as all nulls.
            actual_columns = {
                name.lower() for name in self.spark.read.parquet(path).columns
            }
            if missing := [name for name in columns if name not in actual_columns]:
                raise MissingColumnsError(path, missing)
            df = self.spark.read.schema(to_ddl(columns)).parquet(path)
        elif not path.endswith(".csv"):
            df = StoredTable(self.spark, path).read().select(*columns)
        elif columns is DELIVERED_LINE_COLUMNS:
            df = read_lines(self.spark, path)
        else:
            df = read_csv(self.spark, path, columns, POSITION_COLUMNS.get(table))
        return replace_nans_with_null(df, columns)

    def deliver(self, table: str, target: LoadedDeliveries) -> None:
        """Load a table of delivered lines, or the equivalent raw CSV files, into `target`."""
        path = self._require(table)
        if path.endswith(".csv"):
            target.load_folder(path)
        else:
            target.load(self.read(table))

    def describe_files(self, *tables: str) -> str:
        """Return a fingerprint that changes when the given tables' files change."""
        return "\n".join(
            get_path_fingerprint(self.spark, self._require(table)) for table in tables
        )

    @cached_property
    def sales(self) -> DataFrame:
        """The sales history."""
        return self.read("weekly_sales")

    @cached_property
    def client_list(self) -> DataFrame:
        """The raw client list, which may contain duplicate IDs."""
        return self.read("client_list")

    @cached_property
    def product_list(self) -> DataFrame:
        """The raw product catalogue."""
        return self.read("products")

    @cached_property
    def depots(self) -> DataFrame:
        """The depots with their town and state."""
        return self.read("depots")

    @cached_property
    def requests(self) -> DataFrame:
        """The forecast requests, containing only key columns."""
        return self.read("forecast_requests")

    def _require(self, table: str) -> str:
        path = self.locate(table)
        if path is None:
            raise FileNotFoundError(
                f"{self.folder} holds neither {table}.parquet nor {table}.csv"
            )
        return path
