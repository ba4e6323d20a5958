"""Ingest delivered CSV files with varying column layouts and possibly malformed lines.

Deliveries are represented as a DataFrame of lines, `(line_id, file_name, line_text)`, where each file's
lowest `line_id` is its header. Only headers are aggregated per file; lines are validated without
grouping by file, so a single large file is still processed in parallel.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import csv_fields
from shelfcast.operators.joins import lookup_join
from shelfcast.operators.ranking import with_partition_position
from shelfcast.sources.csv_files import read_file_blocks, number_blocks
from shelfcast.sources.listing import file_batches, list_files, reader_path
from shelfcast.sources.schemas import DELIVERED_LINE_COLUMNS, HEADER_NAMES, SALE_COLUMNS
from shelfcast.sources.stored import Outputs, StoredTable

VALIDATED_LINE_COLUMNS = (*DELIVERED_LINE_COLUMNS, "is_header", "outcome")


def number_lines(blocks: DataFrame, after: int = 0) -> DataFrame:
    """Convert `read_file_blocks` output to lines, numbered sequentially across files from ``after + 1``."""
    return number_blocks(with_partition_position(blocks), "line_id", after).select(
        *DELIVERED_LINE_COLUMNS
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at `path` as a DataFrame of lines. Each file is identified by its full path."""
    return number_lines(read_file_blocks(spark.read, path))


def header_ids(lines: DataFrame) -> DataFrame:
    """Return one row per file, with the ID of its first line as `header_id`."""
    return lines.groupBy("file_name").agg(F.min("line_id").alias("header_id"))


def file_headers(lines: DataFrame, separator: str = ",") -> DataFrame:
    """Return each file's `header_id` and unquoted column `names` (null if the header is blank)."""
    candidates = lines.withColumnRenamed("line_id", "header_id")
    headers = lookup_join(
        candidates, header_ids(lines), ["file_name", "header_id"], "left_semi"
    )
    fields = csv_fields.split_fields(_clean_line_text(), separator)
    names = F.transform(fields, csv_fields.without_enclosing_quotes)
    return headers.select("file_name", "header_id", names.alias("names"))


def split_lines(
    lines: DataFrame, headers: DataFrame, separator: str = ","
) -> DataFrame:
    """Join each line to its file's row in `headers` and add `is_header`, `text` and `fields`.

    `text` and `fields` are null for blank lines.
    """
    joined = lookup_join(lines, headers, ["file_name"], spread_by="line_id")
    flagged = joined.withColumns(
        {"is_header": F.expr("line_id = header_id"), "text": _clean_line_text()}
    )
    fields = csv_fields.split_fields(F.col("text"), separator)
    return flagged.withColumn("fields", _evaluate_once(fields))


def _evaluate_once(column: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark does not inline it into every filter on it."""
    return F.explode(F.array(column))


def _clean_line_text() -> Column:
    return F.nullif(csv_fields.strip_carriage_return("line_text"), F.lit(""))


def validate_sales_lines(lines: DataFrame, separator: str = ",") -> DataFrame:
    """Add the eleven typed sales columns, resolved by header name, and an `outcome` to every line.

    The outcome is the first match of: ``header``, ``blank``, ``bad_header`` (the file is missing a
    column), ``field_count``, ``bad_value`` or ``accepted``.
    """
    positions_sql = ", ".join(
        f"array_position(names, '{HEADER_NAMES[name]}')" for name in SALE_COLUMNS
    )
    layouts = file_headers(lines, separator).selectExpr(
        "file_name",
        "header_id",
        "array_size(names) AS n_names",
        f"cast(array({positions_sql}) AS array<int>) AS places",
        f"coalesce(least({positions_sql}) > 0, false) AS complete",
    )
    ordered_fields_sql = ", ".join(
        f"get(fields, places[{i}] - 1)" for i in range(len(SALE_COLUMNS))
    )
    parsed = (
        split_lines(lines, layouts, separator)
        .withColumn("record", F.expr(f"concat_ws(',', {ordered_fields_sql})"))
        .withColumn(
            "sale",
            _evaluate_once(csv_fields.parse_numbers(F.col("record"), SALE_COLUMNS)),
        )
    )
    outcome_sql = """CASE
        WHEN is_header THEN 'header'
        WHEN fields IS NULL THEN 'blank'
        WHEN NOT complete THEN 'bad_header'
        WHEN array_size(fields) != n_names THEN 'field_count'
        WHEN greatest(abs(sale.sold_amount), abs(sale.returned_amount)) = double('inf') THEN 'bad_value'
        WHEN sale IS NOT NULL AND sale.overflow IS NULL THEN 'accepted'
        ELSE 'bad_value' END"""
    return (
        parsed.withColumn("outcome", F.expr(outcome_sql))
        .select(*VALIDATED_LINE_COLUMNS, "sale.*")
        .drop("overflow")
    )


def validate_client_lines(lines: DataFrame) -> DataFrame:
    """Add `client_id`, `client_name` and an `outcome` to every line of the client files.

    The outcome is the first match of: ``header``, ``blank``, ``bad_quoting``, ``field_count``,
    ``bad_value`` or ``accepted``. Records never span lines, so an unclosed quote invalidates only one line.
    """
    raw_fields = split_lines(lines, header_ids(lines)).selectExpr(
        "*", "get(fields, 0) AS raw_id", "get(fields, 1) AS raw_name"
    )
    field_pattern = csv_fields.WELL_FORMED_FIELD_PATTERN
    parsed = raw_fields.withColumns(
        {
            "client_id": csv_fields.parse_whole_number("raw_id", "bigint"),
            "client_name": csv_fields.parse_text("raw_name"),
            "missing_id": csv_fields.is_missing("raw_id"),
            "well_formed": F.col("text").rlike(
                rf"\A{field_pattern}(?:,{field_pattern})*+\z"
            ),
        }
    )
    outcome_sql = """CASE
        WHEN is_header THEN 'header'
        WHEN fields IS NULL THEN 'blank'
        WHEN NOT well_formed THEN 'bad_quoting'
        WHEN array_size(fields) != 2 THEN 'field_count'
        WHEN client_id IS NOT NULL OR missing_id THEN 'accepted'
        ELSE 'bad_value' END"""
    validated = parsed.withColumn("outcome", F.expr(outcome_sql))
    return validated.select(*VALIDATED_LINE_COLUMNS, "client_id", "client_name")


class LoadedDeliveries:
    """A table of ingested deliveries, with each file loaded exactly once.

    A single write populates three zones: ``accepted`` (typed rows), ``quarantine`` (rejected lines)
    and ``header`` (one line per file, used as the manifest of loaded files). Lines are therefore
    parsed only once, and the zones stay consistent if a job is interrupted.
    """

    def __init__(
        self,
        table: StoredTable,
        validate: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
    ):
        self._table = table
        self._validate = validate
        self._partition_by = ["zone", *partition_by]

    def load(self, lines: DataFrame) -> None:
        """Load `lines`, skipping files that are already loaded. `lines` must contain complete files."""
        if self._table.parts():
            loaded_files = self._zone("header").select("file_name")
            lines = lookup_join(
                lines, loaded_files, ["file_name"], "left_anti", spread_by="line_id"
            )
            if lines.isEmpty():
                return
        validated = self._validate(lines)
        value_columns = [
            name for name in validated.columns if name not in VALIDATED_LINE_COLUMNS
        ]
        with_zone = validated.selectExpr(
            "line_id",
            "file_name",
            *(
                f"if(outcome = 'accepted', {name}, NULL) AS {name}"
                for name in value_columns
            ),
            "nullif(outcome, 'accepted') AS reason",
            "if(outcome = 'accepted', NULL, line_text) AS line_text",
            """explode(CASE
                WHEN outcome IN ('accepted', 'header') THEN array(outcome)
                WHEN outcome != 'blank' THEN array('quarantine') END) AS zone""",
        )
        self._table.write(with_zone, self._partition_by)

    def load_blocks(self, blocks: DataFrame) -> None:
        """Load the output of `read_file_blocks`, continuing from the highest stored `line_id`."""
        self.load(number_lines(blocks, after=self._table.last_number("line_id")))

    def load_folder(self, path: str) -> None:
        """Load the new files at `path` without opening those that are already loaded."""
        spark = self._table.spark
        if not self._table.parts():
            self.load_blocks(read_file_blocks(spark.read, path))
            return
        for batch in file_batches(
            list_files(spark, path).join(self._zone("header"), "file_name", "left_anti")
        ):
            self.load_blocks(
                read_file_blocks(
                    spark.read, [reader_path(file.file_name) for file in batch]
                )
            )

    def n_loads(self) -> int:
        """Return the number of committed loads."""
        return len(self._table.parts())

    def accepted(self, after_loads: int = 0) -> DataFrame:
        """Return accepted rows with their `line_id` and `file_name`, skipping the first `after_loads` loads."""
        return self._zone("accepted", after_loads).drop("reason", "line_text", "zone")

    def quarantine(self) -> DataFrame:
        """Return the raw rejected lines from all loaded files, each with its rejection `reason`."""
        return self._zone("quarantine").select(
            "file_name", "line_id", "reason", "line_text"
        )

    def _zone(self, zone: str, after_loads: int = 0) -> DataFrame:
        return self._table.read(self._table.parts()[after_loads:], f"zone={zone}")


def sales_deliveries(outputs: Outputs) -> LoadedDeliveries:
    """Return the sales deliveries table in `outputs`, partitioned by week."""
    return LoadedDeliveries(
        outputs.table("sales_deliveries"), validate_sales_lines, ["week"]
    )


def client_deliveries(outputs: Outputs) -> LoadedDeliveries:
    """Return the client deliveries table in `outputs`."""
    return LoadedDeliveries(outputs.table("client_deliveries"), validate_client_lines)
