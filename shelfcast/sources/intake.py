"""Append delivered CSV files to the four core tables, ingesting each file exactly once.

Records are committed atomically with the manifest rows for their source files. New files are
discovered using only the folder listing and the manifest.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F

from shelfcast.operators.joins import lookup_join, null_safe_join
from shelfcast.operators.ranking import with_partition_position
from shelfcast.operators.stacking import union_tables
from shelfcast.session import run_concurrently, create_local_dataframe
from shelfcast.sources.csv_files import (
    FileGroup,
    count_blocks,
    read_csv_blocks,
    group_files,
    number_blocks,
)
from shelfcast.sources.inputs import replace_nans_with_null
from shelfcast.sources.listing import (
    FILES_PER_BATCH,
    file_batches,
    list_files,
    reader_path,
)
from shelfcast.sources.schemas import CORE_TABLES, TABLE_SCHEMAS, Columns
from shelfcast.sources.stored import Outputs
from shelfcast.workspace import materialize

# Required columns for each table's delivered files.
DELIVERED_SCHEMAS = {
    table: {
        name: data_type
        for name, data_type in TABLE_SCHEMAS[table].items()
        if name != "row_id"
    }
    for table in CORE_TABLES
}

REJECTED_FILES_TABLE = "refused_files"
MANIFEST_FOLDER = "_manifest/files"
FILE_LISTING_SCHEMA = "file_name string, n_bytes bigint, modified_ms bigint"
MANIFEST_SCHEMA = (
    f"{FILE_LISTING_SCHEMA}, n_lines bigint, table_name string, outcome string, missing_columns array<string>, "
    "n_records bigint, first_row_id bigint, n_faults bigint, first_fault string"
)

# (file group, target table, load outcome, missing columns)
Outcome = tuple[FileGroup, str | None, str, list[str]]


class Intake:
    """Ingest files into the core tables of an output folder and track them in a manifest.

    Row IDs are assigned in file order, continuing after the stored records, so a `row_id` never
    changes. Files are processed `batch_files` at a time and must not change once loaded.
    """

    def __init__(self, outputs: Outputs, batch_files: int = FILES_PER_BATCH):
        self._outputs = outputs
        self._spark = outputs.spark
        self._batch_files = batch_files

    def load_table(self, table: str, path: str) -> None:
        """Load the new files under `path` into one table. A missing column or a malformed record fails the job."""
        for batch in file_batches(self.new_files(path, [table]), self._batch_files):
            self._append(table, self._groups(batch), batch, strict=True)
        self._create(table)

    def load_inbox(self, path: str) -> None:
        """Load each new file under `path` into the table whose columns best match its header.

        A file with a missing column, no matching table or a malformed record is rejected entirely,
        without blocking other files. It is retried only if it is replaced.
        """
        for batch in file_batches(self.new_files(path), self._batch_files):
            groups_by_table = defaultdict(list)
            for group in self._groups(batch):
                table = match_table_by_header(group)
                groups_by_table[
                    (
                        table
                        if table and not group.missing(DELIVERED_SCHEMAS[table])
                        else REJECTED_FILES_TABLE
                    )
                ].append(group)
            tasks = (
                [
                    partial(
                        self._refuse, groups_by_table.pop(REJECTED_FILES_TABLE), batch
                    )
                ]
                if REJECTED_FILES_TABLE in groups_by_table
                else []
            )
            tasks += [
                partial(self._append, *item, batch, strict=False)
                for item in groups_by_table.items()
            ]
            run_concurrently(self._spark, tasks)
        run_concurrently(
            self._spark, [partial(self._create, table) for table in CORE_TABLES]
        )

    def new_files(
        self, path: str, tables: Sequence[str] = (*CORE_TABLES, REJECTED_FILES_TABLE)
    ) -> DataFrame:
        """Return files under `path` that are absent from these tables' manifests or changed since rejection."""
        processed = self.manifest(tables).select(F.struct("*").alias("seen"))
        unchanged_sql = "n_bytes = seen.n_bytes AND modified_ms = seen.modified_ms"
        join_condition = F.expr(
            f"file_name = seen.file_name AND (seen.outcome = 'loaded' OR {unchanged_sql})"
        )
        return list_files(self._spark, path).join(
            processed, join_condition, "left_anti"
        )

    def altered_files(self, path: str) -> DataFrame:
        """Return the `file_name` of each loaded file whose size has changed, e.g. one loaded mid-write."""
        loaded = (
            self.manifest()
            .filter("outcome = 'loaded'")
            .selectExpr("file_name", "n_bytes AS n_loaded")
        )
        return (
            list_files(self._spark, path)
            .join(loaded, "file_name")
            .filter("n_bytes != n_loaded")
            .select("file_name")
        )

    def manifest(
        self, tables: Sequence[str] = (*CORE_TABLES, REJECTED_FILES_TABLE)
    ) -> DataFrame:
        """Return one `MANIFEST_SCHEMA` row per processed file. The outcome is ``loaded`` or ``refused``.

        `n_faults` and `first_fault` are null unless the file was rejected for malformed records.
        """
        parts = (
            part for table in tables for part in self._outputs.table(table).parts()
        )
        return self._spark.read.schema(MANIFEST_SCHEMA).parquet(
            *(f"{part.path}/{MANIFEST_FOLDER}" for part in parts)
        )

    def records(self, table: str) -> DataFrame:
        """Return a table's stored records, including `row_id` and `file_name`."""
        return self._outputs.table(table).read()

    def column_report(self, delivery: Column) -> DataFrame:
        """Return `status`, `n_values` and `n_distinct` per table, non-empty delivery and column.

        `delivery` is an expression that derives the delivery name from `file_name`. The status is
        ``missing`` if any file in the delivery lacks the column, ``refused`` if any file was rejected,
        and ``loaded`` otherwise.
        """
        latest = (
            self.manifest()
            .groupBy("file_name")
            .agg(F.max_by(F.struct("*"), "modified_ms").alias("file"))
        )
        files = latest.select("file.*").filter("n_lines > 1")
        deliveries = files.groupBy("table_name", delivery.alias("delivery")).agg(
            F.expr("flatten(collect_set(missing_columns)) AS missing"),
            F.expr("any(outcome = 'refused') AS refused"),
        )
        columns_by_table = F.create_map(
            *(
                F.lit(item)
                for table in CORE_TABLES
                for item in (table, list(DELIVERED_SCHEMAS[table]))
            )
        )
        columns = deliveries.withColumn(
            "column_name", F.explode(columns_by_table[F.col("table_name")])
        )

        def count_values(table: str) -> DataFrame:
            return _column_counts(
                self.records(table).withColumn("delivery", delivery),
                DELIVERED_SCHEMAS[table],
            )

        join_keys = ["table_name", "delivery", "column_name"]
        counts = union_tables(
            {table: count_values(table) for table in CORE_TABLES}, "table_name"
        )
        return null_safe_join(columns, counts, join_keys).selectExpr(
            *join_keys,
            "if(array_contains(missing, column_name), 'missing', if(refused, 'refused', 'loaded')) AS status",
            "coalesce(n_values, 0) AS n_values",
            "coalesce(n_distinct, 0) AS n_distinct",
        )

    def _groups(self, batch: Sequence[Row]) -> list[FileGroup]:
        return group_files(self._spark, [reader_path(file.file_name) for file in batch])

    def _create(self, table: str) -> None:
        if not self._outputs.table(table).parts():
            self._append(table, [], [], strict=True)

    def _append(
        self,
        table: str,
        groups: Sequence[FileGroup],
        batch: Sequence[Row],
        strict: bool,
    ) -> None:
        """Parse the files once and append those with no malformed records. Rejections leave no gaps in row IDs.

        A `strict` load fails on any malformed record, so it needs no separate check. Its plain files are
        counted in place and parsed directly into the table. Other loads are staged in a scratch copy.
        """
        target = self._outputs.table(table)
        columns = DELIVERED_SCHEMAS[table]
        n_stored = (
            self.manifest([table]).selectExpr("coalesce(sum(n_records), 0)").first()[0]
            if target.parts()
            else 0
        )
        groups_with_header = [group for group in groups if group.header]
        direct_load = strict and all(group.plain for group in groups_with_header)
        parsed = with_partition_position(
            replace_nans_with_null(
                read_csv_blocks(
                    self._spark, groups_with_header, columns, strict, direct_load
                ),
                columns,
            ),
            direct_load,
        )
        malformed = _find_malformed_files(parsed.limit(0) if strict else parsed)
        valid = lookup_join(
            parsed, malformed.select("file_name"), ["file_name"], "left_anti", "_place"
        )
        read_metrics = Observation()
        write_metrics = Observation()
        block_counts = materialize(
            count_blocks(valid).observe(
                read_metrics, F.expr("coalesce(sum(n_rows), 0) AS n_rows")
            )
        )
        records = number_blocks(valid.drop("fault"), "row_id", n_stored, block_counts)
        if direct_load:
            records = records.observe(write_metrics, F.expr("count(*) AS n_rows"))

        def write_part(path: str) -> None:
            records.write.parquet(path)
            if direct_load and write_metrics.get != read_metrics.get:
                raise RuntimeError(
                    f"A file of {table} changed while it was being loaded"
                )
            counts = block_counts.groupBy("file_name").agg(
                F.sum("n_rows").alias("n_records"),
                (F.min("rows_before") + n_stored + 1).alias("first_row_id"),
            )
            files = self._files(
                batch, [(group, table, "loaded", []) for group in groups]
            )
            manifest = (
                files.join(counts, "file_name", "left")
                .fillna({"n_records": 0})
                .join(malformed, "file_name", "left")
            )
            manifest = manifest.withColumn(
                "outcome", F.expr("nvl2(n_faults, 'refused', outcome)")
            )
            manifest.repartition(1).write.parquet(f"{path}/{MANIFEST_FOLDER}")

        target.add(write_part, records.schema.jsonValue())

    def _refuse(self, groups: Sequence[FileGroup], batch: Sequence[Row]) -> None:
        matches = ((group, match_table_by_header(group)) for group in groups)
        outcomes = [
            (group, table, "refused", group.missing(DELIVERED_SCHEMAS.get(table, {})))
            for group, table in matches
        ]
        manifest = self._files(batch, outcomes).selectExpr(
            "*", "0L AS n_records", "NULL::bigint AS first_row_id"
        )
        self._outputs.table(REJECTED_FILES_TABLE).add(
            lambda path: manifest.coalesce(1).write.parquet(
                f"{path}/{MANIFEST_FOLDER}"
            ),
            {},
        )

    def _files(self, batch: Sequence[Row], outcomes: Sequence[Outcome]) -> DataFrame:
        """Build the manifest rows for the given file groups, without record counts."""
        schema = "file_name string, n_lines bigint, table_name string, outcome string, missing_columns array<string>"
        group_manifests = (
            group.files.select("*", *map(F.lit, outcome))
            for group, *outcome in outcomes
        )
        files = reduce(
            DataFrame.union,
            group_manifests,
            create_local_dataframe(self._spark, [], schema),
        )
        return files.join(
            F.broadcast(
                create_local_dataframe(self._spark, batch, FILE_LISTING_SCHEMA)
            ),
            "file_name",
        )


def _column_counts(records: DataFrame, columns: Columns) -> DataFrame:
    """Return `n_values` and `n_distinct` for each `delivery` and `column_name` with non-null values.

    Values are unpivoted into narrow rows with one column per data type. Multiple distinct counts in a
    single aggregation would instead expand every value into a row as wide as the original record.
    """
    value_columns = {data_type: f"{data_type}_value" for data_type in columns.values()}
    stack_args = ", ".join(
        ", ".join(
            [
                str(position),
                *(
                    name if value_type == data_type else "NULL"
                    for value_type in value_columns
                ),
            ]
        )
        for position, (name, data_type) in enumerate(columns.items())
    )
    unpivoted = records.selectExpr(
        "delivery",
        f"stack({len(columns)}, {stack_args}) AS (place, {', '.join(value_columns.values())})",
    )
    value_counts = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .dropna("all", subset=list(value_columns.values()))
    )
    counts = value_counts.groupBy("delivery", "place").agg(
        F.sum("count").alias("n_values"), F.count("*").alias("n_distinct")
    )
    return counts.withColumn("column_name", F.get(F.lit(list(columns)), "place")).drop(
        "place"
    )


def _find_malformed_files(records: DataFrame) -> DataFrame:
    """Return the files with malformed records, with each file's error count and first error.

    The result is bounded by the batch size, so it is collected to the driver. If it is empty, Spark
    optimizes away all joins against it.
    """
    by_file = records.filter("fault IS NOT NULL").groupBy("file_name")
    malformed = by_file.agg(
        F.count("*").alias("n_faults"),
        F.expr("min_by(fault, struct(block, _place)) AS first_fault"),
    )
    return create_local_dataframe(
        records.sparkSession, malformed.collect(), malformed.schema.toDDL()
    )


def match_table_by_header(group: FileGroup) -> str | None:
    """Return the table matching the most header columns, if any. Break ties by fewest missing columns."""
    table = max(
        CORE_TABLES,
        key=lambda table: (
            len(group.places(DELIVERED_SCHEMAS[table])),
            -len(DELIVERED_SCHEMAS[table]),
        ),
    )
    return table if group.places(DELIVERED_SCHEMAS[table]) else None
