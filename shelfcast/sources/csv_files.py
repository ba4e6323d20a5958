"""Read and write CSV files with a header, ``NA`` for nulls, and quotes escaped by doubling.

Each file is parsed using its own header and can be split across tasks. A first pass over the raw lines
groups the files by header and by whether they have one record per line. Those that do use Spark's CSV
reader; the rest go through `csv_records`.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shelfcast.functions.csv_fields import (
    INFERRED_TYPES,
    MISSING_TEXT,
    infer_type_index,
    line_fits_types,
)
from shelfcast.functions.text import natural_sort_key
from shelfcast.operators.ranking import count_runs, number_runs, with_partition_position
from shelfcast.session import run_concurrently, create_local_dataframe
from shelfcast.sources.csv_records import (
    UNCLOSED_QUOTE_MESSAGE,
    ends_in_quotes,
    summarise_blocks,
    assemble_records,
)
from shelfcast.sources.listing import reader_path
from shelfcast.sources.schemas import HEADER_NAMES, Columns, MissingColumnsError, to_ddl
from shelfcast.workspace import materialize

DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "nullValue": MISSING_TEXT,
    "emptyValue": MISSING_TEXT,
}
KEEP_MALFORMED_OPTIONS = {"columnNameOfCorruptRecord": "malformed"}

# Few other readers can split a file that may contain multiline fields, so files are kept small.
MAX_ROWS_PER_FILE = 2_000_000

FILE_AND_BLOCK = (
    "_metadata.file_path AS file_name",
    "_metadata.file_block_start AS block",
)

# Spark's reader skips lines matching this, even though a tab-only line is a valid TSV record.
BLANK_LINE_PATTERN = r"\A[\x00-\x20]+\z"

# Enough of a malformed record to locate it in the source file.
MALFORMED_EXCERPT = "left(malformed, 200)"

# `from_csv` treats U+FFFF as end of input, so it is escaped before parsing and restored afterwards.
ESCAPE_SEQUENCES = (("\ufffe", "\ufffe0"), ("\uffff", "\ufffe1"))

# Number of records sampled to infer initial column types, against which all others are then validated.
INFERENCE_SAMPLE_SIZE = 1000


@dataclass(frozen=True)
class FileGroup:
    """Files that share a `header` and layout. `plain` files have one record per line.

    `files` holds each file's `file_name` and `n_lines`, and `example` is the first file name. `title` is the hash
    of the header line. If the first pass produced block summaries (`summed`), `lines` uses the same blocks.
    """

    header: tuple[str, ...]
    plain: bool
    files: DataFrame
    example: str
    paths: Sequence[str]
    sep: str
    encoding: str
    title: int | None
    lines: DataFrame | None = None
    summed: DataFrame | None = None

    def places(self, columns: Columns) -> dict[str, int]:
        """Map columns to their index in the header, matching by column name or source header name."""
        header_names = {
            name: name if name in self.header else HEADER_NAMES.get(name)
            for name in columns
        }
        return {
            name: self.header.index(label)
            for name, label in header_names.items()
            if label in self.header
        }

    def missing(self, columns: Columns) -> list[str]:
        """Return the columns that are missing from the header."""
        return [name for name in columns if name not in self.places(columns)]

    def read(
        self,
        columns: Columns,
        strict: bool = True,
        checked: bool = False,
        steady: bool = False,
    ) -> DataFrame:
        """Read each record's typed columns into the struct `record`, with its `file_name`, `block` and `fault`.

        A missing column raises an error naming the file. If `strict`, so does a type mismatch, a wrong
        field count or an unclosed quote; otherwise the problem is reported in the record's `fault`.
        For plain files that are already validated (`checked`), column pruning is enabled. If `steady`, plain
        files have the same partitioning and row order in every scan.
        """
        if missing := self.missing(columns):
            raise MissingColumnsError(self.example, missing)
        spark = self.files.sparkSession
        column_indices = self.places(columns)
        types_by_index = {
            index: columns[name] for name, index in column_indices.items()
        }
        field_ddls = (
            f"field{index} {types_by_index.get(index, 'string')}"
            for index in range(len(self.header))
        )
        schema = ", ".join([*field_ddls, "malformed string"])

        def read_plain_csv(reader: DataFrameReader) -> DataFrame:
            reader = reader.options(
                **DIALECT,
                **KEEP_MALFORMED_OPTIONS,
                columnPruning=checked,
                recursiveFileLookup=True,
            )
            mode = "FAILFAST" if strict else "PERMISSIVE"
            parsed_df = reader.csv(
                list(self.paths),
                schema,
                self.sep,
                self.encoding,
                header=True,
                mode=mode,
            )
            return parsed_df.selectExpr("*", *FILE_AND_BLOCK)

        if self.plain:
            parsed_df = (
                _deterministic_scan(spark, read_plain_csv)
                if steady
                else read_plain_csv(spark.read)
            )
        else:
            lines = (
                _read_deterministic_blocks(spark, list(self.paths), self.encoding)
                if self.lines is None
                else self.lines
            )
            parsed_df = self._parsed(
                assemble_records(lines, self.sep, strict, self.summed), schema, strict
            )
        record = F.struct(
            *(
                F.col(f"field{index}").alias(name)
                for name, index in column_indices.items()
            )
        )
        return parsed_df.select(
            record.alias("record"),
            "file_name",
            "block",
            F.expr(f"{MALFORMED_EXCERPT} AS fault"),
        )

    def needed_types(self) -> dict[str, int]:
        """For plain files, return the `INFERRED_TYPES` index of the narrowest type that fits each column.

        Every line is matched against the types inferred from a sample. Only lines that may not fit those
        are parsed, and a malformed line raises an error naming its file.
        """
        string_columns = dict.fromkeys(self.header, "string")
        sample_ranks = _infer_type_ranks(
            self.read(string_columns).limit(INFERENCE_SAMPLE_SIZE)
        )
        lines = read_file_blocks(
            self.files.sparkSession.read, list(self.paths), self.encoding, line_end=None
        )
        text = F.col("line_text")
        matches_header = F.xxhash64(text) == self.title
        lines_to_parse = lines.filter(
            (text != "")
            & (
                matches_header
                | ~line_fits_types(text, list(sample_ranks.values()), self.sep)
            )
        )
        records = lines_to_parse.withColumns(
            {"record": text, "is_title": matches_header, "is_header": F.lit(False)}
        )
        fields = [f"field{index}" for index in range(len(self.header))]
        parsed_df = self._parsed(
            records,
            ", ".join(f"{name} string" for name in [*fields, "malformed"]),
            strict=True,
        )
        type_stats = parsed_df.groupBy("is_title").agg(
            F.count("*"), F.array(*(F.max(infer_type_index(F.col(f))) for f in fields))
        )
        # A header line repeated within a file is treated as a data record.
        observed_ranks = [
            ranks
            for is_header, n_lines, ranks in type_stats.collect()
            if not is_header or n_lines > self.files.count()
        ]
        return {
            name: max(ranks)
            for name, *ranks in zip(
                string_columns, sample_ranks.values(), *observed_ranks, strict=True
            )
        }

    def _parsed(self, records: DataFrame, schema: str, strict: bool) -> DataFrame:
        escaped_record = reduce(
            lambda acc, pair: F.replace(acc, *map(F.lit, pair)),
            ESCAPE_SEQUENCES,
            F.col("record"),
        )
        fields = F.inline(
            F.array(
                F.from_csv(
                    escaped_record,
                    schema,
                    {**DIALECT, **KEEP_MALFORMED_OPTIONS, "sep": self.sep},
                )
            )
        )
        parse_error = F.raise_error(
            F.expr(
                f"'[MALFORMED_RECORD] in ' || file_name || ': ' || {MALFORMED_EXCERPT}"
            )
        )
        should_keep = F.when(F.isnull("malformed"), True).when(
            F.col("malformed").rlike(BLANK_LINE_PATTERN), False
        )
        parsed_df = (
            records.filter("NOT is_header")
            .select("*", fields)
            .filter(should_keep.otherwise(parse_error if strict else True))
        )
        parsed_df = parsed_df.withColumn(
            "malformed",
            F.expr(f"nvl2(record, malformed, 'The file {UNCLOSED_QUOTE_MESSAGE}')"),
        )
        string_fields = [
            name
            for name, dtype in parsed_df.dtypes
            if dtype == "string" and name.startswith("field")
        ]
        for original, escaped in reversed(ESCAPE_SEQUENCES):
            parsed_df = parsed_df.withColumns(
                {
                    name: F.replace(name, F.lit(escaped), F.lit(original))
                    for name in string_fields
                }
            )
        return parsed_df


def group_files(
    spark: SparkSession,
    paths: Sequence[str],
    sep: str = ",",
    encoding: str = "UTF-8",
    line_feeds: bool = False,
) -> list[FileGroup]:
    """Group the files under `paths` by header and layout. The encoding must be ASCII-compatible.

    Individual file names are collected, as in Spark's own listing, only if there is more than one group.

    If `line_feeds` is set, this pass splits lines on line feeds as `assemble_records` expects, and precomputes its
    block summaries. It is off by default, since a file with CR-only line endings would be one huge line.
    """
    sep = sep.replace("\\t", "\t")
    if line_feeds:
        lines = _read_deterministic_blocks(spark, list(paths), encoding)
        file_window = Window.partitionBy("file_name")
        file_aggregates = {
            "plain": F.bool_and("plain").over(file_window),
            "n_lines": F.sum("n_lines").over(file_window),
        }
        block_summaries = materialize(
            summarise_blocks(lines, sep, _layout_aggregates()).withColumns(
                file_aggregates
            )
        )
        reusable_dfs = [lines, block_summaries]
        files = block_summaries.filter("block = 0")
    else:
        lines = read_file_blocks(spark.read, list(paths), encoding, line_end=None)
        line_columns = {
            "opens": ends_in_quotes(F.col("line_text"), sep),
            "place": F.monotonically_increasing_id(),
        }
        reusable_dfs = []
        files = materialize(
            lines.withColumns(line_columns)
            .groupBy("file_name")
            .agg(*_layout_aggregates())
        )
    layouts = (
        files.groupBy("title", "long_title", "plain")
        .agg(F.min("file_name").alias("example"))
        .collect()
    )
    files_by_layout = defaultdict(list)
    if len(layouts) > 1:
        for file in files.collect():
            files_by_layout[file.title, file.plain].append(file.file_name)

    def build_group(layout: Row) -> FileGroup:
        matching_files = files.filter(
            F.col("title").eqNullSafe(layout.title) & (F.col("plain") == layout.plain)
        )
        group_paths, group_dfs = paths, reusable_dfs
        if file_names := files_by_layout.get((layout.title, layout.plain)):
            group_paths = [reader_path(name) for name in file_names]
            group_dfs = [
                df.filter(F.col("file_name").isin(file_names)) for df in reusable_dfs
            ]
        reader = spark.read.options(
            **DIALECT,
            sep=sep,
            encoding=encoding,
            header=True,
            multiLine=bool(layout.long_title),
        )
        header = (
            ()
            if layout.title is None
            else tuple(reader.csv(reader_path(layout.example)).columns)
        )
        line_counts = matching_files.select("file_name", "n_lines")
        return FileGroup(
            header,
            layout.plain,
            line_counts,
            layout.example,
            group_paths,
            sep,
            encoding,
            layout.title,
            *group_dfs,
        )

    return run_concurrently(
        spark,
        [
            partial(build_group, layout)
            for layout in sorted(layouts, key=lambda layout: layout.example)
        ],
    )


def write_csv(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write a new directory of UTF-8 CSV files, each with a header. Whitespace is never trimmed."""
    df.write.options(
        **DIALECT,
        header=True,
        sep=separator,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=MAX_ROWS_PER_FILE,
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Columns | None = None,
    position_column: str | None = None,
    sep: str = ",",
    encoding: str = "UTF-8",
    line_feeds: bool = False,
) -> DataFrame:
    """Read CSV files, each using its own header. Empty strings and ``NA`` become null; other values are unchanged.

    `columns` are matched by column name or source header name, in any order; extra columns are
    ignored. Without `columns`, all are read and the schema is inferred. If no file has
    `position_column`, it is generated as a 1-based row number, with files in natural sort order.
    A missing column or malformed record fails the job with an error naming the file.

    Set `line_feeds` if lines end in a line feed, as in `write_csv` output. This saves one pass over
    files with multiline quoted fields.
    """
    groups = [
        group
        for group in group_files(spark, [path], sep, encoding, line_feeds)
        if group.header
    ]
    if columns is None:
        return _read_inferred(path, groups)
    if position_column is None or any(
        position_column in group.header for group in groups
    ):
        return read_csv_blocks(spark, groups, columns).select(*columns)
    data_columns = {
        name: dtype for name, dtype in columns.items() if name != position_column
    }
    return number_blocks(
        with_partition_position(read_csv_blocks(spark, groups, data_columns)),
        position_column,
    ).select(*columns)


def read_csv_blocks(
    spark: SparkSession,
    groups: Sequence[FileGroup],
    columns: Columns,
    strict: bool = True,
    steady: bool = False,
) -> DataFrame:
    """Read the typed `columns` from all groups, with each record's `file_name`, `block` and `fault`.

    Set `steady` for plain files that will be counted and then read with all `columns`, so both scans are partitioned
    identically. The count skips parsing, unless the files have extra columns, which must also be validated.
    """
    if not groups:
        return create_local_dataframe(
            spark,
            [],
            f"{to_ddl(columns)}, file_name string, block bigint, fault string",
        )

    def read_group(group: FileGroup) -> DataFrame:
        records = group.read(
            columns,
            strict,
            checked=steady and len(group.header) == len(columns),
            steady=steady,
        )
        return records.select("record.*", "file_name", "block", "fault")

    return reduce(DataFrame.union, map(read_group, groups))


def read_file_blocks(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    encoding: str = "UTF-8",
    line_end: str | None = "\n",
) -> DataFrame:
    """Read text files in batch or streaming mode, tagging each `line_text` with its file and block.

    If `line_end` is None, LF, CR and CRLF all terminate a line.
    """
    text = (
        F.col("value")
        if encoding.upper() == "UTF-8"
        else F.decode(F.col("value").cast("binary"), encoding)
    )
    lines = reader.text(paths, lineSep=line_end, recursiveFileLookup=True)
    return lines.select(*map(F.expr, FILE_AND_BLOCK), text.alias("line_text"))


def count_blocks(positioned_df: DataFrame) -> DataFrame:
    """Apply `count_runs` to `with_partition_position` output, with files in natural order (day9 before day10)."""
    return count_runs(
        positioned_df, ["file_name", "block"], run_order=[natural_sort_key("file_name")]
    )


def number_blocks(
    positioned_df: DataFrame,
    output_column: str,
    offset: int = 0,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Number `with_partition_position` output consecutively from ``offset + 1``, in `count_blocks` order.

    Pass precomputed `counts` to save a scan of the rows.
    """
    counts = count_blocks(positioned_df) if counts is None else counts
    numbered_df = number_runs(
        positioned_df, ["file_name", "block"], output_column, counts=counts
    )
    return numbered_df.withColumn(output_column, F.col(output_column) + offset).drop(
        "block"
    )


def _layout_aggregates() -> list[Column]:
    """Return aggregates describing a file's or block's layout from each line's `line_text`, `opens` and `place`."""
    text = F.col("line_text")
    line_position = F.expr("if(block = 0 AND line_text != '', place, NULL)")
    is_record = ~F.col("opens") & ~((text < "!") & text.rlike(BLANK_LINE_PATTERN))
    # A multiline header cannot be identified by its first line, so its file gets its own group.
    header_hash = F.xxhash64(text, F.when(~is_record, F.col("file_name")))
    return [
        F.min_by(header_hash, line_position).alias("title"),
        F.min_by(~is_record, line_position).alias("long_title"),
        F.bool_and(is_record).alias("plain"),
        F.count_if(text != "").alias("n_lines"),
    ]


def _read_deterministic_blocks(
    spark: SparkSession, paths: list[str], encoding: str
) -> DataFrame:
    """Run `read_file_blocks` with the same file splits in every scan."""
    return _deterministic_scan(
        spark, lambda reader: read_file_blocks(reader, paths, encoding)
    )


def _deterministic_scan(
    spark: SparkSession, read_fn: Callable[[DataFrameReader], DataFrame]
) -> DataFrame:
    """Read files with `read_fn` using fixed splits, regardless of each scan's settings, executors and file selection.

    Spark splits files using the settings of the session that opened them, so a dedicated session is used.
    """
    scan_session = spark.newSession()
    settings = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism),
        **spark.conf.getAll,
    }
    for key, value in settings.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    scan = read_fn(scan_session.read)
    scan_session.conf.set("spark.sql.files.maxPartitionBytes", _max_split_bytes(scan))
    scan_session.conf.set("spark.sql.files.minPartitionNum", 1)
    return create_local_dataframe(spark, [], scan.schema.toDDL()).limit(0).union(scan)


def _max_split_bytes(scan: DataFrame) -> int:
    """Return the split size Spark would choose for a full scan: bytes per core, clamped to the configured limits."""
    sql_conf = scan.sparkSession._jconf
    relation = scan._jdf.queryExecution().analyzed().collectLeaves().head().relation()
    n_bytes = (
        relation.sizeInBytes()
        + len(relation.inputFiles()) * sql_conf.filesOpenCostInBytes()
    )
    bytes_per_core = n_bytes // int(
        scan.sparkSession.conf.get("spark.sql.files.minPartitionNum")
    )
    return min(
        max(bytes_per_core, sql_conf.filesOpenCostInBytes()),
        sql_conf.filesMaxPartitionBytes(),
    )


def _read_inferred(path: str, groups: Sequence[FileGroup]) -> DataFrame:
    """Read all columns, casting each to the narrowest type that fits all its values.

    Only plain digits are inferred as numeric, so codes such as ``+5`` or ``1e3`` remain strings. An all-null
    column is typed as string.
    """
    if not groups:
        raise FileNotFoundError(f"{path} holds no CSV file with a header")
    string_columns = dict.fromkeys(
        (name for group in groups for name in group.header), "string"
    )

    def read_and_infer(group: FileGroup) -> tuple[DataFrame, dict[str, int]]:
        raw_df = group.read(string_columns, checked=True).select("record")
        if group.plain:
            return raw_df, group.needed_types()
        materialized_df = materialize(raw_df)
        return materialized_df, _infer_type_ranks(materialized_df)

    raw_dfs, group_ranks = zip(
        *run_concurrently(
            groups[0].files.sparkSession, [partial(read_and_infer, g) for g in groups]
        ),
        strict=True,
    )
    max_ranks = {
        name: max(ranks[name] for ranks in group_ranks) for name in string_columns
    }
    typed_columns = (
        F.col("record")[name].cast(INFERRED_TYPES[rank] if rank else "string")
        for name, rank in max_ranks.items()
    )
    return reduce(DataFrame.union, raw_dfs).select(*typed_columns).toDF(*string_columns)


def _infer_type_ranks(raw_df: DataFrame) -> dict[str, int]:
    names = raw_df.schema["record"].dataType.names
    max_ranks = raw_df.select(
        *(F.max(infer_type_index(F.col("record")[name])) for name in names)
    ).first()
    return {name: rank or 0 for name, rank in zip(names, max_ranks, strict=True)}
