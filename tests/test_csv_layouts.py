"""Tests for CSV files with differing headers and records that span lines and blocks.

The malformed lines are synthetic test data.
"""

import csv
import gzip
import io
import random

import pytest

from shelfcast.plans.ingest.exporting import csv_export_round_trip
from shelfcast.plans.ingest.querying import CsvTable, query_csv_tables
from shelfcast.sources.csv_files import INFERENCE_SAMPLE_SIZE, group_files, read_csv
from shelfcast.sources.schemas import MissingColumnsError
from tests.compare import assert_same_rows, get_physical_plan
from tests.counters import counted_rows
from tests.tables import make_sale_row, write_tables
from tests.test_csv import EDGE_CASE_TEXTS

NOTES_SCHEMA = {"place": "bigint", "a": "string", "b": "string"}


def generate_edge_case_csv(seed, n_records, line_terminator):
    """Generate CSV with line breaks, quotes and record-like text in quoted fields, and quotes in unquoted fields."""
    rng = random.Random(seed)

    def generate_field():
        if rng.random() < 0.4:
            return rng.choice(["plain", '12" PIZZA', 'PIZZA 12"', 'a""b', " x "])
        fragments = [
            "\n",
            "\n",
            "\r\n",
            "\r",
            '"',
            '"',
            ",",
            "x,y\n",
            '","',
            "é",
            "z" * 30,
            "long\n" * 200,
        ]
        text = "".join(rng.choices(fragments, [20] * 11 + [1], k=rng.randint(1, 5)))
        return '"' + text.replace('"', '""') + '"'

    lines = [
        "a,b",
        *(
            f"{generate_field()},{generate_field()}"
            + line_terminator * (rng.random() < 0.1)
            for _ in range(n_records)
        ),
    ]
    return line_terminator.join(lines)


def parse_csv_records(text):
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record][
        1:
    ]


@pytest.mark.parametrize("block_bytes", [257, 4096])
def test_parallel_read_preserves_order_of_multiline_records(
    spark, tmp_path, session_setting, block_bytes
):
    session_setting("spark.sql.files.maxPartitionBytes", str(block_bytes))
    csv_texts = [
        generate_edge_case_csv(1, 250, "\n"),
        'a,b\n1,"2"\n3,4"\n',
        generate_edge_case_csv(2, 100, "\r\n"),
        generate_edge_case_csv(3, 20, "\r"),
    ]
    for day, text in enumerate(csv_texts, start=8):
        (tmp_path / f"day{day}.csv").write_text(text, newline="")
    records = [record for text in csv_texts for record in parse_csv_records(text)]
    expected = [(position, *record) for position, record in enumerate(records, start=1)]
    assert_same_rows(read_csv(spark, str(tmp_path), NOTES_SCHEMA, "place"), expected)

    [group] = group_files(spark, [f"{tmp_path}/day8.csv"])
    assert group.read({"a": "string"}).select("block").distinct().count() > 2


def test_edge_case_texts_parse_identically_in_single_line_and_multiline_files(
    spark, tmp_path
):
    single_line_texts = [
        text for text in EDGE_CASE_TEXTS if not {"\n", "\r"} & set(text)
    ]
    for file_name, texts in (
        ("plain.csv", single_line_texts),
        ("tangled.csv", EDGE_CASE_TEXTS),
    ):
        with (tmp_path / file_name).open("w", encoding="utf-8-sig", newline="") as file:
            csv.writer(file).writerows(
                [("a", "b"), *((text, text) for text in [*texts, "x\uffffy"])]
            )
    assert [group.plain for group in group_files(spark, [str(tmp_path)])] == [
        True,
        False,
    ]
    expected = [
        (text, text)
        for text in [*single_line_texts, *EDGE_CASE_TEXTS, "x\uffffy", "x\uffffy"]
    ]
    assert_same_rows(read_csv(spark, str(tmp_path)).select("a", "b"), expected)


def test_plain_files_are_read_without_a_shuffle(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b\n"x, ""y""",12" PIZZA\n')
    assert "Exchange" not in get_physical_plan(
        read_csv(spark, str(tmp_path), {"a": "string", "b": "string"})
    )


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "day8 [a]{b}%20.csv").write_text("Cliente_ID,NombreCliente\n1,UNO\n")
    (tmp_path / "day9.csv").write_text('\nNombreCliente,Cliente_ID\n"DOS\nDOS",2\n')
    (tmp_path / "day10.csv.gz").write_bytes(
        gzip.compress(b'"",client_name,"No\nta",client_id\n"1",TRES,x,3\n')
    )
    (tmp_path / "day11.csv").write_text("\n\n")
    schema = {"row_id": "bigint", "client_id": "bigint", "client_name": "string"}
    expected = [(1, 1, "UNO"), (2, 2, "DOS\nDOS"), (3, 3, "TRES")]
    assert_same_rows(read_csv(spark, str(tmp_path), schema, "row_id"), expected)

    (tmp_path / "day12.csv").write_text("Cliente_ID\n4\n")
    with pytest.raises(
        MissingColumnsError, match="day12.csv lacks the columns client_name"
    ):
        read_csv(spark, str(tmp_path), schema, "row_id")


def test_schema_inference_handles_reordered_columns_custom_encoding_and_blank_records(
    spark, tmp_path
):
    (tmp_path / "1.tsv").write_bytes("n\tname\n1\tÑu\n\t\n \n".encode("latin-1"))
    (tmp_path / "2.tsv").write_bytes('name\tn\n"é\n\tb"\t2.5\n'.encode("latin-1"))
    df = read_csv(spark, str(tmp_path), sep="\t", encoding="ISO-8859-1")
    assert df.dtypes == [("n", "double"), ("name", "string")]
    assert_same_rows(df, [(1.0, "Ñu"), (None, None), (2.5, "é\n\tb")])


@pytest.mark.parametrize(
    "text",
    [
        "a,b\n1,2\n3,4,5\n",
        "a,b\n1,2\n3\n",
        'a,b\n1,"2\n"\n3,4,5\n',
        'a,b\n1,"open\n3,4\n',
    ],
)
def test_ragged_record_or_unclosed_quote_raises_error_with_file_name(
    spark, tmp_path, text
):
    (tmp_path / "ragged.csv").write_text(text)
    with pytest.raises(Exception, match="ragged.csv"):
        query_csv_tables(
            spark, "SELECT a FROM t", [CsvTable("t", str(tmp_path))]
        ).collect()
    with pytest.raises(Exception, match="ragged.csv"):
        read_csv(spark, str(tmp_path), {"a": "int"}).collect()


def test_multiline_records_are_reassembled_without_a_shuffle(
    spark, tmp_path, session_setting
):
    session_setting("spark.sql.files.maxPartitionBytes", "4096")
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    text = generate_edge_case_csv(4, 250, "\n")
    (tmp_path / "notes.csv").write_text(text, newline="")
    notes_df = read_csv(spark, str(tmp_path), {"a": "string", "b": "string"})
    assert "Exchange hashpartitioning" not in get_physical_plan(notes_df)
    assert "FileScan text" in get_physical_plan(notes_df)

    session_setting("spark.sql.files.maxPartitionBytes", "1500")
    assert_same_rows(notes_df, parse_csv_records(text))


def test_records_too_long_to_broadcast_keep_their_order(
    spark, tmp_path, session_setting, without_broadcasts
):
    session_setting("spark.sql.files.maxPartitionBytes", "900")
    text = generate_edge_case_csv(5, 120, "\n")
    (tmp_path / "notes.csv").write_text(text, newline="")
    expected = [
        (position, *record)
        for position, record in enumerate(parse_csv_records(text), start=1)
    ]
    assert_same_rows(read_csv(spark, str(tmp_path), NOTES_SCHEMA, "place"), expected)


def test_values_beyond_inference_sample_widen_types_and_unused_columns_are_pruned(
    spark, tmp_path
):
    trailing_lines = [
        '2147483647,2147483648,9223372036854775808,"1.5",+5,7,NA',
        '"-3",1,1,NA,"a,b",,""',
    ]
    (tmp_path / "a.csv").write_text(
        "\n".join(
            [
                "a,b,c,d,e,f,g",
                *["1,1,1,1,1,NA,"] * 2 * INFERENCE_SAMPLE_SIZE,
                *trailing_lines,
            ]
        )
    )
    df = read_csv(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == [
        "int",
        "bigint",
        "double",
        "double",
        "string",
        "int",
        "string",
    ]
    assert_same_rows(
        df.select("a", "d").distinct(), [(1, 1.0), (2147483647, 1.5), (-3, None)]
    )
    assert "ReadSchema: struct<field3:string>" in get_physical_plan(df.select("d"))

    [group] = group_files(spark, [str(tmp_path)])
    assert list(group.needed_types().values()) == [1, 2, 3, 3, 4, 1, 0]


def test_repeated_header_is_data_and_ragged_record_fails_beyond_inference_sample(
    spark, tmp_path
):
    lines = ["a,b", *["1,2"] * 2 * INFERENCE_SAMPLE_SIZE]
    (tmp_path / "late.csv").write_text("\n".join([*lines, "a,b"]))
    assert read_csv(spark, str(tmp_path)).dtypes == [("a", "string"), ("b", "string")]
    for ragged_line in ("1", "1,2,3"):
        (tmp_path / "late.csv").write_text("\n".join([*lines, ragged_line]))
        with pytest.raises(Exception, match="late.csv"):
            read_csv(spark, str(tmp_path))


def test_multiline_export_is_scanned_twice_and_preserves_edge_case_rows(
    spark, tmp_path
):
    names = [*EDGE_CASE_TEXTS[:-1], "", "NA", None]
    n_sales = 3000
    sales = [
        make_sale_row(n, week=None, client_id=n % len(names), product_id=None, demand=1)
        for n in range(n_sales)
    ]
    clients = [
        (row_id, row_id % len(names), name)
        for row_id, name in enumerate([*names, "LISTED AGAIN"])
    ]
    data_dir = write_tables(
        tmp_path, weekly_sales=sales, client_list=clients, products=[], depots=[]
    )
    expected_names = [name if name in EDGE_CASE_TEXTS else None for name in names]
    expected = [
        (n, None, expected_names[n % len(names)], None, None, None, 1)
        for n in range(n_sales)
    ]
    with counted_rows(spark) as row_counts:
        assert_same_rows(
            csv_export_round_trip(spark, data_dir, tmp_path / "out"), expected
        )
    n_lines = sum(file.read_bytes().count(b"\n") for file in tmp_path.rglob("*.csv"))
    assert (row_counts["read"] - n_sales) // n_lines == 2


def test_read_using_first_pass_block_summaries_matches_sequential_reader(
    spark, tmp_path, session_setting
):
    # With no minimum split size, Spark would pick different block boundaries for a subset of the files.
    session_setting("spark.sql.files.openCostInBytes", "1")
    session_setting("spark.sql.files.minPartitionNum", "60")
    csv_texts = [
        generate_edge_case_csv(6, 200, "\n"),
        "a,b\n" + "1,2\n" * 900,
        generate_edge_case_csv(7, 80, "\r\n"),
        "a,b\n",
        "\n",
    ]
    for day, text in enumerate(csv_texts, start=8):
        (tmp_path / f"day{day} [a]%20.csv").write_text(text, newline="")
    records = [record for text in csv_texts for record in parse_csv_records(text)]
    expected = [(position, *record) for position, record in enumerate(records, start=1)]
    assert_same_rows(
        read_csv(spark, str(tmp_path), NOTES_SCHEMA, "place", line_feeds=True), expected
    )

    (tmp_path / "open.csv").write_text('a,b\n1,"open\n3,4\n')
    with pytest.raises(Exception, match="open.csv ends inside"):
        read_csv(spark, str(tmp_path), NOTES_SCHEMA, "place", line_feeds=True)


def test_only_files_with_records_spanning_blocks_need_an_extra_scan(
    spark, tmp_path, session_setting
):
    session_setting("spark.sql.files.maxPartitionBytes", "4096")
    n_lines, long_text = 3000, "x" * 5000 + "\ny"
    (tmp_path / "many.csv").write_text('a,b\n"1\n1",2\n' + "3,4\n" * n_lines)
    (tmp_path / "long.csv").write_text(f'a,b\n"{long_text}",5\n')
    with counted_rows(spark) as row_counts:
        notes_df = read_csv(
            spark, str(tmp_path), {"a": "string", "b": "int"}, line_feeds=True
        )
        assert_same_rows(notes_df, [("1\n1", 2), *[("3", 4)] * n_lines, (long_text, 5)])
    assert row_counts["read"] // n_lines == 2
