"""Tests for CSV round trips, source header mapping, sampling, loading and querying.

The malformed lines are synthetic test data.
"""

import csv
import math
from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError

from shelfcast.cli import main
from shelfcast.plans.ingest.exporting import extract_sample
from shelfcast.plans.ingest.loading import (
    client_csv_load,
    load_source_files,
    sales_csv_load,
)
from shelfcast.plans.ingest.querying import (
    CsvTable,
    query_csv_tables,
    query_sales_files,
    run_statement,
)
from shelfcast.plans.upkeep.new_clients import client_dimension_merge
from shelfcast.session import create_local_dataframe
from shelfcast.sources.csv_files import read_csv, write_csv
from shelfcast.sources.deliveries import client_deliveries, read_lines, sales_deliveries
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import MissingColumnsError
from shelfcast.sources.stored import Outputs
from shelfcast.statements import load_sql_query
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.tables import SALES_HEADER, write_tables

EDGE_CASE_TEXTS = [
    'A "B", C',
    "Nito ",
    " ",
    "\t",
    "a\\",
    '\\"',
    '"',
    '""',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    "b\r",
    "#x",
    "NA ",
    "na",
    "null",
    "é \U0001f950",
    "﻿x",
    "a\x00b",
    'a\x00"b',
    "x" * 100_000,
]


def test_text_round_trips_through_spark_and_python_csv_readers(spark, tmp_path):
    rows = [
        (text, position)
        for position, text in enumerate([*EDGE_CASE_TEXTS, "", "NA", None])
    ]
    path = str(tmp_path / "out")
    write_csv(
        create_local_dataframe(spark, rows, "text string, place int").repartition(3),
        path,
    )

    expected = [
        (text if text in EDGE_CASE_TEXTS else None, position) for text, position in rows
    ]
    assert_same_rows(
        read_csv(spark, path, {"text": "string", "place": "int"}), expected
    )
    records = []
    for file in (tmp_path / "out").glob("*.csv"):
        with file.open(encoding="utf-8", newline="") as lines:
            records += [
                (record["text"], int(record["place"]))
                for record in csv.DictReader(lines)
            ]
    assert_same_rows(records, [(text or "NA", position) for text, position in rows])


def test_csv_input_is_read_by_header_name_and_numbered_in_file_order(spark, tmp_path):
    input_dir = tmp_path / "client_list.csv"
    input_dir.mkdir()
    (input_dir / "2.csv").write_text("Nota,NombreCliente,Cliente_ID\nx,NA,9\ny,,NA\n")
    (input_dir / "1.csv").write_text(
        'Nota,NombreCliente,Cliente_ID\nx,"A ""B"",\nC",7\ny,D ,7\n'
    )
    expected = [(1, 7, 'A "B",\nC'), (2, 7, "D "), (3, 9, None), (4, None, None)]
    assert_same_rows(Inputs(spark, tmp_path).client_list, expected)


def test_row_ids_are_sequential_across_input_splits(spark, tmp_path, session_setting):
    session_setting("spark.sql.files.maxPartitionBytes", "4096")
    lines = [
        SALES_HEADER,
        *(f"3,1,1,1,{client_id},1,1,1,0,0,1" for client_id in range(1, 2001)),
    ]
    (tmp_path / "weekly_sales.csv").write_text("\r\n".join(lines), newline="")
    sales_df = Inputs(spark, tmp_path).sales
    assert_same_rows(
        sales_df.select("row_id", "client_id"), [(n, n) for n in range(1, 2001)]
    )
    lines_df = read_lines(spark, str(tmp_path)).selectExpr(
        "line_id", r"btrim(line_text, '\r')"
    )
    assert_same_rows(lines_df, enumerate(lines, start=1))


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("n;x;name\n1;2.5;Ñu\nNA;3;b\n".encode("latin-1"))
    df = read_csv(spark, str(tmp_path / "a.csv"), sep=";", encoding="ISO-8859-1")
    assert df.dtypes == [("n", "int"), ("x", "double"), ("name", "string")]
    assert_same_rows(df, [(1, 2.5, "Ñu"), (None, 3.0, "b")])


def test_csv_input_fails_on_missing_column_or_malformed_value(spark, tmp_path):
    (tmp_path / "depots.csv").write_text("Agencia_ID,Town\n1,Villa\n")
    (tmp_path / "products.csv").write_text("Producto_ID,NombreProducto\nuno,Pan\n")
    with pytest.raises(MissingColumnsError, match="state"):
        Inputs(spark, tmp_path).read("depots")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        Inputs(spark, tmp_path).product_list.collect()


def test_extract_sample_returns_unbiased_sample_of_exact_size(
    spark, small_dir, tmp_path
):
    sales_df = Inputs(spark, small_dir).sales
    write_csv(sales_df, str(tmp_path / "all"))
    sample_rows = collect_rows(
        extract_sample(spark, str(tmp_path / "all"), str(tmp_path / "sample"), 1500)
    )

    source_rows = collect_rows(sales_df)
    assert len(set(sample_rows)) == len(sample_rows) == 1500
    assert set(sample_rows) <= set(source_rows)
    sample_counts = Counter(row[1] for row in sample_rows)
    for week, n_sales in Counter(row[1] for row in source_rows).items():
        expected = n_sales * 1500 / len(source_rows)
        assert abs(sample_counts[week] - expected) <= 5 + 3 * math.sqrt(expected)


def test_sales_load_quarantines_rejected_lines_idempotently(
    spark, awkward_dir, tmp_path
):
    sales_csv_load(spark, awkward_dir, tmp_path)
    rerun_df = sales_csv_load(spark, awkward_dir, tmp_path)
    assert_matches_sql(rerun_df, awkward_dir, load_sql_query("sales_csv_load"))
    rejected_query = f"""
        SELECT file_name, line_id, outcome AS reason, line_text
        FROM ({load_sql_query("validated_sales_lines")}) JOIN sales_csv_lines USING (file_name, line_id)
        WHERE outcome NOT IN ('accepted', 'blank')"""
    assert_matches_sql(
        sales_deliveries(Outputs(spark, tmp_path)).quarantine(),
        awkward_dir,
        rejected_query,
    )
    assert list(tmp_path.glob("sales_deliveries/*/zone=accepted/week=3"))


def test_quarantined_client_lines_include_rejection_reason(
    spark, awkward_dir, tmp_path
):
    client_csv_load(spark, awkward_dir, tmp_path)
    quarantine_df = client_deliveries(Outputs(spark, tmp_path)).quarantine()
    assert dict(collect_rows(quarantine_df.select("line_text", "reason"))) == {
        '59,"SIN CIERRE': "bad_quoting",
        '60,COMILLA " SUELTA': "bad_quoting",
        '61,"CERRADA"X': "bad_quoting",
        "62,UNA, COMA": "field_count",
        "63": "field_count",
        "x64,LETRA": "bad_value",
        " 65,ESPACIO": "bad_value",
        f"{2**63},ENORME": "bad_value",
    }


def test_incremental_load_ingests_only_new_files(spark, tmp_path):
    delivery_dir = tmp_path / "in" / "sales_csv_lines.csv"
    delivery_dir.mkdir(parents=True)
    (delivery_dir / "day9.csv").write_text(f"{SALES_HEADER}\n3,1,1,1,1,1,1,1,0,0,1\n")
    sales_csv_load(spark, tmp_path / "in", tmp_path / "out")
    sales_csv_load(spark, tmp_path / "in", tmp_path / "out")
    (delivery_dir / "day 10.csv").write_text(f"{SALES_HEADER}\n4,1,1,1,1,1,2,2,0,0,2\n")
    loaded_df = sales_csv_load(spark, tmp_path / "in", tmp_path / "out")
    assert_same_rows(
        loaded_df.select("line_id", "week", "demand"), [(2, 3, 1), (4, 4, 2)]
    )


def test_later_delivery_does_not_overwrite_existing_client(spark, tmp_path):
    data_dir = write_tables(tmp_path, client_list=[])
    delivery_dir = tmp_path / "client_csv_lines.csv"
    delivery_dir.mkdir()
    for file_name, line in (
        ("day9.csv", "7,FARMACIA FIRST"),
        ("day10.csv", "7,OXXO LATER"),
    ):
        (delivery_dir / file_name).write_text(f"Cliente_ID,NombreCliente\n{line}\n")
        clients_df = client_dimension_merge(spark, data_dir, tmp_path / "out")
        assert_same_rows(clients_df, [(7, "FARMACIA FIRST", "HOSPITAL", "delivery")])
    loaded_df = client_csv_load(spark, data_dir, tmp_path / "out")
    assert_same_rows(
        loaded_df.select("line_id", "client_name"),
        [(2, "FARMACIA FIRST"), (4, "OXXO LATER")],
    )


def test_amount_is_accepted_only_within_double_range(spark, tmp_path):
    lines = [
        SALES_HEADER,
        *(
            f"3,1,1,1,1,1,1,{leading_digit}{'0' * 308},0,0,1"
            for leading_digit in (1, 2)
        ),
    ]
    (tmp_path / "sales.csv").write_text("\n".join(lines))
    assert collect_rows(
        query_sales_files(spark, str(tmp_path), "SELECT Venta_hoy FROM file")
    ) == [(1e308,)]


def test_loaded_source_records_have_stable_row_ids_and_are_readable_as_inputs(
    spark, tmp_path
):
    def write_source_file(relative_path, text):
        (tmp_path / "in" / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / relative_path).write_text(text)

    write_source_file("weekly_sales.csv/a.csv", f"{SALES_HEADER}\n")
    write_source_file("products.csv/a.csv", "NombreProducto,Producto_ID\nPan,4\n")
    write_source_file("depots.csv/a.csv", "Agencia_ID,Town,State\n1,NA,SUR\n")
    write_source_file("client_list.csv/day10.csv", "Cliente_ID,NombreCliente\n7,B\n")
    write_source_file(
        "client_list.csv/day9.csv", 'Cliente_ID,NombreCliente\n7,"A\nA"\n'
    )
    load_source_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    write_source_file("client_list.csv/day1.csv", "Cliente_ID,NombreCliente\n7,LATE\n")
    assert load_source_files(spark, f"{tmp_path}/in", f"{tmp_path}/out").count() == 5

    inputs = Inputs(spark, tmp_path / "out")
    assert_same_rows(inputs.client_list, [(1, 7, "A\nA"), (2, 7, "B"), (3, 7, "LATE")])
    assert_same_rows(inputs.product_list, [(4, "Pan")])
    assert len(Outputs(spark, tmp_path / "out").table("products").parts()) == 1


def test_file_with_single_line_records_is_read_in_multiple_partitions(
    spark, tmp_path, session_setting
):
    session_setting("spark.sql.files.maxPartitionBytes", "4096")
    records = "".join(f"{n},{n},TIENDA {n}\n" for n in range(1000))
    (tmp_path / "client_list.csv").write_text(
        f"row_id,Cliente_ID,NombreCliente\n{records}"
    )
    clients_df = Inputs(spark, tmp_path).client_list
    assert clients_df.rdd.getNumPartitions() > 1
    assert_same_rows(clients_df, [(n, n, f"TIENDA {n}") for n in range(1000)])


def test_parquet_input_fails_on_missing_column(spark, tmp_path):
    create_local_dataframe(
        spark, [(1, "Villa")], "depot_id bigint, town string"
    ).write.parquet(f"{tmp_path}/depots.parquet")
    with pytest.raises(MissingColumnsError, match="state"):
        Inputs(spark, tmp_path).read("depots")


def test_describe_explain_and_join_work_across_csv_layouts(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text(
        'id;big;x.y;code;none\n1;3000000000;-3;+5;NA\n2;1;4.5;"a\nb";\n'
    )
    (tmp_path / "b.csv").write_text("id,units\n2,7\n")
    tables = [
        CsvTable("a", f"{tmp_path}/a.csv", ";"),
        CsvTable("b", f"{tmp_path}/b.csv"),
    ]
    expected_dtypes = [
        ("id", "int"),
        ("big", "bigint"),
        ("x.y", "double"),
        ("code", "string"),
        ("none", "string"),
    ]
    assert [
        row[:2] for row in query_csv_tables(spark, "DESCRIBE a", tables).collect()
    ] == expected_dtypes
    assert collect_rows(
        query_csv_tables(spark, "SELECT code, units FROM a JOIN b USING (id)", tables)
    ) == [("a\nb", 7)]
    assert query_sales_files(spark, tables[1].path, "DESCRIBE file").first()[:2] == (
        "Semana",
        "int",
    )
    main(
        [
            "query_csv_tables",
            "--query",
            "EXPLAIN SELECT * FROM b",
            "--tables",
            *tables[1],
        ],
        spark,
    )
    assert "Physical Plan" in capsys.readouterr().out


def test_query_sales_files_supports_arbitrary_sql_and_custom_separator(spark, tmp_path):
    lines = [SALES_HEADER, "3,1,1,1,1,1,1,1,0,0,4", "4,1,1,1,1,1,1,1,0,0,9", "4,bad"]
    (tmp_path / "sales.csv").write_text("\n".join(lines).replace(",", ";"))
    query = """
        WITH weeks AS (SELECT Semana, Demanda_uni_equil AS units FROM file)
        SELECT concat('{', Semana, '}'), units FROM weeks ORDER BY units DESC -- largest first
        ;"""
    assert collect_rows(query_sales_files(spark, str(tmp_path), query, ";")) == [
        ("{4}", 9),
        ("{3}", 4),
    ]
    assert not spark.catalog.tableExists("file")


def test_run_statement_preserves_existing_temp_views(spark):
    spark.range(1).createTempView("numbers")
    assert (
        run_statement(
            spark, "SELECT * FROM numbers", {"numbers": spark.range(5)}
        ).count()
        == 5
    )
    assert spark.table("numbers").count() == 1
    spark.catalog.dropTempView("numbers")
