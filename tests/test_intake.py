"""Tests for exactly-once file ingestion across rejected files, reruns and interruptions."""

import pytest
from pyspark.sql import functions as F

from shelfcast.plans.ingest.loading import load_inbox
from shelfcast.sources.csv_files import number_blocks
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.intake import MANIFEST_FOLDER, Intake
from shelfcast.sources.schemas import MissingColumnsError
from shelfcast.sources.stored import Outputs
from tests.compare import assert_same_rows, get_physical_plan
from tests.counters import counted_rows
from tests.stops import Stopped, interrupt_table_writes
from tests.tables import SALES_HEADER

FILE_BASENAME_EXPR = "substring_index(file_name, '/', -1)"


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


@pytest.fixture
def out_dir(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def once_counted(monkeypatch):
    """Return a list of callbacks that each run once, after a load counts its records and before it writes them."""
    callbacks = []

    def number_blocks_with_callbacks(*args):
        while callbacks:
            callbacks.pop()()
        return number_blocks(*args)

    monkeypatch.setattr(
        "shelfcast.sources.intake.number_blocks", number_blocks_with_callbacks
    )
    return callbacks


def test_routes_files_to_tables_and_rejects_only_invalid_files(spark, inbox, out_dir):
    (inbox / "a.csv").write_text(
        ",".join(SALES_HEADER.split(",")[::-1]) + "\n4,NaN,1,9.5,5,6,7,8,9,10,3\n"
    )
    (inbox / "b.csv").write_text('NombreCliente,Nota,Cliente_ID\n"LA\nUNO",x,7\n')
    (inbox / "c.csv").write_text("Town,Agencia_ID\nVilla,1\n")
    (inbox / "d.csv").write_text("x,y\n1,2\n")
    (inbox / "e.csv").write_text("Cliente_ID,NombreCliente\n")
    manifest = load_inbox(spark, str(inbox), out_dir)
    assert_same_rows(
        manifest.selectExpr(
            FILE_BASENAME_EXPR, "table_name", "outcome", "missing_columns", "n_records"
        ),
        [
            ("a.csv", "weekly_sales", "loaded", [], 1),
            ("b.csv", "client_list", "loaded", [], 1),
            ("c.csv", "depots", "refused", ["state"], 0),
            ("d.csv", None, "refused", [], 0),
            ("e.csv", "client_list", "loaded", [], 0),
        ],
    )
    loaded = Inputs(spark, out_dir)
    assert_same_rows(loaded.sales, [(1, 3, 10, 9, 8, 7, 6, 5, 9.5, 1, None, 4)])
    assert_same_rows(loaded.client_list, [(1, 7, "LA\nUNO")])
    assert loaded.product_list.isEmpty() and loaded.depots.isEmpty()

    written_paths = set(out_dir.rglob("*"))
    load_inbox(spark, str(inbox), out_dir)
    assert set(out_dir.rglob("*")) == written_paths

    (inbox / "c.csv").write_text("Town,Agencia_ID,State\nVilla,1,SUR\n")
    load_inbox(spark, str(inbox), out_dir)
    assert_same_rows(Inputs(spark, out_dir).depots, [(1, "Villa", "SUR")])


def test_rerun_after_interruption_loads_each_file_exactly_once(spark, inbox, out_dir):
    (inbox / "clients.csv").write_text("Cliente_ID,NombreCliente\n7,UNO\n")
    (inbox / "products.csv").write_text("Producto_ID,NombreProducto\n4,Pan\n")
    with interrupt_table_writes("products"), pytest.raises(Stopped):
        load_inbox(spark, str(inbox), out_dir)
    assert_same_rows(
        Intake(Outputs(spark, out_dir)).manifest().selectExpr(FILE_BASENAME_EXPR),
        [("clients.csv",)],
    )
    assert load_inbox(spark, str(inbox), out_dir).count() == 2
    assert_same_rows(Inputs(spark, out_dir).client_list, [(1, 7, "UNO")])
    assert_same_rows(Inputs(spark, out_dir).product_list, [(4, "Pan")])


def test_loads_backlog_in_bounded_batches_and_detects_new_files_from_manifest_only(
    spark, inbox, out_dir
):
    for day in range(8, 13):
        header = ["Cliente_ID", "NombreCliente"]
        record = [str(day), "TIENDA"]
        step = -1 if day == 9 else 1
        (inbox / f"day{day}.csv").write_text(
            f"{','.join(header[::step])}\n{','.join(record[::step])}\n"
        )
    intake = Intake(Outputs(spark, out_dir), batch_files=2)
    intake.load_table("client_list", str(inbox))
    assert_same_rows(
        Inputs(spark, out_dir).client_list,
        [(day - 7, day, "TIENDA") for day in range(8, 13)],
    )
    assert len(Outputs(spark, out_dir).table("client_list").parts()) == 3

    (inbox / "day1.csv").write_text("Cliente_ID\n1\n")
    new_files_df = intake.new_files(str(inbox))
    assert_same_rows(new_files_df.selectExpr(FILE_BASENAME_EXPR), [("day1.csv",)])
    assert all(
        MANIFEST_FOLDER in file
        for file in new_files_df.inputFiles()
        if file.endswith(".parquet")
    )
    assert " IN " not in get_physical_plan(
        new_files_df
    ) and "INSET" not in get_physical_plan(new_files_df)
    with pytest.raises(
        MissingColumnsError, match="day1.csv lacks the columns client_name"
    ):
        intake.load_table("client_list", str(inbox))


def test_rejects_entire_malformed_files_without_row_id_gaps(
    spark, inbox, out_dir, session_setting
):
    session_setting("spark.sql.files.maxPartitionBytes", "600")
    header = "Cliente_ID,NombreCliente\n"
    valid_lines = "".join(f"{client_id},TIENDA\n" for client_id in range(100))
    # The malformed records are synthetic.
    bodies = {
        "day1.csv": "1,UNO\n",
        "day2.csv": f"{valid_lines}x,DOS\n{valid_lines}3,TRES,EXTRA\n4\n",
        "day3.csv": f'5,"LA\nCINCO"\n{valid_lines}y,"LA\nSEIS"\n',
        "day4.csv": f'{valid_lines}7,"SIETE\n{valid_lines}',
        "day5.csv": '8,"LA\nOCHO"\n',
        "day6.csv": "9,NUEVE\n",
    }
    for name, body in bodies.items():
        (inbox / name).write_text(header + body)
    assert_same_rows(
        load_inbox(spark, str(inbox), out_dir).selectExpr(
            FILE_BASENAME_EXPR, "outcome", "n_records", "n_faults", "first_fault"
        ),
        [
            ("day1.csv", "loaded", 1, None, None),
            ("day2.csv", "refused", 0, 3, "x,DOS"),
            ("day3.csv", "refused", 0, 1, 'y,"LA\nSEIS"'),
            ("day4.csv", "refused", 0, 1, "The file ends inside a quoted field"),
            ("day5.csv", "loaded", 1, None, None),
            ("day6.csv", "loaded", 1, None, None),
        ],
    )
    first_load = [(1, 1, "UNO"), (2, 8, "LA\nOCHO"), (3, 9, "NUEVE")]
    assert_same_rows(Inputs(spark, out_dir).client_list, first_load)
    assert Intake(Outputs(spark, out_dir)).new_files(str(inbox)).isEmpty()

    (inbox / "day4.csv").write_text(f'{header}7,"SIETE"\n')
    (inbox / "day6.csv").write_text(f"{header}9,NUEVE\n10,DIEZ\n")
    assert_same_rows(
        load_inbox(spark, str(inbox), out_dir)
        .filter("altered")
        .selectExpr(FILE_BASENAME_EXPR),
        [("day6.csv",)],
    )
    assert_same_rows(Inputs(spark, out_dir).client_list, [*first_load, (4, 7, "SIETE")])


def test_manifest_is_built_without_rereading_stored_records(spark, inbox, out_dir):
    n_records = 5000
    (inbox / "a.csv").write_text(
        "Cliente_ID,NombreCliente\n" + "7,TIENDA\n" * n_records
    )
    with counted_rows(spark) as row_counts:
        Intake(Outputs(spark, out_dir)).load_inbox(str(inbox))
    assert row_counts["read"] // n_records == 4


def test_manifest_matches_stored_records(spark, inbox, out_dir, session_setting):
    session_setting("spark.sql.files.maxPartitionBytes", "300")
    intake = Intake(Outputs(spark, out_dir))
    header = "Cliente_ID,NombreCliente\n"
    # The malformed record is synthetic.
    runs = (
        {"day9.csv": "7,UNO\n\n" * 100, "day10.csv": "NA,NA\n,\n", "day11.csv": ""},
        {
            "day1.csv": "1,UNO\nx,DOS\n",
            "day2.csv": '7,"LA\nDOS"\n' * 50,
            "day3.csv": "7,UNO\n",
        },
    )
    for bodies in runs:
        for name, body in bodies.items():
            (inbox / name).write_text(header + body)
        intake.load_inbox(str(inbox))
    nonempty_files = [
        ("day9.csv", 100, 1),
        ("day10.csv", 2, 101),
        ("day2.csv", 50, 103),
        ("day3.csv", 1, 153),
    ]
    manifest = intake.manifest().selectExpr(
        FILE_BASENAME_EXPR, "n_records", "first_row_id"
    )
    assert_same_rows(
        manifest, [*nonempty_files, ("day11.csv", 0, None), ("day1.csv", 0, None)]
    )
    expected = [
        (name, first_id + i)
        for name, n_records, first_id in nonempty_files
        for i in range(n_records)
    ]
    assert_same_rows(
        intake.records("client_list").selectExpr(FILE_BASENAME_EXPR, "row_id"), expected
    )


def test_plain_files_load_without_staging_even_if_config_changes(
    spark, inbox, out_dir, session_setting, once_counted
):
    session_setting("spark.sql.files.maxPartitionBytes", "9000")
    session_setting("spark.sql.files.openCostInBytes", "1")
    once_counted.append(
        lambda: session_setting("spark.sql.files.maxPartitionBytes", "5000")
    )
    clients = [(client_id, "TIENDA") for client_id in range(5000)]
    (inbox / "day9.csv").write_text(
        "Cliente_ID,NombreCliente\n" + "".join(f"{n},{name}\n" for n, name in clients)
    )
    (inbox / "day10.csv").write_text(
        '\nCliente_ID,NombreCliente\r\n7,NA\r\n\r\n7,NA\r,\rNA," a,""b"" "', newline=""
    )
    (inbox / "day11.csv").write_text("NombreCliente,Nota,Cliente_ID\nUNO,x,1\n")
    (inbox / "day12.csv").write_text("Cliente_ID,NombreCliente\n")
    with counted_rows(spark) as row_counts:
        Intake(Outputs(spark, out_dir)).load_table("client_list", str(inbox))
    records = [
        *clients,
        (7, None),
        (7, None),
        (None, None),
        (None, ' a,"b" '),
        (1, "UNO"),
    ]
    assert_same_rows(
        Inputs(spark, out_dir).client_list,
        [(n, *record) for n, record in enumerate(records, start=1)],
    )
    assert (
        row_counts["read"] // len(records),
        row_counts["written"] // len(records),
    ) == (3, 1)


# The malformed records are synthetic.
@pytest.mark.parametrize(
    "rest", ["\nx,UNO\n", "\n1\n", "\n1,UNO,EXTRA\n", ",Nota\n1,UNO\n"]
)
def test_strict_load_of_malformed_plain_file_raises_with_file_name(
    spark, inbox, out_dir, rest
):
    (inbox / "damaged.csv").write_text(f"Cliente_ID,NombreCliente{rest}")
    with pytest.raises(Exception, match="damaged.csv"):
        Intake(Outputs(spark, out_dir)).load_table("client_list", str(inbox))
    assert not Outputs(spark, out_dir).table("client_list").parts()


def test_file_modified_during_load_is_deferred_to_next_run(
    spark, inbox, out_dir, once_counted
):
    intake = Intake(Outputs(spark, out_dir))
    text = "Cliente_ID,NombreCliente\n7,UNO\n"
    (inbox / "a.csv").write_text(text)
    once_counted.append(lambda: (inbox / "a.csv").write_text(f"{text}8,DOS\n"))
    with pytest.raises(RuntimeError, match="changed while"):
        intake.load_table("client_list", str(inbox))
    intake.load_table("client_list", str(inbox))
    assert_same_rows(Inputs(spark, out_dir).client_list, [(1, 7, "UNO"), (2, 8, "DOS")])


def test_column_report_counts_edge_case_values_exactly_without_expand(
    spark, inbox, out_dir
):
    sales = [(2**53, "0.0", "NaN"), (2**53 + 1, "-0.0", "1.5"), (2**53, "NA", "1.5")]
    lines = [
        SALES_HEADER,
        *(
            f"NA,1,1,1,{client},1,1,{sold},1,{returned},1"
            for client, sold, returned in sales
        ),
    ]
    (inbox / "sales.csv").write_text("\n".join(lines))
    (inbox / "depots.csv").write_text(
        "Agencia_ID,Town,State\n1,SUR,SUR\n1,sur,\nNA,SUR ,NA\n"
    )
    intake = Intake(Outputs(spark, out_dir))
    intake.load_inbox(str(inbox))
    report = intake.column_report(F.expr("if(file_name LIKE '%depots.csv', 1, NULL)"))
    expected = [
        (None, "week", 0, 0),
        (None, "client_id", 3, 2),
        (None, "sold_amount", 2, 1),
        (None, "returned_amount", 2, 1),
        (1, "town", 3, 3),
        (1, "state", 1, 1),
    ]
    filtered_df = report.filter(
        F.col("column_name").isin([name for _, name, *_ in expected])
    )
    assert_same_rows(
        filtered_df.select("delivery", "column_name", "n_values", "n_distinct"),
        expected,
    )
    assert "Expand" not in get_physical_plan(report)
