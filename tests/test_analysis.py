"""End-to-end tests for the demand analysis and the CLI."""

import csv

import pyarrow.parquet as pq
import pytest

from shelfcast.cli import JOBS, build_parser, main
from shelfcast.operators.boosting import Boosting
from shelfcast.plans.forecast.analysis import demand_analysis_run
from shelfcast.plans.prepare.dimensions import require_unique_clients
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import (
    CORE_TABLES,
    HEADER_NAMES,
    TABLE_SCHEMAS,
    MissingColumnsError,
)
from shelfcast.sources.stored import Outputs
from shelfcast.statements import load_sql_query
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    fetch_sql_rows,
)
from tests.stops import Stopped, interrupt_table_writes
from tests.tables import EDGE_CASE_TABLES, make_sale_row, write_tables

ONE_DEEP_TREE = Boosting(max_depth=32, n_rounds=1)


def test_interrupted_analysis_resumes_without_rerunning_completed_stages(
    spark, awkward_dir, tmp_path
):
    for stage in ("enriched_sales", "predictions"):
        with interrupt_table_writes(stage), pytest.raises(Stopped):
            demand_analysis_run(spark, awkward_dir, tmp_path, ONE_DEEP_TREE)
    weekly_rows = collect_rows(
        demand_analysis_run(spark, awkward_dir, tmp_path, ONE_DEEP_TREE)
    )

    expected_sql = f"""
        SELECT week, count(*), avg(demand) FROM ({load_sql_query("training_table")})
        WHERE demand IS NOT NULL GROUP BY week"""
    assert_same_rows(
        [row[:3] for row in weekly_rows], fetch_sql_rows(awkward_dir, expected_sql)
    )
    assert all(
        predicted == pytest.approx(actual, rel=0.02)
        for *_, actual, predicted in weekly_rows
    )

    outputs = Outputs(spark, tmp_path)
    assert all(
        len(outputs.table(stage.name).parts()) == 1 for stage in tmp_path.iterdir()
    )
    for stage in (
        "enriched_sales",
        "training_table",
        "category_levels",
        "missing_value_profile",
    ):
        assert_matches_sql(outputs.read(stage), awkward_dir, load_sql_query(stage))
    features_df = outputs.read("feature_matrix").select(
        "row_id", "features.*", "demand"
    )
    assert_matches_sql(features_df, awkward_dir, load_sql_query("feature_matrix"))


def write_source_csv_files(data_dir, **tables):
    """Write CSV files with the distributor's header names and without row IDs."""
    data_dir.mkdir(exist_ok=True)
    for table_name, rows in tables.items():
        header = [
            HEADER_NAMES[name] for name in TABLE_SCHEMAS[table_name] if name != "row_id"
        ]
        with (data_dir / f"{table_name}.csv").open(
            "w", encoding="utf-8", newline=""
        ) as file:
            csv.writer(file).writerows([header, *(row[-len(header) :] for row in rows)])


def test_analysis_reads_csv_and_recomputes_when_input_changes(spark, tmp_path):
    def run_analysis():
        result_df = demand_analysis_run(
            spark, tmp_path / "in", tmp_path / "out", ONE_DEEP_TREE
        )
        return collect_rows(result_df)

    lookup_tables = {
        table_name: EDGE_CASE_TABLES[table_name] for table_name in CORE_TABLES[1:]
    }
    write_source_csv_files(
        tmp_path / "in", weekly_sales=[make_sale_row(1, product_id=3)], **lookup_tables
    )
    assert run_analysis() == [(3, 1, 5.0, 5.0)]
    write_source_csv_files(
        tmp_path / "in",
        weekly_sales=[make_sale_row(1, product_id=3, week=4, demand=12)],
    )
    assert run_analysis() == [(4, 1, 12.0, 12.0)]


def test_analysis_fails_on_missing_column(spark, tmp_path):
    data_dir = write_tables(tmp_path, **EDGE_CASE_TABLES)
    depots_path = tmp_path / "depots.parquet"
    pq.write_table(pq.read_table(depots_path).drop_columns("state"), depots_path)
    with pytest.raises(MissingColumnsError, match="state"):
        demand_analysis_run(spark, data_dir)


def test_duplicate_client_ids_are_rejected(spark, awkward_dir):
    with pytest.raises(ValueError, match="18 rows for 15 ids"):
        require_unique_clients(Inputs(spark, awkward_dir).client_list)


def test_cli_prints_and_saves_result(spark, awkward_dir, tmp_path, capsys):
    output_path = f"{tmp_path}/top"
    main(
        [
            "demand_by_product",
            "--data-dir",
            awkward_dir,
            "--top",
            "2",
            "--save",
            output_path,
        ],
        spark,
    )
    assert "Nito" in capsys.readouterr().out
    expected_sql = f"{load_sql_query('demand_by_product')} WHERE rank_no <= 2"
    assert_matches_sql(spark.read.parquet(output_path), awkward_dir, expected_sql)


def test_cli_options_match_job_parameters():
    parser = build_parser()
    assert all(job.__name__ in parser.format_help() for job in JOBS)
    options = parser.parse_args(
        "feature_importance --data-dir x --settings max_depth=6".split()
    )
    assert options.settings == Boosting(max_depth=6, n_rounds=50)
    options = parser.parse_args(
        "keyword_name_frequency --data-dir x --terms A B".split()
    )
    assert options.terms == ["A", "B"]
    with pytest.raises(SystemExit):
        parser.parse_args("feature_importance --data-dir x --settings height=6".split())
