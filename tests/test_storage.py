"""Tests for table storage and incremental jobs, including failure recovery and replays."""

import random
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from shelfcast.plans.reports.exploratory import OVERVIEW_SECTIONS, demand_report
from shelfcast.plans.upkeep.new_clients import client_dimension_merge
from shelfcast.plans.upkeep.sales_feed import (
    SalesHistory,
    WeeklySummary,
    split_by_arrival_time,
    weekly_summary_refresh,
)
from shelfcast.session import create_local_dataframe
from shelfcast.sources.incremental import KEYS_PER_BUCKET_RANGE, UpsertTable
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.stored import Outputs
from shelfcast.statements import load_sql_query
from shelfcast.workspace import (
    CHECKPOINT_DIR_KEY,
    exists,
    materialize,
    scratch_scope,
    ensure_checkpoint_dir,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.stops import Stopped, interrupt_table_writes
from tests.tables import write_tables


def make_stub_cluster_session(conf):
    """Return a minimal cluster session stub for resolving the checkpoint directory."""
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        ensure_checkpoint_dir(
            make_stub_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///work/"})
        )
        == "hdfs:///work"
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        ensure_checkpoint_dir(make_stub_cluster_session({}))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        ensure_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    existing_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(3)).inputFiles()
    assert existing_df.count() == 3
    assert scoped_files and not any(exists(spark, file) for file in scoped_files)


@pytest.mark.parametrize("rows", [[], [(None, "a")], [(3, "a"), (None, None)]])
def test_partitioned_table_preserves_schema(spark, tmp_path, rows):
    df = create_local_dataframe(spark, rows, "week int, name string")
    Outputs(spark, tmp_path / "a b%20").publish("weeks", df, partition_by=["week"])
    stored_df = Outputs(spark, tmp_path / "a b%20").read("weeks")
    assert stored_df.dtypes == df.dtypes
    assert_same_rows(stored_df, rows)


def test_reads_ignore_uncommitted_writes(spark, tmp_path):
    outputs = Outputs(spark, tmp_path)
    outputs.publish("numbers", spark.range(1))
    with interrupt_table_writes("numbers"), pytest.raises(Stopped):
        outputs.publish("numbers", spark.range(5))
    assert collect_rows(outputs.read("numbers")) == [(0,)]
    outputs.publish("numbers", spark.range(7, 8))
    assert collect_rows(outputs.read("numbers")) == [(7,)]
    assert_same_rows(outputs.table("numbers").read(), [(0,), (7,)])


def test_compaction_preserves_rows_and_version_precedence(spark, tmp_path):
    stored_table = Outputs(spark, tmp_path).table("keyed")
    table = UpsertTable(
        stored_table, "key", ["version"], highest_wins=True, compact_after=2
    )
    for batch in [
        [(1, 5), (None, 5)],
        [(1, 7), (2, 1)],
        [(None, 9), (1, 6)],
        [(None, 8), (2, 2)],
    ]:
        table.merge(create_local_dataframe(spark, batch, "key int, version int"))
    assert [part.label for part in stored_table.parts()] == [
        "base",
        "changes",
        "changes",
        "base",
        "changes",
    ]
    assert_same_rows(table.read(), [(1, 7), (2, 2), (None, 9)])


def test_merge_with_one_old_key_reads_only_affected_buckets(spark, tmp_path):
    table = UpsertTable(
        Outputs(spark, tmp_path).table("keyed"), "key", ["version"], highest_wins=True
    )
    table.start_from(
        spark.range(10).selectExpr(
            f"id * {KEYS_PER_BUCKET_RANGE} AS key", "1 AS version"
        )
    )
    batch_df = create_local_dataframe(
        spark,
        [(0, 2), (9 * KEYS_PER_BUCKET_RANGE, 0), (11 * KEYS_PER_BUCKET_RANGE, 2)],
        "key bigint, version int",
    )
    existing_df = table.rows_for(batch_df)
    assert_same_rows(existing_df, [(0, 1), (9 * KEYS_PER_BUCKET_RANGE, 1)])
    assert {Path(file).parent.name for file in existing_df.inputFiles()} == {
        "key_bucket=0",
        "key_bucket=9",
    }

    # Corrupt the unaffected buckets so the merge fails if it reads them.
    for file in tmp_path.glob("keyed/*/key_bucket=[1-8]/*.parquet"):
        file.write_bytes(b"spoilt")
    table.merge(batch_df)
    before_df, after_df = table.changed_by(table.merges()[-1])
    assert_same_rows(before_df, [(0, 1)])
    assert_same_rows(after_df, [(0, 2), (11 * KEYS_PER_BUCKET_RANGE, 2)])


def test_compaction_skips_buckets_below_threshold(spark, tmp_path):
    stored_table = Outputs(spark, tmp_path).table("keyed")
    table = UpsertTable(
        stored_table, "key", ["version"], highest_wins=True, compact_after=2
    )
    table.start_from(
        spark.range(3).selectExpr(
            f"id * {KEYS_PER_BUCKET_RANGE} AS key", "1 AS version"
        )
    )
    table.merge(
        create_local_dataframe(
            spark, [(0, 2), (KEYS_PER_BUCKET_RANGE, 2)], "key bigint, version int"
        )
    )

    # Temporarily corrupt the buckets below the threshold so compaction fails if it reads them.
    original_contents = {
        file: file.read_bytes()
        for file in tmp_path.glob("keyed/*/key_bucket=[12]/*.parquet")
    }
    for file in original_contents:
        file.write_bytes(b"spoilt")
    table.merge(create_local_dataframe(spark, [(0, 3)], "key bigint, version int"))
    for file, content in original_contents.items():
        file.write_bytes(content)

    assert_same_rows(
        table.read(),
        [(0, 3), (KEYS_PER_BUCKET_RANGE, 2), (2 * KEYS_PER_BUCKET_RANGE, 1)],
    )
    part_bucket_pairs = {
        (int(Path(file).parts[-3][5:11]), Path(file).parent.name[-1])
        for file in table.read().inputFiles()
    }
    assert part_bucket_pairs == {(4, "0"), (1, "1"), (2, "1"), (1, "2")}


def test_random_upserts_with_compaction_match_reference_dict(spark, tmp_path):
    stored_table = Outputs(spark, tmp_path).table("keyed")
    rng = random.Random(1)
    expected = {}
    table = UpsertTable(
        stored_table, "key", ["version"], highest_wins=True, compact_after=2
    )
    for batch_id in range(8):
        rows = [
            (
                rng.randrange(-1, 4) * KEYS_PER_BUCKET_RANGE + rng.randrange(2),
                rng.randrange(99),
            )
            for _ in range(4)
        ]
        table.merge(
            create_local_dataframe(spark, rows, "key bigint, version int"),
            mark=batch_id if batch_id % 2 else None,
        )
        for key, version in rows:
            expected[key] = max(version, expected.get(key, 0))
        assert_same_rows(table.read(), expected.items())
    assert table.mark() == 7 and len(stored_table.parts("base")) > 2


def test_fully_deleted_bucket_stays_empty_after_compaction(spark, tmp_path):
    table = UpsertTable(
        Outputs(spark, tmp_path).table("keyed"),
        "key",
        ["done"],
        True,
        compact_after=1,
        retired="done",
    )
    for batch in [[(1, False), (KEYS_PER_BUCKET_RANGE, False)], [(1, True)]]:
        table.merge(create_local_dataframe(spark, batch, "key int, done boolean"))
    assert_same_rows(table.read(), [(KEYS_PER_BUCKET_RANGE, False)])


def test_tombstones_are_hidden_on_read_and_purged_by_compaction(spark, tmp_path):
    stored_table = Outputs(spark, tmp_path).table("keyed")
    table = UpsertTable(
        stored_table, "key", ["done"], highest_wins=True, retired="done"
    )
    for batch in [[(1, False), (2, False)], [(1, True)]]:
        table.merge(create_local_dataframe(spark, batch, "key int, done boolean"))
    assert_same_rows(table.read(), [(2, False)])
    table.compact()
    assert_same_rows(stored_table.read_newest().drop("key_bucket"), [(2, False)])


def test_feed_merge_handles_out_of_order_batches_replays_and_failures(
    spark, awkward_dir, tmp_path
):
    inputs = Inputs(spark, awkward_dir)
    outputs = Outputs(spark, tmp_path)
    early_df, middle_df, late_df = split_by_arrival_time(inputs.read("sales_feed"), 3)
    history = SalesHistory(outputs)
    history.start_from(inputs.sales)
    history.merge(late_df)
    WeeklySummary(outputs, history).refresh()
    with interrupt_table_writes("sales_history"), pytest.raises(Stopped):
        history.merge(middle_df)

    history = SalesHistory(outputs)
    history.start_from(inputs.sales)
    summary = WeeklySummary(outputs, history)
    history.merge(middle_df)
    with interrupt_table_writes("weekly_summary"), pytest.raises(Stopped):
        summary.refresh()
    history.table.compact()
    history.merge(early_df)
    history.merge(late_df)
    summary.refresh()

    assert_matches_sql(history.read(), awkward_dir, load_sql_query("sales_feed_merge"))
    assert_matches_sql(
        summary.read(), awkward_dir, load_sql_query("weekly_summary_refresh")
    )
    assert history.table.changed_by(history.table.merges()[-1])[1].isEmpty()


def test_client_dimension_merge_is_idempotent(spark, awkward_dir, tmp_path):
    client_dimension_merge(spark, awkward_dir, tmp_path, n_batches=2)
    paths_before = set(tmp_path.rglob("*"))
    rerun_df = client_dimension_merge(spark, awkward_dir, tmp_path, n_batches=1)
    assert_matches_sql(rerun_df, awkward_dir, load_sql_query("client_dimension_merge"))
    assert set(tmp_path.rglob("*")) == paths_before


def test_client_merge_reads_only_unmerged_lines_despite_failure_and_lower_ids(
    spark, tmp_path
):
    header = "Cliente_ID,NombreCliente"
    initial_lines = [
        (10, "b.csv", header),
        (11, "b.csv", "7,HOTEL"),
        (12, "b.csv", "8,OXXO"),
    ]
    client_dimension_merge(
        spark,
        write_tables(tmp_path / "1", client_list=[], client_csv_lines=initial_lines),
        tmp_path,
    )

    # Corrupt the already merged files so the merge fails if it reads them again.
    for file in tmp_path.glob("client_deliveries/*/zone=accepted/*.parquet"):
        file.write_bytes(b"spoilt")
    all_lines = [*initial_lines, (1, "a.csv", header), (2, "a.csv", "7,POSTO")]
    data_dir = write_tables(tmp_path / "2", client_list=[], client_csv_lines=all_lines)
    with interrupt_table_writes("clients"), pytest.raises(Stopped):
        client_dimension_merge(spark, data_dir, tmp_path)
    clients_df = client_dimension_merge(spark, data_dir, tmp_path)
    assert_same_rows(
        clients_df.select("client_id", "client_name"), [(7, "POSTO"), (8, "OXXO")]
    )


def test_feed_merge_resumes_from_watermark_unless_backfilled(
    spark, awkward_dir, tmp_path
):
    inputs = Inputs(spark, awkward_dir)
    history = SalesHistory(Outputs(spark, tmp_path))
    feed_df = inputs.read("sales_feed")
    early_df, middle_df, late_df = split_by_arrival_time(feed_df, 3)
    history.start_from(inputs.sales)
    for received_df, expected_df in (
        (middle_df, middle_df),
        (middle_df.union(late_df), late_df),
        (feed_df, feed_df),
        (feed_df, feed_df.limit(0)),
    ):
        with patch.object(history, "merge", wraps=history.merge) as merge_spy:
            history.catch_up(received_df, 1)
        assert (
            sum(call.args[0].count() for call in merge_spy.mock_calls)
            == expected_df.count()
        )
    assert early_df.count() and middle_df.count() and late_df.count()
    assert_matches_sql(history.read(), awkward_dir, load_sql_query("sales_feed_merge"))


def test_summary_refresh_writes_nothing_without_new_messages(
    spark, awkward_dir, tmp_path
):
    weekly_summary_refresh(spark, awkward_dir, tmp_path, n_batches=1)
    paths_before = set(tmp_path.rglob("*"))
    rerun_df = weekly_summary_refresh(spark, awkward_dir, tmp_path)
    assert_matches_sql(rerun_df, awkward_dir, load_sql_query("weekly_summary_refresh"))
    assert set(tmp_path.rglob("*")) == paths_before


def test_report_rerun_replaces_all_tables(spark, empty_dir, awkward_dir, tmp_path):
    demand_report(spark, empty_dir, tmp_path)
    demand_report(spark, awkward_dir, tmp_path)
    table_names = {
        *OVERVIEW_SECTIONS,
        "keyword_name_frequency",
        "share_bar_series",
        "correlation_matrix",
    }
    assert {path.name for path in Path(tmp_path).iterdir()} == table_names
    for name in table_names:
        assert_matches_sql(
            Outputs(spark, tmp_path).read(name), awkward_dir, load_sql_query(name)
        )
