"""Tests for staggered compaction of an upsert table when every batch updates all buckets."""

from pathlib import Path

from shelfcast.session import create_local_dataframe
from shelfcast.sources.incremental import BASE, KEYS_PER_BUCKET_RANGE, UpsertTable
from shelfcast.sources.stored import StoredTable
from tests.compare import assert_same_rows

SCHEMA = "key bigint, version int"


def test_upserts_across_all_buckets_do_not_trigger_full_table_rewrite(spark, tmp_path):
    n_buckets, compact_after = 6, 3
    stored_table = StoredTable(spark, str(tmp_path))
    table = UpsertTable(
        stored_table, "key", ["version"], highest_wins=True, compact_after=compact_after
    )
    expected = {bucket * KEYS_PER_BUCKET_RANGE: 0 for bucket in range(n_buckets)}
    table.start_from(create_local_dataframe(spark, expected.items(), SCHEMA))
    for version in range(1, 8):
        batch = {
            bucket * KEYS_PER_BUCKET_RANGE + version % 4: version
            for bucket in range(n_buckets)
        }
        table.merge(create_local_dataframe(spark, batch.items(), SCHEMA), mark=version)
        expected |= batch
        uncompacted_changes = stored_table.note(stored_table.newest())["snapshot"][
            "changes"
        ]
        assert max(map(len, uncompacted_changes.values())) < 2 * compact_after

    part_dirs = (
        tmp_path / Path(part.path).name for part in stored_table.parts(BASE)[1:]
    )
    compacted_buckets = [
        sorted(int(path.name.partition("=")[2]) for path in d.glob("key_bucket=*"))
        for d in part_dirs
    ]
    assert compacted_buckets == [[0, 1], [2, 3], [4, 5], [0, 1], [2, 3]]
    assert_same_rows(table.read(), list(expected.items()))
    assert table.mark() == 7
