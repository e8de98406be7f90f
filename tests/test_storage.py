"""Tests for write-once tables, journals and the shared directory."""

from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from loanloom import workspace
from loanloom.errors import MissingSharedFolderError, WriteError
from loanloom.operators.reshape import sum_per_key
from loanloom.sources import folders
from loanloom.sources.journal import IncrementalTable, Journal
from tests.comparing import assert_rows_equal, get_physical_plan
from tests.made_up import make_df


def test_write_table_does_not_overwrite_existing_dir(spark, tmp_path):
    (tmp_path / "table").mkdir()
    (tmp_path / "table" / "keep.txt").write_text("mine")
    with pytest.raises(WriteError):
        folders.write_table(spark.range(3), str(tmp_path / "table"))
    assert [file.name for file in (tmp_path / "table").iterdir()] == ["keep.txt"]


def test_write_table_if_absent_reuses_existing_table(spark, tmp_path):
    path = str(tmp_path / "table")
    folders.write_table_if_absent(spark, path, lambda: spark.range(3))
    assert (
        folders.write_table_if_absent(spark, path, lambda: spark.range(9)).count() == 3
    )


def test_write_table_accepts_trailing_slash(spark, tmp_path):
    assert folders.write_table(spark.range(3), f"{tmp_path}/table/").count() == 3


def test_failed_journal_entry_is_not_committed(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    df = spark.range(3)
    with pytest.raises(KeyError), journal.entry() as entry:
        entry.write("first", df)
        raise KeyError("made-up failure")
    assert journal.numbers() == []
    assert journal.read(df.schema, "first").count() == 0


def test_compaction_preserves_data_and_limits_rows_read(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    schema = StructType.fromDDL("key int, n long")
    merge_fn = partial(sum_per_key, keys=["key"])
    table = IncrementalTable(journal, "sums", schema, merge_fn, compact_every=3)
    for step in range(1, 8):
        with journal.entry() as entry:
            table.add(entry, make_df(spark, [(1, 10)], schema))
            assert_rows_equal(table.read(including=entry), [(1, 10 * step)])
        assert_rows_equal(table.read(), [(1, 10 * step)])
        assert table.increments().count() <= 3


def test_small_batches_do_not_rewrite_or_shuffle_existing_data(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    schema = StructType.fromDDL("key int, n long")
    merge_fn = partial(sum_per_key, keys=["key"])
    table = IncrementalTable(
        journal, "sums", schema, merge_fn, compact_every=1, lookup_keys=["key"]
    )
    for keys in (range(1000), [7], [7]):
        with journal.entry() as entry:
            batch_df = make_df(spark, [(key, 1) for key in keys], schema)
            table.add(entry, batch_df)

    assert journal.last_with("sums_snapshot") == 0
    matched_df = table.increments_for(batch_df)
    assert_rows_equal(matched_df, [(7, 1), (7, 2)])
    assert "Exchange hashpartitioning" not in get_physical_plan(matched_df)
    assert "EqualTo(key_bucket," in get_physical_plan(matched_df)


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with workspace.ScratchSpace(spark) as scratch:
        (file,) = scratch.table(spark.range(3, numPartitions=1)).inputFiles()
        assert folders.exists(spark, file)
    assert not folders.exists(spark, file)


def test_shared_and_default_output_dirs_use_configured_checkpoint_dir(spark, caplog):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in workspace.get_shared_dir(spark)
    assert checkpoint_dir in workspace.resolve_output_dir(spark, None) in caplog.text


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingSharedFolderError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
