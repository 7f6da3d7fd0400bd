from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from oddsmill.runtime.scratch import (
    IterationState,
    materialize,
    get_scratch_root,
    temporary_tables,
)
from oddsmill.sources.compaction import compact_tables
from oddsmill.sources.stored import export_tables, run_sql
from oddsmill.sources.tables import PRICES, REACTIONS, TAG_LINKS, Table
from oddsmill.sources.warehouse import (
    Commit,
    ConcurrentLoadError,
    Warehouse,
    append,
    replace,
)
from tests.building import at, comment, create_df, market, price
from tests.comparing import rows

NOTES = Table("notes", {"owner": "STRING", "note": "STRING"}, ("owner",))


@pytest.fixture
def notes(spark):
    return lambda *values: create_df(spark, "owner STRING, note STRING", values)


@pytest.fixture
def warehouse(spark, folder, output_dir):
    return Warehouse(spark, output_dir, folder.path)


def test_replace_overwrites_all_rows_for_matching_keys_only(warehouse, notes):
    first = warehouse.snapshot().publish([append(NOTES, notes("a1", "a2", "b1", "c1"))])
    second = first.publish(
        [replace(NOTES, notes("a3", "d1"), cleared=notes("b-", "a-"))]
    )
    third = second.publish([append(NOTES, notes("b2"))])

    assert rows(second.read(NOTES)) == [("a", "3"), ("c", "1"), ("d", "1")]
    assert rows(third.written_after(1, NOTES)) == [("a", "3"), ("b", "2"), ("d", "1")]
    assert warehouse.snapshot(1).read(NOTES).count() == 4
    assert warehouse.snapshot(0).read(NOTES).count() == 0


def test_only_rows_matching_predicate_replace_existing_rows(warehouse, notes):
    first = warehouse.snapshot().publish([append(NOTES, notes("a1", "b1"))])
    second = first.publish(
        [replace(NOTES, notes("a2", "b2"), only_where="owner = 'a'")]
    )
    assert rows(second.read(NOTES)) == [("a", "2"), ("b", "1"), ("b", "2")]


def test_writes_are_not_visible_until_published(warehouse, notes):
    commit = Commit(warehouse.snapshot())
    assert commit.write([append(NOTES, notes("a1"))]) == {"notes": 1}
    assert warehouse.snapshot().read(NOTES).isEmpty()
    commit.publish()
    assert rows(warehouse.snapshot().read(NOTES)) == [("a", "1")]


def test_second_commit_from_same_snapshot_is_rejected(warehouse, notes):
    base = warehouse.snapshot()
    base.publish([append(NOTES, notes("a1"))])
    with pytest.raises(ConcurrentLoadError):
        base.publish([append(NOTES, notes("b1"))])
    assert rows(warehouse.snapshot().read(NOTES)) == [("a", "1")]


def test_compaction_merges_seed_data_and_preserves_rows(
    spark, folder, warehouse, notes
):
    folder.write(stored_prices=[price(1, at(), 0.1), price(2, at(), 0.2)])
    schema = "outcome_id BIGINT, ts TIMESTAMP, price DOUBLE, seq BIGINT"
    updates = create_df(spark, schema, [(2, at(), 0.3, 9)])
    first = warehouse.snapshot().publish(
        [replace(PRICES, updates), append(NOTES, notes("a1"))]
    )
    before = first.publish([replace(NOTES, notes("b1"), cleared=notes("a-"))])

    report = compact_tables(spark, warehouse.root, min_folders=1)
    assert ("prices", 2, 2) in rows(report, "table_name", "rows_before", "rows_after")
    after = warehouse.snapshot()
    assert rows(after.read(PRICES)) == rows(before.read(PRICES))
    assert rows(after.written_after(0, PRICES), "price") == [(0.3,)]
    assert rows(after.read(NOTES)) == [("b", "1")] and after.folder_count(NOTES) == 1
    assert not any(folder.path in file for file in after.read(PRICES).inputFiles())


def test_warehouse_and_export_are_queryable_as_stored_tables(
    spark, folder, warehouse, tmp_path
):
    folder.write(
        stored_markets=[market("m", tag_ids=["2"])], stored_comments=[comment("c")]
    )
    links = create_df(spark, "market_id STRING, tag_id STRING", [("m", "1")])
    schema = "reaction_id STRING, comment_id STRING, reaction_type STRING, user_address STRING"
    reactions = create_df(spark, schema, [("r", "c", "HEART", "bob")])
    warehouse.snapshot().publish(
        [append(TAG_LINKS, links), append(REACTIONS, reactions)]
    )
    export_tables(spark, warehouse.root, str(tmp_path / "export"))

    for data_dir in (warehouse.root, str(tmp_path / "export")):
        markets_query = "SELECT tag_ids, event_ids FROM stored_markets"
        assert rows(run_sql(spark, data_dir, markets_query)) == [(["1", "2"], [])]
        reactions_query = "SELECT reactions.user_address FROM stored_comments"
        assert rows(run_sql(spark, data_dir, reactions_query)) == [(["bob"],)]
    assert run_sql(spark, warehouse.root, "SELECT * FROM tag_links").count() == 2


def files(df):
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_iteration_keeps_only_latest_state(notes):
    state = IterationState()
    first, _ = state.advance(notes("a1"), size=F.count("*"))
    second, metrics = state.advance(first.union(first), size=F.count("*"))
    assert metrics["size"] == second.count() == 2
    assert files(first) and not any(file.exists() for file in files(first))


def test_temporary_tables_deletes_only_tables_created_in_scope(spark, notes):
    retained_files = files(materialize(notes("a1")))
    with temporary_tables(spark):
        temp_files = files(materialize(notes("b1")))
    assert retained_files and all(file.exists() for file in retained_files)
    assert temp_files and not any(file.exists() for file in temp_files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
