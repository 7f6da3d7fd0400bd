"""Compaction merges folders and publishes the result only if the rows are unchanged."""

import pytest

from oddsmill.sources.compaction import RowMismatchError, compact_tables
from oddsmill.sources.tables import Table
from oddsmill.sources.warehouse import Commit, Warehouse, append, replace
from tests.comparing import rows

COLUMNS = {
    "id": "STRING",
    "one": "STRING",
    "other": "STRING",
    "more": "MAP<STRING, STRING>",
}
NOTES, DRAFTS = (Table(name, COLUMNS, ("id",)) for name in ("notes", "drafts"))


def create_notes_df(spark, ids, text):
    exprs = (
        f"explode(split('{ids}', ' ')) id",
        f"'{text}' one",
        "NULL other",
        "map('k', 'v') more",
    )
    return spark.range(1, numPartitions=1).selectExpr(*exprs)


@pytest.fixture
def warehouse(spark, output_dir):
    warehouse = Warehouse(spark, output_dir)
    initial_df = create_notes_df(spark, "a b c c", "old")
    snapshot = warehouse.snapshot().publish(
        [append(NOTES, initial_df), append(DRAFTS, initial_df)]
    )
    snapshot.publish(
        [
            replace(
                NOTES,
                create_notes_df(spark, "b", "new"),
                cleared=create_notes_df(spark, "a", ""),
            )
        ]
    )
    return warehouse


def test_compacts_selected_tables_and_allows_subsequent_loads(spark, warehouse):
    expected = [("b", "new"), ("c", "old"), ("c", "old")]
    for num_folders in (2, 1):
        report_df = compact_tables(spark, warehouse.root, tables="notes")
        assert rows(report_df) == [("notes", num_folders, 1, num_folders, 1, 3, 3)]
        assert rows(warehouse.snapshot().read(NOTES), "id", "one") == expected
    snapshot = warehouse.snapshot().publish(
        [replace(NOTES, create_notes_df(spark, "c", "late"))]
    )
    assert rows(snapshot.read(NOTES), "id", "one") == [("b", "new"), ("c", "late")]
    assert (
        snapshot.manifest.parts["drafts"]
        == warehouse.snapshot(1).manifest.parts["drafts"]
    )

    assert rows(compact_tables(spark, warehouse.root)) == []
    with pytest.raises(ValueError, match="no table named nodes"):
        compact_tables(spark, warehouse.root, tables="notes, nodes")
    assert warehouse.snapshot().version == snapshot.version


FAULTS = [
    lambda df: df.dropDuplicates(["id"]),
    lambda df: df.withColumns({"one": df["other"], "other": df["one"]}),
    lambda df: df.selectExpr("* EXCEPT (more)", "map('k', 'w') AS more"),
]


def test_does_not_publish_when_duplicates_are_lost_or_values_change(
    spark, warehouse, monkeypatch
):
    original_write = Commit._write_folder
    for fault in FAULTS:
        monkeypatch.setattr(
            Commit,
            "_write_folder",
            lambda commit, table, df: original_write(commit, table, fault(df)),
        )
        with pytest.raises(RowMismatchError, match="notes"):
            compact_tables(spark, warehouse.root, tables="notes")
    assert warehouse.snapshot().version == 2
