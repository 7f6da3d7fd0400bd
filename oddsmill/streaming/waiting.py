"""The wait list of orphan replies, whose parent has not been accepted yet.

It is stored in two tables: a narrow index that maps each orphan to its missing parent, partitioned
by parent, and the full records, partitioned by comment. A batch looks up its accepted ids in the
index, then reads full records only for comments that are resolved by those ids or that reappear in
the batch. No other rows in either table are validated or written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsmill.operators.joins import matching, union_all
from oddsmill.operators.trees import find_descendant_links
from oddsmill.plans.runner import build_quarantine_rows
from oddsmill.runtime.scratch import materialize
from oddsmill.sources.layouts import Layout
from oddsmill.sources.tables import COMMENTS, Table
from oddsmill.sources.warehouse import TableChange, Snapshot, append

_NUM_BUCKETS = 16

AWAITED_PARENTS = Table(
    "awaited_parents",
    {"parent": "STRING", "seq": "BIGINT", "node": "STRING"},
    ("parent", "seq"),
    layout=Layout("parent", buckets=_NUM_BUCKETS),
)


class WaitList:
    """The wait list at the start of a batch. Records use the schema of `template_df`.

    All records of a comment are retained while any of them is an orphan, because later records
    must be reapplied on top of the orphan once it is resolved.
    """

    def __init__(self, tables: Snapshot, template_df: DataFrame):
        self._tables = tables
        layout = Layout("comment_id", buckets=_NUM_BUCKETS)
        self._records = Table(
            "waiting_records", dict(template_df.dtypes), COMMENTS.key, layout=layout
        )

    def below(
        self, ancestor_ids: DataFrame, extra_orphans: DataFrame | None = None
    ) -> DataFrame:
        """Return the ``seq`` and ``comment_id`` of all orphans descended from `ancestor_ids`.

        The traversal also follows parent links in `extra_orphans`.
        """
        extra_links = (
            [] if extra_orphans is None else [_get_parent_links(extra_orphans)]
        )

        def read_links(parents: DataFrame | None) -> DataFrame:
            if parents is None:
                return union_all([self._tables.read(AWAITED_PARENTS), *extra_links])
            return union_all(
                [self._tables.read_near(AWAITED_PARENTS, parents), *extra_links]
            )

        return find_descendant_links(read_links, ancestor_ids).selectExpr(
            "seq", "node AS comment_id"
        )

    def woken(
        self, records: DataFrame, rejects: DataFrame, loaded_ids: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Combine a batch's validated `records` and `rejects` with the pending records it affects.

        Comments accepted in this batch or loaded by other jobs (`loaded_ids`) resolve their orphan
        replies. Those replies already passed all other checks, so they are not revalidated.
        """
        if not self._tables.folder_count(AWAITED_PARENTS):
            return records, rejects
        accepted_ids = records.join(rejects, "seq", "left_anti").select("comment_id")
        resolved = self.below(
            accepted_ids.union(loaded_ids), _filter_orphans(records, rejects)
        )
        pending = self._kept(union_all([resolved, records.select("comment_id")]))
        prior_records = materialize(
            pending.join(records.select("seq"), "seq", "left_anti")
        )
        orphan_links = self._awaiting(prior_records).withColumn(
            "reason", F.lit("orphan")
        )
        rejects = rejects.union(
            build_quarantine_rows(orphan_links, "node", is_error=False)
        )
        return records.unionByName(prior_records), materialize(
            rejects.join(resolved, "seq", "left_anti")
        )

    def changes(self, records: DataFrame, rejects: DataFrame) -> list[TableChange]:
        """Build wait list updates for these comments. `records` must include all their pending rows."""
        orphans = _filter_orphans(records, rejects)
        valid_or_orphan = records.join(
            rejects.filter("reason != 'orphan'"), "seq", "left_anti"
        )
        return [
            append(
                AWAITED_PARENTS,
                _get_parent_links(orphans),
                cleared=self._awaiting(records),
            ),
            append(
                self._records,
                matching(valid_or_orphan, orphans, COMMENTS.key),
                self._kept(records),
            ),
        ]

    def _kept(self, comments: DataFrame) -> DataFrame:
        """Return the pending records for `comments`, reading only the partitions that hold them."""
        pending_ids = self._tables.read(AWAITED_PARENTS).selectExpr(
            "node AS comment_id"
        )
        keys = matching(pending_ids, comments, COMMENTS.key)
        return matching(self._tables.read_near(self._records, keys), keys, COMMENTS.key)

    def _awaiting(self, records: DataFrame) -> DataFrame:
        links = _get_parent_links(records)
        return matching(
            self._tables.read_near(AWAITED_PARENTS, links), links, AWAITED_PARENTS.key
        )


def _filter_orphans(records: DataFrame, rejects: DataFrame) -> DataFrame:
    return records.join(rejects.filter("reason = 'orphan'"), "seq", "left_semi")


def _get_parent_links(records: DataFrame) -> DataFrame:
    return records.selectExpr(
        "parent_comment_id AS parent", "seq", "comment_id AS node"
    ).dropna()
