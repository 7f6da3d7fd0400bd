"""Check that every job with a reference SQL definition returns the same rows as that query."""

from pathlib import Path

import pytest

import oddsmill
from oddsmill.definitions import definition
from oddsmill.jobs import JOBS
from oddsmill.plans.full import load_all
from oddsmill.plans.markets import load_outcomes
from tests.comparing import assert_results_equal, rows, sql_result
from tests.conftest import recorded_plans

SQL_STATEMENT_NAMES = {
    path.stem for path in Path(oddsmill.__file__).parent.rglob("*.sql")
}
# Physical operators that compare all row pairs or serialize rows to Python workers.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


@pytest.fixture(scope="module")
def plans():
    with recorded_plans() as recorded:
        yield recorded


@pytest.fixture(scope="module")
def results(spark, small_tables, start_ahead, plans):
    return start_ahead(lambda name: JOBS[name](spark, small_tables))


@pytest.mark.parametrize("name", sorted(JOBS.keys() & SQL_STATEMENT_NAMES))
def test_job_matches_sql_definition(small_tables, results, plans, name):
    result_df = results[name].result()
    assert_results_equal(result_df, sql_result(small_tables, definition(name)))
    # Check the plans of intermediate writes as well as the final plan.
    plans.append(result_df._jdf.queryExecution().executedPlan().toString())
    while plans:
        plan = plans.pop()
        assert not [
            operator for operator in UNSCALABLE_OPERATORS if operator in plan
        ], plan


def test_outcomes_match_sql_definition_except_for_new_ids(spark, small_tables):
    outcomes_df = load_outcomes(spark, small_tables)
    expected = sql_result(small_tables, definition("merged_outcomes"))
    assert_results_equal(
        outcomes_df.drop("outcome_id"), expected.drop_columns("outcome_id")
    )

    ids_by_token = dict(rows(outcomes_df, "token_id", "outcome_id"))
    assert len(set(ids_by_token.values()) - {None}) == len(ids_by_token)
    for token_id, stored_id in rows(expected, "token_id", "outcome_id"):
        assert stored_id in (None, ids_by_token[token_id])


def test_full_load_counters_match_sql_definition(spark, small_tables):
    summary_df = load_all(spark, small_tables)
    expected = sql_result(small_tables, definition("full_load_counters"))
    assert_results_equal(summary_df.drop("duration_ms"), expected)
    assert summary_df.first().duration_ms > 0
