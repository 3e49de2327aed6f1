"""Tests that each query with a reference SQL statement returns the same rows as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from carrylens.catalog import QUERIES
from carrylens.sources.history import History
from carrylens.sources.inputs import read_funding
from carrylens.sources.table import Table
from carrylens.statements import has_statement, statement
from tests.compare import query_duckdb, assert_same_rows, get_physical_plan

# Queries with a guaranteed sort order, mapped to the columns used to verify it.
SORT_KEYS_BY_QUERY = {
    "anomaly_candidates": ("exchange", "symbol_canonical"),
    "breakeven_epochs": ("symbol_canonical",),
    "breakeven_with_costs": ("symbol_canonical",),
    "cross_exchange_delta": ("symbol_canonical",),
    "freshness_by_exchange": ("exchange",),
    "liquid_spreads": ("symbol",),
    "live_spread_board": ("symbol",),
    "radar_with_history": ("symbol",),
    "sql_anomalous_pairs": ("symbol_canonical",),
    "symbol_history": ("ts_utc", "exchange"),
    "symbol_universe": ("symbol_canonical",),
    "venue_pair_leaderboard": ("short_venue", "long_venue"),
    "venues_with_history": ("symbol_canonical", "exchange"),
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def answers(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected queries concurrently, since small jobs leave most cores idle.

    Many queries only read back their own output, so their write plans are checked as well.
    """
    original_write = Table._write

    def write_with_plan_check(table: Table, df, url: str):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
        return original_write(table, df, url)

    def run_query(tables_dir: str, name: str) -> tuple:
        result_df = QUERIES[name](spark.newSession(), tables_dir)
        return result_df, result_df.toArrow()

    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if "answers" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(Table, "_write", write_with_plan_check)
        yield {
            (tables, name): pool.submit(
                run_query, request.getfixturevalue(tables), name
            )
            for tables, name in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
@pytest.mark.parametrize(
    "tables", ["sample_dir", "awkward_dir", "borderline_dir", "empty_dir"]
)
def test_query_matches_reference_sql(answers, request, tables, name):
    expected = query_duckdb(statement(name), request.getfixturevalue(tables))
    result_df, actual = answers[tables, name].result()

    assert_same_rows(actual, expected, ordered_by=SORT_KEYS_BY_QUERY.get(name, ()))
    assert expected.num_rows > 0 or tables != "sample_dir"
    plan = get_physical_plan(result_df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_statement(name)])
def test_query_without_reference_sql_accepts_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.fixture(scope="module")
def deployment_dir(spark, awkward_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("deployment")
    History(spark, data_dir / "funding").append(read_funding(spark, awkward_dir))
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "latest_funding",
        "sql_anomalous_pairs",
        "basis_anomalies",
        "stream_uptime_sessions",
    ],
)
def test_query_matches_reference_sql_on_partitioned_history(
    spark, deployment_dir, awkward_dir, name
):
    assert_same_rows(
        QUERIES[name](spark, deployment_dir), query_duckdb(statement(name), awkward_dir)
    )
