"""Test that every job with an equivalent SQL query matches it on both sample and fuzzed data."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from subledger.jobs import all_jobs, get_equivalent_sql
from subledger.storage.snapshots import SnapshotWriter
from tests.awkward import write_fuzzed_copy
from tests.id_columns import find_undeclared_ids
from tests.tables import row_multiset, get_query_plan, run_sql

JOBS_WITH_SQL = {
    name: job for name, job in all_jobs().items() if get_equivalent_sql(job)
}


@pytest.fixture(scope="module")
def awkward_dir(sample_dir, tmp_path_factory) -> str:
    return write_fuzzed_copy(sample_dir, tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="module")
def inputs(spark, as_if_large, sample_dir, awkward_dir) -> dict:
    return {"ordinary": (spark, sample_dir), "awkward": (as_if_large, awkward_dir)}


def assert_no_slow_operators(df: DataFrame) -> None:
    plan = get_query_plan(df)
    assert [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
        if operator in plan
    ] == []


@pytest.fixture(scope="module")
def checked_writes() -> Iterator[None]:
    """Check query plans at write time, since a job that writes returns only a scan of its output.

    Also check every published table for undeclared ID columns, which merges and erasures would miss.
    """
    original_init = DataFrameWriter.__init__
    original_publish = SnapshotWriter.publish

    def publish_with_id_check(writer: SnapshotWriter, run: dict):
        snapshot = original_publish(writer, run)
        assert [
            column
            for name, table in snapshot.tables.items()
            for column in find_undeclared_ids(name, table.columns)
        ] == []
        return snapshot

    def init_with_plan_check(writer: DataFrameWriter, df: DataFrame) -> None:
        assert_no_slow_operators(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        patch.setattr(SnapshotWriter, "publish", publish_with_id_check)
        yield


@pytest.fixture(scope="module")
def results(request, inputs, checked_writes) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected jobs concurrently, since a single job on small tables leaves most cores idle."""

    def run_job(tables: str, name: str):
        result = JOBS_WITH_SQL[name](*inputs[tables])
        return result, row_multiset(result)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["tables"], case["name"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["ordinary", "awkward"])
def test_job_matches_equivalent_sql(results, inputs, tables, name):
    result, actual = results[tables, name].result()
    columns, expected = run_sql(
        get_equivalent_sql(JOBS_WITH_SQL[name]), inputs[tables][1]
    )
    assert result.columns == columns
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])
    assert actual or tables == "awkward"
    assert_no_slow_operators(result)
