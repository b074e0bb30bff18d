"""Validate each named result against its SQL definition, brute-force implementation or tolerances.

The tests run on sample tables, edge-case tables (planned as if they were large) and empty
tables.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
import pytest

from ledgermart.cli import COMMANDS
from ledgermart.plans import definitions
from ledgermart.plans.marts import Marts
from ledgermart.relational import running
from ledgermart.sources.inputs import Inputs
from tests import brute_force, tolerances
from tests.support import (
    SqlReference,
    assert_matches_reference,
    assert_same_rows,
    write_input_tables,
    to_records,
    get_sample_folder,
)

SERVICE_DEPENDENT_JOBS = {"pool_contract_calls"}
JOB_NAMES = [name for name in COMMANDS if name not in SERVICE_DEPENDENT_JOBS]

# Built once per input folder; the jobs that publish these marts still rebuild them.
SHARED_MARTS = ("dex_swaps", "dex_pool_balances", "exchange_quotes")


@dataclass
class Run:
    results: dict[str, Future[pa.Table]]
    expected: SqlReference


@pytest.fixture(scope="module", params=["sample", "tangled", "empty"])
def kind(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def inputs(kind, spark, spread_out, tangled, tmp_path_factory) -> Iterator[Inputs]:
    if kind == "sample":
        yield Inputs(spark, get_sample_folder("sf0.01"))
    elif kind == "empty":
        yield Inputs(spark, write_input_tables(tmp_path_factory.mktemp("empty")))
    else:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(running, "MAX_WHOLE_GROUP", 6)
            yield Inputs(spread_out, tangled)


@pytest.fixture(scope="module")
def run(request, kind, inputs) -> Iterator[Run]:
    """Run the jobs for the selected tests concurrently on one input folder."""
    marts = Marts(inputs.spark, inputs)
    marts.prepare(*SHARED_MARTS)
    inputs = inputs.supplying(**{name: getattr(marts, name) for name in SHARED_MARTS})

    def run_job(name: str) -> pa.Table:
        return COMMANDS[name](inputs.spark, inputs).toArrow()

    selected_tests = {item.name for item in request.session.items}
    selected_jobs = [
        name for name in JOB_NAMES if f"test_result[{kind}-{name}]" in selected_tests
    ]
    executor = ThreadPoolExecutor(max_workers=5)
    yield Run(
        {name: executor.submit(run_job, name) for name in selected_jobs},
        SqlReference(inputs.folder),
    )
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOB_NAMES)
def test_result(run: Run, name: str):
    result = run.results[name].result()
    if name in definitions.names():
        assert_matches_reference(result, run.expected.table(name))
    elif hasattr(brute_force, name):
        assert_same_rows(to_records(result), getattr(brute_force, name)(run.expected))
    else:
        getattr(tolerances, name)(to_records(result), run.expected)


@pytest.mark.parametrize("name", ["scheduled_cycle", "dex_swaps_incremental"])
def test_standalone_sql_includes_dependencies(tangled, name):
    actual = (
        SqlReference(tangled)
        .connection.sql(definitions.build_standalone_sql(name))
        .to_arrow_table()
    )
    assert_matches_reference(actual, SqlReference(tangled).table(name))
