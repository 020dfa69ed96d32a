"""Test that every job succeeds on empty input tables."""

import pytest

from farelake.plans import demand, flow, loading, upkeep
from farelake.plans.index import discover_jobs
from tests import odd_tables
from tests.comparison import DataFolder

# These jobs return a fixed number of rows, each with a metric that is 0 for empty input.
COUNTS = {
    loading.layer_tables_setup: ("row_count", 22 + 16 + 9 + 4),
    flow.layer_counts: ("row_count", 5),
    flow.medallion_stop_resume: ("row_count", 3),
    flow.layers_live_sql: ("row_count", 12),
    upkeep.layer_version_reads: ("rows_as_of", 6),
    demand.watermark_delay_costs: ("late_share", 5),
}


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> DataFolder:
    return DataFolder(odd_tables.write(tmp_path_factory.mktemp("empty"), only={}))


@pytest.mark.parametrize("job", discover_jobs().values(), ids=discover_jobs())
def test_job_handles_empty_input(results, job):
    if job in COUNTS:
        column, num_rows = COUNTS[job]
        assert results(job)[column].to_pylist() == [0] * num_rows
    else:
        assert results(job).num_rows == 0
