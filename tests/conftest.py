"""Shared fixtures for the Spark session, data folders and small test lakes."""

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from farelake.schemas import ZONES
from farelake.session import build_session
from farelake.storage.folders import Folder
from farelake.storage.lake import Lake
from tests import odd_tables
from tests.comparison import DataFolder
from tests.samples import TWO_ZONES, make_df

CHECKPOINTING_PACKAGE = "org.apache.spark.sql.execution.streaming.checkpointing"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny plans, where the optimizing JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "3000",
        "spark.ui.showConsoleProgress": "false",
        # On a local disk, the default checkpoint file manager spawns several processes per rename.
        "spark.sql.streaming.checkpointFileManagerClass": f"{CHECKPOINTING_PACKAGE}.FileSystemBasedCheckpointFileManager",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def exports() -> Path:
    """Return the test data root, which contains one folder per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["exported", "odd"])
def data(request, exports, tmp_path_factory) -> DataFolder:
    """Provide either a real export or small synthetic tables with nulls, ties and invalid records."""
    if request.param == "exported":
        return DataFolder(exports / "sf0.01")
    return DataFolder(odd_tables.write(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="module")
def results(request, spark, data):
    """Yield a function that returns a job's result on ``data``.

    Scheduling overhead dominates small jobs, so the ``job`` parameters of the module's selected
    tests are submitted to a thread pool up front. Each job runs in its own session.
    """

    def run_job(job):
        session = spark.newSession()
        result = job(session, data.path).toArrow()
        assert not session.streams.active
        return result

    tests = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    jobs = dict.fromkeys(test.callspec.params.get("job") for test in tests)
    pool = ThreadPoolExecutor(6)
    futures = {job: pool.submit(run_job, job) for job in jobs if job}
    yield lambda job: futures[job].result() if job in futures else run_job(job)
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, tmp_path)


@pytest.fixture
def lake(spark, folder) -> Lake:
    """Create a lake that is empty except for two zones, the second of which has no name."""
    lake = Lake(folder / "lake", f"lake_{uuid.uuid4().hex}")
    lake.zones.replace(make_df(spark, ZONES, TWO_ZONES))
    return lake
