"""Capture the query plans executed by a block of code."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with one line per operator of each query run in the block."""
    plan_lines = []
    previous_ids = _get_execution_ids(spark)
    # By default, Spark truncates the path in a scan's description.
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    try:
        yield plan_lines
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    for execution_id in sorted(_get_execution_ids(spark) - previous_ids):
        nodes = _get_status_store(spark).planGraph(execution_id).allNodes()
        plan_lines += [nodes.apply(i).desc() for i in range(nodes.size())]


def _get_status_store(spark: SparkSession):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return spark._jsparkSession.sharedState().statusStore()


def _get_execution_ids(spark: SparkSession) -> set[int]:
    executions = _get_status_store(spark).executionsList()
    return {executions.apply(i).executionId() for i in range(executions.size())}
