"""Track the Spark jobs that a streaming query runs while idle."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from farelake.streaming.control import process_all_available, running


def collect_idle_jobs(spark: SparkSession, query: StreamingQuery) -> set[int]:
    """Drain ``query``, then return the IDs of the jobs run by a few more triggers. Stops the query."""
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    with running(query):
        process_all_available(query)
        baseline_job_ids = set(get_job_ids(query.runId))
        process_all_available(query, query, query)
    return set(get_job_ids(query.runId)) - baseline_job_ids
