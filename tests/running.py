"""Run jobs concurrently, since on small tables each job spends most of its time waiting."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import SparkSession

from jobtally.cli import JOBS


def run_jobs(
    spark: SparkSession,
    folder: str,
    job_names: Iterable[str],
    jobs: Mapping[str, Callable] = JOBS,
) -> dict[str, Future]:
    """Return a future of each job's output as an Arrow table. Failures are raised only when `result()` is called."""
    with ThreadPoolExecutor(4) as executor:
        return {
            name: executor.submit(lambda job: job(spark, folder).toArrow(), jobs[name])
            for name in job_names
        }
