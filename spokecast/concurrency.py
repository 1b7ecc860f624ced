"""Run independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Each concurrent tree model fit holds its own binned copy of the training data on the executors.
PARALLELISM_SETTING = "spark.spokecast.concurrentActions"
DEFAULT_PARALLELISM = 4


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run `actions` in a thread pool and return their results in order, raising the first failure.

    Gradient boosting runs about a hundred short sequential stages, leaving cores idle at the end
    of each. Concurrent actions use that capacity. Each action inherits the caller's job group and
    scheduler pool.
    """
    max_workers = int(spark.conf.get(PARALLELISM_SETTING, str(DEFAULT_PARALLELISM)))
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
