"""Run independent Spark actions concurrently so that small jobs don't leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]], at_once: int = 8
) -> list[T]:
    """Run all actions in a thread pool, even if some fail, then raise any errors or return the results in order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    errors = [error for future in futures if (error := future.exception())]
    if len(errors) > 1:
        raise BaseExceptionGroup("Several actions failed.", errors)
    return [future.result() for future in futures]
