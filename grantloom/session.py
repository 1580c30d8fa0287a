"""SparkSession setup and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

# These settings only take effect at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Reuse generated code across iterations and micro-batches, which repeat the same stages.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every column costs more than building the plan itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

QUERY_SETTINGS = {
    # Let AQE skip sorting with a shuffled hash join if every build-side partition fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Split skewed partitions earlier: same-key rows compress well, so size understates the work.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Keep sketches for this many groups in memory before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's defaults, overridden by ``settings``."""
    options = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("grantloom").config(map=options)
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark, QUERY_SETTINGS)
    return spark


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply ``settings`` to a running session, skipping keys that are already set."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Run ``action`` for a few keys, one thread per key, so their Spark jobs share the cluster."""
    keys = list(keys)
    with ThreadPoolExecutor(max(len(keys), 1)) as pool:
        futures = {
            key: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), key
            )
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}
