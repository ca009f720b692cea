"""Settings that keep each executor Python worker within a few hundred megabytes of memory."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import SparkSession

from reportsync.shipping import ship_package

ARROW_BATCH_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 10 << 20


def configure_session(spark: SparkSession) -> None:
    """Ship the package to executors and set a small Arrow batch size, unless one is already configured.

    Each batch of full texts is held in several copies outside the JVM heap. Batch size does not affect results.
    """
    ship_package(spark)
    if spark.conf.get(ARROW_BATCH_CONF_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONF_KEY, ARROW_BATCH_BYTES)


def configure_worker(num_threads: int) -> None:
    """Configure a Python worker's thread count and memory pool for tokenization.

    By default, the tokenizers library starts one thread per machine core, and Arrow's allocator
    retains freed memory that NumPy and the tokenizer cannot reuse.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = str(num_threads > 1).lower()
    os.environ["RAYON_NUM_THREADS"] = str(num_threads)
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    pa.set_memory_pool(pa.system_memory_pool())


def get_task_cpus(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.task.cpus", "1"))
