"""Limit Python worker memory usage, which comes on top of the executor's heap."""

import gc
import os

import pyarrow as pa
from pyspark.sql import DataFrame

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**21


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batches at 2 MiB unless already configured; return ``df`` unchanged.

    Several copies of each batch are held in off-heap buffers that never shrink. Spark has no
    per-query limit, so the setting persists for the session; it does not affect results.
    """
    conf = df.sparkSession.conf
    if _BATCH_SETTING not in conf.getAll:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df


def configure_worker_memory() -> None:
    """Default to the system allocator and a single tokenizer thread so freed memory is reused.

    Arrow's allocator and each tokenizer thread would otherwise retain their own pages. A task has
    one core, so extra threads give no speedup. Existing environment settings take precedence.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if "ARROW_DEFAULT_MEMORY_POOL" not in os.environ:
        pa.set_memory_pool(pa.system_memory_pool())


def release_unused_memory() -> None:
    """Release freed pages to the OS. Workers outlive tasks and would otherwise retain them."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
