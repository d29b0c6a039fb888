import os

import pyarrow as pa
import pytest

from flightcase.llm.workers import limit_arrow_batch_size, configure_worker_memory

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_limits_arrow_batch_size_unless_already_configured(spark):
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(ARROW_BATCH_BYTES_KEY, "100m")
    for session in (default_session, tuned_session):
        limit_arrow_batch_size(session.range(1))
    assert (
        default_session.conf.get(ARROW_BATCH_BYTES_KEY),
        tuned_session.conf.get(ARROW_BATCH_BYTES_KEY),
    ) == (str(2**21), "100m")


@pytest.mark.parametrize(
    ("environment", "threads", "pools"),
    [
        ({}, "false", ["system"]),
        (
            {"TOKENIZERS_PARALLELISM": "true", "ARROW_DEFAULT_MEMORY_POOL": "mimalloc"},
            "true",
            [],
        ),
    ],
)
def test_worker_uses_system_pool_and_serial_tokenizer_unless_overridden(
    monkeypatch, environment, threads, pools
):
    selected_pools = []
    monkeypatch.setattr(os, "environ", dict(environment))
    monkeypatch.setattr(
        pa, "set_memory_pool", lambda pool: selected_pools.append(pool.backend_name)
    )
    configure_worker_memory()
    assert (os.environ["TOKENIZERS_PARALLELISM"], selected_pools) == (threads, pools)
