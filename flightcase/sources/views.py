"""Register DataFrames as temporary views scoped to a context manager."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

TableReader = Callable[[str], DataFrame]


@contextmanager
def temporary_views(
    spark: SparkSession, tables: Mapping[str, DataFrame], prefix: str | None = None
) -> Iterator[TableReader]:
    """Register each table as the temp view ``<prefix><name>`` and drop the views on exit.

    Yields a function that reads a view by its table name. The default prefix is unique to avoid
    name collisions between jobs that share a session.
    """
    if prefix is None:
        prefix = f"view_{uuid.uuid4().hex}_"
    with ExitStack() as stack:
        for name, df in tables.items():
            df.createTempView(prefix + name)
            stack.callback(spark.catalog.dropTempView, prefix + name)
        yield lambda name: spark.table(prefix + name)
