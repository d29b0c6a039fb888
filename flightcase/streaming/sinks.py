"""Idempotent micro-batch sinks: a batch that Spark retries after a failure takes effect once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from flightcase.operators.versions import upsert
from flightcase.sources.tables import BATCH_LABEL_MARKER, Table
from flightcase.workspace import materialize, scratch_folder


def batch_label(batch_df: DataFrame, batch_id: int) -> str:
    """Return a micro-batch's idempotency key, stable across restarts and unique across queries."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    if query_id is None:
        raise RuntimeError("A batch has a label only inside foreachBatch.")
    return f"{query_id}{BATCH_LABEL_MARKER}{batch_id}"


def upsert_into(table: Table, updates_df: DataFrame, keys: Sequence[str]) -> None:
    """Upsert rows, reading only the affected partitions if the table is partitioned by its keys."""
    if not table.is_split:
        table.roll_over(upsert(table.read(), updates_df, keys))
        return
    with scratch_folder(table.spark, "changes") as folder:
        updates_df = materialize(updates_df, folder)
        affected_folders = table.folders_for(updates_df)
        table.roll_over(
            upsert(table.read_folders(affected_folders), updates_df, keys),
            affected_folders,
        )


def build_upsert_writer(
    aggregated_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    afterwards: Callable[[], None] | None = None,
) -> DataStreamWriter:
    """Upsert the groups that each batch updates. Rows hold totals, so retries are idempotent."""

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        upsert_into(table, updates_df, keys)
        if afterwards:
            afterwards()

    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
