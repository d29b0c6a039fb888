"""Replay stored tables through a streaming job, for backfills or to test restart recovery."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from flightcase.session import map_concurrently, small_splits
from flightcase.sources import files
from flightcase.workspace import scratch_folder

BATCHES = 3
# Small enough that a batch has files for all cores, even if few tasks wrote it.
_ROWS_PER_FILE = 250_000


def replay(
    build_writer: Callable[..., DataStreamWriter],
    *source_dfs: DataFrame,
    batches: int = BATCHES,
) -> None:
    """Stream each DataFrame to ``build_writer``, in batches ordered by its first column.

    The query is started and stopped once per batch, as a scheduled job would be. Every batch after
    the first therefore resumes solely from the checkpoint and the job's tables.
    """
    spark = source_dfs[0].sparkSession
    with small_splits(spark), scratch_folder(spark, "replay") as folder:
        sources = {f"{folder}/feed-{index}": df for index, df in enumerate(source_dfs)}
        map_concurrently(
            spark,
            lambda path: _write_batches(sources[path], batches, f"{path}/waiting"),
            sources,
        )
        for batch_id in range(batches):
            streams = []
            for path, df in sources.items():
                files.move(
                    spark,
                    f"{path}/waiting/batch={batch_id}",
                    f"{path}/arrived/{batch_id}",
                )
                reader = spark.readStream.schema(df.schema).option(
                    "recursiveFileLookup", True
                )
                streams.append(reader.parquet(f"{path}/arrived"))
            run_available_now(build_writer(*streams), f"{folder}/checkpoint")


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that has arrived since the checkpoint, then stop."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _write_batches(df: DataFrame, batches: int, folder: str) -> None:
    """Write equal-width ranges of the first column to ``batch=0``, ``batch=1`` and so on.

    Each batch is written separately, because a partitioned write would sort all of a task's rows.
    """
    order_column = F.col(df.columns[0])
    min_value, max_value = (
        df.agg(F.min(order_column), F.max(order_column)).fillna(0).first()
    )
    boundaries = [
        min_value + (max_value - min_value) * i // batches for i in range(1, batches)
    ]

    def write_batch(batch_id: int) -> None:
        batch_df = df.where(order_column > boundaries[batch_id - 1]) if batch_id else df
        batch_df = (
            batch_df.where(order_column <= boundaries[batch_id])
            if batch_id < len(boundaries)
            else batch_df
        )
        batch_df.write.option("maxRecordsPerFile", _ROWS_PER_FILE).parquet(
            f"{folder}/batch={batch_id}"
        )

    map_concurrently(df.sparkSession, write_batch, range(batches))
