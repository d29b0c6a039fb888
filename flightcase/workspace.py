"""Work folders on storage shared by all executors.

They are created under ``spark.checkpoint.dir``. Data written there survives executor loss, so jobs
use them both to truncate lineage and to store intermediate tables.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flightcase.sources import files

_lock = threading.Lock()
# Maps each folder created by this process to the cleanup callbacks to run when it is released.
_own_folders: dict[str, list[Callable[[], object]]] = {}


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temp folder in local mode only."""
    context = spark.sparkContext
    with _lock:
        root = (
            spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        )
        if root:
            return root.rstrip("/")
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="flightcase-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        context.setCheckpointDir(temp_dir)
        return context.getCheckpointDir()


def create_work_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> str:
    """Create an empty work folder that exists until it is released.

    Files that will be renamed into place need a ``parent`` on the destination file system.
    """
    folder = files.qualify_path(
        spark, f"{parent or get_shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    )
    files.make_folder(spark, folder)
    _own_folders[folder] = []
    return folder


def register_cleanup(folder: str, callback: Callable[[], object]) -> None:
    """Register ``callback`` to run just before a work folder is deleted."""
    _own_folders[folder].append(callback)


def release(spark: SparkSession, folder: str) -> None:
    """Delete a folder created by ``create_work_folder`` in this process; reject any other path."""
    if folder not in _own_folders:
        raise ValueError(f"{folder} is not a working folder of this run.")
    for callback in _own_folders.pop(folder):
        callback()
    filesystem, path = files.hadoop_path(spark, folder)
    filesystem.delete(path, True)


def release_all(spark: SparkSession) -> None:
    """Delete this run's work folders. Call only after all results have been consumed."""
    for folder in list(_own_folders):
        release(spark, folder)


@contextmanager
def scratch_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> Iterator[str]:
    """Yield a work folder that is released on exit."""
    folder = create_work_folder(spark, purpose, parent)
    try:
        yield folder
    finally:
        release(spark, folder)


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the DataFrame to a work folder and read it back.

    The result is computed once, has no lineage, and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{folder or create_work_folder(spark, 'rows')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
