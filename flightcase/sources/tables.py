"""Versioned Parquet tables with atomic writes.

Overwriting a Parquet folder deletes the old data before the new data is durable, and retrying an
append creates duplicates. Instead, each write goes to new subfolders that become visible only once
a commit references them. A failed job leaves only orphaned folders, and a job can read a table
while writing its next version.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightcase import schemas
from flightcase.sources import files
from flightcase.sources.commits import CommitLog, Version
from flightcase.workspace import create_work_folder

# The source of a query's tables: a warehouse folder, a folder of <name>.parquet files or folders,
# or DataFrames keyed by table name.
TableSource = str | Mapping[str, DataFrame]

# A partition value is a month (e.g. part=202012), a bucket number, or one of these sentinels.
_NO_MONTH = 0
_REJECTED_PARTITION = -1

_RETAINED_VERSIONS = 3

# Separates the stream and batch IDs in a label. Spark replays only a stream's latest micro-batch,
# so a table retains only the latest label per stream.
BATCH_LABEL_MARKER = "/micro-batch/"


def read_table(spark: SparkSession, data: TableSource, name: str) -> DataFrame:
    """Read a table by name, with its declared columns."""
    if isinstance(data, Mapping):
        return data[name].select(*schemas.TABLES[name])
    table = Table(
        spark, f"{data}/{name}", schemas.ddl(name), log=CommitLog(spark, data)
    )
    if table.exists():
        return table.read()
    return spark.read.schema(table.schema).parquet(_plain_path(data, name))


def stored_columns(
    spark: SparkSession, data: TableSource, name: str
) -> list[tuple[str, str]]:
    """Return a table's actual column names and types, which may differ from its declared schema."""
    if isinstance(data, Mapping):
        return data[name].dtypes
    table = Table(
        spark, f"{data}/{name}", schemas.ddl(name), log=CommitLog(spark, data)
    )
    df = table.read() if table.exists() else spark.read.parquet(_plain_path(data, name))
    return df.dtypes


@dataclass(frozen=True)
class PendingWrite:
    """Data that has been written but not yet committed to its table.

    ``rows`` reads the staged rows, including any columns outside the table schema. ``aside`` reads
    the rejected rows, which are never committed to the table.
    """

    table: "Table"
    folders: list[str]
    aside_folders: list[str]
    schema: StructType

    @property
    def rows(self) -> DataFrame:
        return self.table.read_folders(self.folders, self.schema)

    @property
    def aside(self) -> DataFrame:
        return self.table.read_folders(self.aside_folders, self.schema)

    def start_over(self) -> None:
        """Commit the staged rows as a full overwrite and clear all previous commit labels."""
        self.table.commit(self.folders, start_over=True)

    def replace(self, label: str = "") -> None:
        """Commit the staged rows as a new version that overwrites the table."""
        self.table.commit(self.folders, label)

    def append(self, label: str = "") -> None:
        """Commit the staged rows as an append to the table."""
        self.table.commit([*self.table.folders(), *self.folders], label)


class Table:
    """A table consisting of the subfolders referenced by its latest commit.

    Writes are partitioned by the month of the ``dated_by`` column, or hashed into ``buckets`` on
    the ``bucketed_by`` columns, so that jobs can read or rewrite individual partitions. A table
    must always be opened with the same partitioning. Tables that are updated together share a
    ``log``. ``keep_open`` ensures that an unpartitioned ``open_folder`` always exists.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        dated_by: str | None = None,
        bucketed_by: Sequence[str] = (),
        buckets: int = 16,
        log: CommitLog | None = None,
        keep_open: bool = False,
    ):
        self.spark = spark
        self.location = location
        self.schema = schema
        self._dated_by = dated_by
        self._bucketed_by = bucketed_by
        self._buckets = buckets
        self._log = log or CommitLog(spark, location)
        self._name = location.rpartition("/")[2] if log else "table"
        self._keep_open = keep_open
        self._own_folders: set[str] = set()
        self._retired: list[set[str]] = []

    @classmethod
    def scratch(cls, spark: SparkSession, schema: str, **partition_options) -> "Table":
        """Create an empty table in a work folder."""
        return cls(
            spark, create_work_folder(spark, "table"), schema, **partition_options
        )

    @property
    def is_split(self) -> bool:
        return bool(self._dated_by or self._bucketed_by)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self._name in self._log.versions()

    def create(self) -> None:
        """Add an unpartitioned subfolder if the table has none, preserving existing rows."""
        if not self.open_folder():
            self.commit([*self.folders(), self._empty_folder()])

    def read(self, also: str = "") -> DataFrame:
        """Read the current version. ``also`` is DDL for stored columns outside the table schema."""
        return self.read_folders(
            self.folders(), f"{self.schema}, {also}" if also else None
        )

    def read_folders(
        self, folders: Sequence[str], schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the given subfolders."""
        paths = [files.escape_glob(f"{self.location}/{folder}") for folder in folders]
        return self.spark.read.schema(schema or self.schema).parquet(*paths)

    def folders(self) -> list[str]:
        """Return the subfolders of the current version."""
        return self._version().folders

    def open_folder(self) -> str | None:
        """Return a current unpartitioned subfolder, which may hold rows of any month or bucket."""
        return next(
            (folder for folder in self.folders() if not _parse_partition(folder)), None
        )

    def parts_and_count(self, df: DataFrame) -> tuple[list[str], int]:
        """Compute the distinct partition values and the row count of ``df`` in one pass."""
        counts_df = df.withColumn("_rows", F.lit(1))
        if self._dated_by:
            counts_df = counts_df.groupBy(self._dated_by).agg(
                F.sum("_rows").alias("_rows")
            )
        partitions, row_count = counts_df.agg(
            self._part_names(), F.sum("_rows")
        ).first()
        return partitions, row_count or 0

    def folders_for(
        self, df: DataFrame, partitions: Sequence[str] | None = None
    ) -> list[str]:
        """Return the current subfolders that may contain rows in the same partitions as ``df``.

        Pass ``partitions`` from ``parts_and_count`` to avoid scanning ``df``.
        """
        if not self.is_split:
            return self.folders()
        if partitions is None:
            values_df = df.select(self._dated_by).distinct() if self._dated_by else df
            partitions = values_df.agg(self._part_names()).first()[0]
        target_partitions = {"", *partitions}
        return [
            folder
            for folder in self.folders()
            if _parse_partition(folder) in target_partitions
        ]

    def folders_since(self, df: DataFrame) -> list[str]:
        """Return current subfolders that may hold rows on or after the earliest date in ``df``."""
        if not self._dated_by:
            return self.folders_for(df)
        min_month = df.agg(F.min(self._part())).first()[0] or _NO_MONTH
        return [
            folder
            for folder in self.folders()
            if int(_parse_partition(folder) or min_month) >= min_month
        ]

    def unused_folders(self) -> list[str]:
        """Return the paths of old versions and orphaned writes for a retention job to delete."""
        current = set(self.folders())
        in_use = {folder.partition("/")[0] for folder in current}
        unused = []
        for name in (
            set(files.list_names(self.spark, self.location)) - current - {"_commits"}
        ):
            unused += set(self._parts(name)) - current if name in in_use else [name]
        return sorted(f"{self.location}/{folder}" for folder in unused)

    def labels(self) -> list[str]:
        """Return the commit labels since the table was last reset, oldest first."""
        return self._version().labels

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with ``df``. Previous versions remain on disk.

        ``label`` is an idempotency key: a labeled write is applied at most once across reruns.
        """
        if label not in self.labels():
            self.draft(df).replace(label)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows without rewriting existing data. Idempotent if ``label`` is set."""
        if label not in self.labels():
            self.draft(df).append(label)

    def roll_over(
        self, df: DataFrame, stale_folders: Sequence[str] | None = None, label: str = ""
    ) -> None:
        """Replace ``stale_folders`` (default: all) with ``df``, e.g. after each micro-batch.

        Replaced folders written by this instance are deleted a few versions later, giving
        in-flight readers time to finish.
        """
        current = self.folders()
        replaced = set(current if stale_folders is None else stale_folders)
        written = self.draft(df).folders
        self.commit(
            [*(folder for folder in current if folder not in replaced), *written], label
        )
        self._retired.append(replaced & self._own_folders)
        self._own_folders = self._own_folders - replaced | set(written)
        if len(self._retired) >= _RETAINED_VERSIONS:
            for folder in self._retired.pop(0):
                filesystem, path = files.hadoop_path(
                    self.spark, f"{self.location}/{folder}"
                )
                filesystem.delete(path, True)

    def draft(self, df: DataFrame, set_aside: Column | None = None) -> PendingWrite:
        """Stage ``df`` without committing it, so that readers are unaffected.

        Rows matching ``set_aside`` are written to a separate reject partition in the same pass.
        """
        name = _generate_name()
        path = f"{self.location}/{name}"
        if not self.is_split and set_aside is None:
            df.write.parquet(path)
            return PendingWrite(self, [name], [], df.schema)
        partition_expr = self._part()
        if set_aside is not None:
            partition_expr = F.when(set_aside, _REJECTED_PARTITION).otherwise(
                partition_expr
            )
        df.withColumn("part", partition_expr).write.partitionBy("part").parquet(path)
        written = self._parts(name)
        rejected = [
            folder for folder in written if folder.endswith(f"={_REJECTED_PARTITION}")
        ]
        accepted = [folder for folder in written if folder not in rejected] or [
            self._empty_folder()
        ]
        return PendingWrite(self, accepted, rejected, df.schema)

    def commit(
        self, folders: Sequence[str], label: str = "", start_over: bool = False
    ) -> None:
        """Atomically commit the given subfolders as the table's current version."""
        labels = [] if start_over else self.labels()
        stream_id, marker, _ = label.rpartition(BATCH_LABEL_MARKER)
        if marker:
            labels = [
                prev for prev in labels if not prev.startswith(stream_id + marker)
            ]
        if self._keep_open and all(map(_parse_partition, folders)):
            folders = [*folders, self._empty_folder()]
        self._log.record(
            self._name, Version(list(folders), [*labels, label] if label else labels)
        )

    def _version(self) -> Version:
        return self._log.versions().get(self._name, Version([], []))

    def _parts(self, name: str) -> list[str]:
        children = files.list_names(self.spark, f"{self.location}/{name}")
        return [f"{name}/{child}" for child in children if child.startswith("part=")]

    def _part(self) -> Column:
        if self._bucketed_by:
            return F.pmod(F.xxhash64(*self._bucketed_by), F.lit(self._buckets))
        if not self._dated_by:
            return F.lit(_NO_MONTH)
        date = F.col(self._dated_by).try_cast("date")
        return F.coalesce(F.year(date) * 100 + F.month(date), F.lit(_NO_MONTH))

    def _part_names(self) -> Column:
        return F.collect_set(self._part().cast("string"))

    def _empty_folder(self) -> str:
        name = _generate_name()
        files.make_folder(self.spark, f"{self.location}/{name}")
        return name


def _parse_partition(folder: str) -> str:
    return folder.partition("/part=")[2]


def _generate_name() -> str:
    return uuid.uuid4().hex[-12:]


def _plain_path(folder: str, name: str) -> str:
    return files.escape_glob(f"{folder}/{name}.parquet")
