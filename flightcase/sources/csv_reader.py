"""Read input CSV files as string columns mapped by position."""

import os.path
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcase.functions import csv_dialect
from flightcase.operators.sizing import size_in_bytes
from flightcase.operators.stacking import union_all
from flightcase.sources import files

# A file path, a folder path, or a list of either.
Paths = str | Sequence[str]

# line_id = file number * _IDS_PER_FILE + a position bounded by the line's byte offset.
_IDS_PER_FILE = 2**40
# monotonically_increasing_id() stores the row number within a task in its lower 33 bits.
_ROWS_PER_TASK = 2**33
# Keeps each scan's file listing small enough to broadcast, regardless of the total file count.
_FILES_PER_SCAN = 20_000


@dataclass(frozen=True)
class CsvFile:
    """A physical file with its arrival sequence number and the logical file name for its rows."""

    number: int
    name: str
    path: str
    uri: str


@dataclass(frozen=True)
class CsvFiles:
    """The files of one input. ``escaped`` indicates that line breaks within fields are escaped."""

    spark: SparkSession
    members: Sequence[CsvFile]
    escaped: bool = False

    @classmethod
    def at(
        cls, spark: SparkSession, paths: Paths, recursive: bool = False
    ) -> "CsvFiles":
        """List the given files and all files in the given folders, including hidden files.

        Files are sorted by path and named relative to their common parent folder. A missing path
        raises an error.
        """
        roots = [paths] if isinstance(paths, str) else paths
        listed = {
            file for root in roots for file in files.list_files(spark, root, recursive)
        }
        if oversized := [file.path for file in listed if file.size >= _IDS_PER_FILE]:
            raise ValueError(
                f"Split {oversized[0]}; a file must be smaller than 1 TiB."
            )
        prefix_len = os.path.commonprefix([file.path for file in listed]).rfind("/") + 1
        ordered = enumerate(sorted(listed))
        return cls(
            spark, [CsvFile(n, f.path[prefix_len:], f.path, f.uri) for n, f in ordered]
        )

    def where(self, predicate: Callable[[CsvFile], object]) -> "CsvFiles":
        """Filter the files by a predicate. Excluded files are neither listed nor opened."""
        return replace(self, members=list(filter(predicate, self.members)))

    def listing(self) -> DataFrame:
        """Return the ``path`` and ``file_name`` of each file."""
        entries = [{"path": file.path, "file_name": file.name} for file in self.members]
        schema = pa.schema({"path": pa.string(), "file_name": pa.string()})
        return self.spark.createDataFrame(pa.Table.from_pylist(entries, schema))

    def read(self, fields: Sequence[str]) -> DataFrame:
        """Parse each non-empty line into a row, always skipping each file's first line (header).

        * ``line_id`` is unique and increases monotonically within and across files;
        * ``file_name`` identifies the source file;
        * ``fields`` are unquoted but otherwise unchanged, and never null;
        * ``ragged_line`` holds the raw line if its field count is wrong, and is null otherwise.
          For such malformed lines, all ``fields`` are empty because their values are unreliable.
        """
        line = csv_dialect.strip_carriage_return(F.col("line"))
        if self.escaped:
            line = csv_dialect.restore_line_breaks(line)
        # The generator blocks predicate pushdown, so later filters do not cause repeated parsing.
        parsed = F.inline(F.array(csv_dialect.parse_line(line, fields, "ragged_line")))
        field_exprs = (
            f"coalesce(if(ragged_line IS NULL, {f}, NULL), '') AS {f}" for f in fields
        )
        return (
            self.lines()
            .where(~F.col("is_header") & ~F.col("line").isin("", "\r"))
            .select("line_id", "file_name", parsed)
            .selectExpr("line_id", "file_name", *field_exprs, "ragged_line")
        )

    def lines(self) -> DataFrame:
        """Return every physical ``line`` with its ``line_id``, ``file_name`` and ``is_header``."""
        offsets = range(0, max(len(self.members), 1), _FILES_PER_SCAN)
        return union_all(
            _scan_lines(self.spark, self.members[n : n + _FILES_PER_SCAN])
            for n in offsets
        )


def read_csv(
    spark: SparkSession, paths: Paths, fields: Sequence[str], recursive: bool = False
) -> DataFrame:
    """Read a file, a list of files, or all files in a folder; see ``CsvFiles.read``."""
    return CsvFiles.at(spark, paths, recursive).read(fields)


def _scan_lines(spark: SparkSession, found: Sequence[CsvFile]) -> DataFrame:
    scan_files, mounts = _alias_hidden_files(found)
    entries = [
        {"uri": uri, "file_name": file.name, "number": file.number}
        for file, scan_file in zip(found, scan_files)
        for uri in _uri_variants(scan_file.uri)
    ]
    schema = pa.schema(
        {"uri": pa.string(), "file_name": pa.string(), "number": pa.int64()}
    )
    listing_df = spark.createDataFrame(pa.Table.from_pylist(entries, schema))
    # A split has more bytes than lines, so its positions never overlap those of the next split.
    position = (
        f"_metadata.file_block_start + monotonically_increasing_id() % {_ROWS_PER_TASK}"
    )
    lines_df = _read_one_split_per_task(
        spark, [file.path for file in scan_files], mounts
    ).selectExpr(
        "value AS line", "_metadata.file_path AS uri", f"{position} AS position"
    )
    file_number = (
        "coalesce(number, raise_error('Read a file that was not listed: ' || uri))"
    )
    return listing_df.join(lines_df, "uri", "right").selectExpr(
        f"{file_number} * {_IDS_PER_FILE} + position AS line_id",
        "file_name",
        "line",
        "position = 0 AS is_header",
    )


def _read_one_split_per_task(
    spark: SparkSession, paths: list[str], options: dict[str, str]
) -> DataFrame:
    """Read text with one split per task, so task row numbers match line numbers in the split.

    Spark packs splits into a task based on their sizes and open costs, so the open cost is set to
    the split size. Because this config is session-wide, the scan uses an isolated session. It keeps
    that session's config in any downstream query, and other jobs are unaffected.
    """
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if not key.startswith("spark."):  # Hadoop config, such as credentials
            scan_session.conf.set(key, value)
    df = scan_session.read.options(**options).text(
        [*map(files.escape_glob, paths)], lineSep="\n"
    )
    bytes_per_core = size_in_bytes(df) // spark.sparkContext.defaultParallelism
    min_bytes = spark._jconf.filesOpenCostInBytes()
    max_bytes = spark._jconf.filesMaxPartitionBytes()
    for setting in ("maxPartitionBytes", "openCostInBytes"):
        scan_session.conf.set(
            f"spark.sql.files.{setting}",
            min(max(bytes_per_core, min_bytes, 1), max_bytes),
        )
    scan_session.conf.unset("spark.sql.files.maxPartitionNum")
    return df


def _alias_hidden_files(
    found: Sequence[CsvFile],
) -> tuple[list[CsvFile], dict[str, str]]:
    """Create readable aliases for files that Spark treats as hidden and would skip.

    The aliases are Hadoop ViewFs mount points, so hidden files are split and read in place like
    any other file. Returns the files to read and the reader options that define the mounts.
    """
    mount_table = f"flightcase{uuid.uuid4().hex}"
    scan_files, mounts = [], {}
    for file in found:
        name = file.path.rpartition("/")[2]
        if name.startswith(("_", ".")) or name.endswith("._COPYING_"):
            extension = re.search(r"(\.[a-z0-9]+)?\Z", name).group()
            link = f"/{file.number}{extension}"
            mounts[f"fs.viewfs.mounttable.{mount_table}.link.{link}"] = file.uri
            alias = f"viewfs://{mount_table}{link}"
            scan_files.append(replace(file, path=alias, uri=alias))
        else:
            scan_files.append(file)
    return scan_files, mounts


def _uri_variants(uri: str) -> set[str]:
    """Return both forms that Hadoop uses for a URI without a host: file:/a and file:///a."""
    return {
        re.sub("^([^:]+):(?:/|///)(?!/)", rf"\1:{slashes}", uri)
        for slashes in ("/", "///")
    }
