"""Write CSV output: full deliveries in parallel, and sorted single-file reports.

Each logical file in a delivery is written as a folder of part files, each with a header. Part
files are not moved or merged; readers get a mapping from each part to its logical file.
"""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcase.functions import csv_dialect
from flightcase.operators.numbering import number_rows
from flightcase.operators.sizing import prepare_lookup
from flightcase.sources import files
from flightcase.sources.csv_reader import CsvFile, CsvFiles
from flightcase.workspace import scratch_folder

LINES_PER_PART = 200_000


def write_field_files(
    df: DataFrame, fields: Sequence[str], output_dir: str, order: str | None = None
) -> CsvFiles:
    """Write the given fields as CSV to a new folder, partitioned by ``file_name``.

    No shuffle occurs unless ``order`` is set. Line breaks within fields are escaped to keep the
    part files splittable.
    """
    df = df.withColumn("file", _partition_value("file_name"))
    if order:
        df = df.repartitionByRange("file", order).sortWithinPartitions("file", order)
    escaped_cols = (
        csv_dialect.escape_line_breaks(F.col(field)).alias(field) for field in fields
    )
    writer = df.select("file", *escaped_cols).write.partitionBy("file")
    writer.options(header=True, **csv_dialect.OPTIONS).csv(output_dir)
    return CsvFiles(
        df.sparkSession, _list_written_parts(df.sparkSession, output_dir), escaped=True
    )


def write_line_files(
    lines_df: DataFrame, output_dir: str, lines_per_part: int = LINES_PER_PART
) -> CsvFiles:
    """Restore archived lines (``line_id``, ``file_path``, ``line_text``) to a new folder.

    The line with the lowest ``line_id`` in each file is its header. To bound the output per task,
    large files are split into consecutive parts of at most ``lines_per_part`` lines, each starting
    with that header.
    """
    part_index = F.floor(F.col("number") / lines_per_part)
    numbered_df = number_rows(lines_df, ["file_path", "line_id"], "number", after=-1)
    file_bounds_df = prepare_lookup(
        numbered_df.groupBy("file_path").agg(
            F.min("line_id").alias("header_id"),
            F.min(part_index).alias("first_part"),
            F.max(part_index).alias("last_part"),
        )
    )
    is_header = F.col("line_id") == F.col("header_id")
    all_parts = F.sequence("first_part", "last_part")
    single_part = F.array(part_index)
    (
        numbered_df.join(file_bounds_df, "file_path")
        .withColumn(
            "part", F.explode(F.when(is_header, all_parts).otherwise(single_part))
        )
        .withColumn("file", _partition_value("file_path"))
        .repartition("file", "part")
        .sortWithinPartitions("file", "part", "line_id")
        .select("file", "part", "line_text")
        .write.partitionBy("file", "part")
        .text(output_dir)
    )
    return CsvFiles(
        lines_df.sparkSession, _list_written_parts(lines_df.sparkSession, output_dir)
    )


def write_report_file(
    report_df: DataFrame, headers: dict[str, str], order: Sequence[Column], path: str
) -> None:
    """Write a report as a single UTF-8 file with minimal quoting, overwriting any existing file.

    ``headers`` maps the output columns to their header labels. A single task writes the file, so
    use this for reports bounded by the size of a dimension or date range, not for fact tables.
    """
    spark = report_df.sparkSession
    header = csv_dialect.format_line([F.lit(label) for label in headers.values()])
    header_df = spark.range(1, numPartitions=1).select(
        header.alias("line"), F.lit(0).alias("section")
    )
    body_df = report_df.withColumns(
        {
            "line": csv_dialect.format_line([F.col(name) for name in headers]),
            "section": F.lit(1),
        }
    )
    with scratch_folder(
        spark, "report", parent=path.rpartition("/")[0] or "."
    ) as staging_dir:
        (
            body_df.unionByName(header_df, allowMissingColumns=True)
            .repartition(1)
            .sortWithinPartitions("section", *order)
            .select("line")
            .write.text(f"{staging_dir}/file")
        )
        (part_uri,) = _list_data_files(spark, f"{staging_dir}/file")
        files.move(spark, unquote(part_uri), path)


def read_report_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a report file's records verbatim as ``line_no`` (1-based) and ``line_text``."""
    content_df = spark.read.text(files.escape_glob(path), wholetext=True)
    records_df = content_df.select(
        F.posexplode(csv_dialect.split_records(F.col("value")))
    )
    return records_df.select(
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        F.col("col").alias("line_text"),
    )


def _partition_value(col_name: str) -> Column:
    """Parenthesize a partition value so it is never empty. Spark escapes it, including slashes."""
    return F.concat(F.lit("("), col_name, F.lit(")"))


def _list_written_parts(spark: SparkSession, output_dir: str) -> list[CsvFile]:
    def parse_part_uri(uri: str) -> tuple[str, list[int], str, str]:
        path = unquote(uri)
        name, _, part = path.rpartition("/file=(")[2].partition(")/")
        return (
            unquote(name),
            [int(n) for n in re.findall(r"part[=-](\d+)", part)],
            path,
            uri,
        )

    parts = enumerate(sorted(map(parse_part_uri, _list_data_files(spark, output_dir))))
    return [CsvFile(number, name, path, uri) for number, (name, _, path, uri) in parts]


def _list_data_files(spark: SparkSession, output_dir: str) -> list[str]:
    """Return the URIs of a job's output files, as listed by Spark."""
    output_df = spark.read.text(files.escape_glob(output_dir), recursiveFileLookup=True)
    return files.java_array_to_strings(spark, output_df._jdf.inputFiles())
