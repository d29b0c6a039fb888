"""Parse the files in a drop folder.

``drop_lines`` archives a drop folder as one row per physical line. Each query restores one
subfolder, reads it as a regular delivery, and quarantines lines with the wrong field count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcase.functions.fields import parse_date, parse_integer, is_date, is_number
from flightcase.functions.text import is_blank
from flightcase.schemas import CASE_FIELDS, FLIGHT_FIELDS, LOOKUP_FIELDS
from flightcase.sources.csv_reader import CsvFiles
from flightcase.sources.csv_writer import write_line_files
from flightcase.sources.tables import TableSource, read_table
from flightcase.workspace import create_work_folder


def restore_files(archive_df: DataFrame, prefix: str = "") -> CsvFiles:
    """Write the archived files whose paths begin with ``prefix`` into a new working folder."""
    folder = f"{create_work_folder(archive_df.sparkSession, 'drop')}/files"
    return write_line_files(
        archive_df.where(F.col("file_path").startswith(prefix)), folder
    )


def restore_flight_folder(archive_df: DataFrame) -> CsvFiles:
    """Restore the archived files in ``flights/``, excluding subfolders."""
    return restore_files(
        archive_df.where(~F.col("file_path").like("%/%/%")), "flights/"
    )


def quarantine_ragged_lines(lines_df: DataFrame, path: str) -> DataFrame:
    """Write lines to a new Parquet folder in one pass; return those with the correct field count.

    Lines with the wrong field count remain in the ``is_ragged=true`` partition.
    """
    flagged_df = lines_df.withColumn("is_ragged", F.isnotnull("ragged_line"))
    flagged_df.write.partitionBy("is_ragged").parquet(path)
    written_df = lines_df.sparkSession.read.schema(flagged_df.schema).parquet(path)
    return written_df.where(~F.col("is_ragged")).drop("is_ragged", "ragged_line")


def scan_restored(restored_files: CsvFiles, fields: Sequence[str]) -> DataFrame:
    """Read restored lines that have the correct field count, with their archived ``file_path``."""
    lines_df = quarantine_ragged_lines(
        restored_files.read(fields),
        f"{create_work_folder(restored_files.spark, 'scan')}/lines",
    )
    return lines_df.select(F.col("file_name").alias("file_path"), *fields)


def scan_lookup_csv(spark: SparkSession, data: TableSource) -> DataFrame:
    """Read the code and description from each line of the drop folder's code lists."""
    restored_files = restore_files(read_table(spark, data, "drop_lines"), "lookups/")
    return scan_restored(restored_files, LOOKUP_FIELDS)


def scan_flight_directory(spark: SparkSession, data: TableSource) -> DataFrame:
    """Read the raw fields of every file directly in the flight folder, regardless of file name."""
    restored_files = restore_flight_folder(read_table(spark, data, "drop_lines"))
    return scan_restored(restored_files, FLIGHT_FIELDS).drop("placeholder")


def scan_case_csv(spark: SparkSession, data: TableSource) -> DataFrame:
    """Read the drop folder's case lines and parse dates and counts; invalid values become null.

    Blank counts become 0. ``well_formed`` is true if the date and both counts parsed successfully.
    """
    restored_files = restore_files(read_table(spark, data, "drop_lines"), "cases/")
    lines_df = scan_restored(restored_files, CASE_FIELDS)
    parsed_df = lines_df.withColumns(
        {
            "date": F.when(is_date("date"), parse_date("date")),
            "cases": _parse_count("cases"),
            "deaths": _parse_count("deaths"),
        }
    )
    return parsed_df.withColumn(
        "well_formed",
        F.isnotnull("date") & F.isnotnull("cases") & F.isnotnull("deaths"),
    )


def _parse_count(field: str) -> Column:
    return F.when(is_blank(field) | is_number(field), parse_integer(field, blank=0))
