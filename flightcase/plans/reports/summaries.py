"""Five summary reports over all stored flights, and their CSV export.

Rankings have no row limit, are sorted by descending count, and break ties by ascending id or date.
"""

import posixpath
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcase.functions.aggregates import mean_to_four_decimals
from flightcase.operators.stacking import union_all
from flightcase.session import map_concurrently
from flightcase.sources.csv_writer import read_report_file, write_report_file
from flightcase.sources.tables import TableSource, read_table
from flightcase.sources.views import TableReader, temporary_views
from flightcase.workspace import create_work_folder


@dataclass(frozen=True)
class Summary:
    """An unsorted DataFrame with its output columns, their CSV headers and the row sort order."""

    rows: DataFrame
    titles: dict[str, str]
    order: tuple[Column, ...] = ()

    def sorted(self) -> DataFrame:
        """Apply the sort order, if any, and select the output columns."""
        return (self.rows.orderBy(*self.order) if self.order else self.rows).select(
            *self.titles
        )


def _summarize_airlines(table: TableReader) -> Summary:
    count_col = "number_of_flights"
    df = table("fact_flight").groupBy("airline_id").agg(F.count("*").alias(count_col))
    return Summary(
        df.join(table("dim_airline"), "airline_id"),
        {"name": "Name", count_col: count_col},
        (F.desc(count_col), F.asc("airline_id")),
    )


def _summarize_airports(table: TableReader) -> Summary:
    count_col = "number_of_flights_departing"
    origin = F.col("origin_airport_id").alias("airport_id")
    df = table("fact_flight").groupBy(origin).agg(F.count("*").alias(count_col))
    return Summary(
        df.join(table("dim_airport"), "airport_id"),
        {"code": "Code", "name": "Name", count_col: count_col},
        (F.desc(count_col), F.asc("airport_id")),
    )


def _summarize_days(table: TableReader) -> Summary:
    count_col = "flights_per_day"
    df = table("fact_flight").groupBy("date").agg(F.count("*").alias(count_col))
    return Summary(
        df, {"date": "date", count_col: count_col}, (F.desc(count_col), F.asc("date"))
    )


def _summarize_airtime(table: TableReader) -> Summary:
    measure = "average_airtime"
    df = table("fact_flight").agg(mean_to_four_decimals("air_time").alias(measure))
    return Summary(df, {measure: measure})


def _summarize_miles(table: TableReader) -> Summary:
    measure = "total_miles"
    return Summary(
        table("fact_flight").agg(F.sum("distance").alias(measure)), {measure: measure}
    )


SUMMARIES = {
    "airlines": _summarize_airlines,
    "airports": _summarize_airports,
    "days": _summarize_days,
    "airtime": _summarize_airtime,
    "miles": _summarize_miles,
}


def export_summaries(
    spark: SparkSession, table: TableReader, output_dir: str
) -> dict[str, str]:
    """Write each summary to ``output_dir/<name>.csv`` and return the paths by name.

    ``table`` reads a stored table by name, e.g. ``Warehouse.read`` or ``spark.table``.
    """

    def export_summary(name: str) -> str:
        summary = SUMMARIES[name](table)
        path = posixpath.join(output_dir, f"{name}.csv")
        write_report_file(summary.rows, summary.titles, summary.order, path)
        return path

    return map_concurrently(spark, export_summary, SUMMARIES)


def airline_ranking(spark: SparkSession, data: TableSource) -> DataFrame:
    """Rank all airlines by number of flights."""
    return _summarize_airlines(partial(read_table, spark, data)).sorted()


def airport_ranking(spark: SparkSession, data: TableSource) -> DataFrame:
    """Rank all airports by number of departures."""
    return _summarize_airports(partial(read_table, spark, data)).sorted()


def flights_per_day(spark: SparkSession, data: TableSource) -> DataFrame:
    """Rank all days by number of flights."""
    return _summarize_days(partial(read_table, spark, data)).sorted()


def average_airtime(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute the mean air time to four decimal places, including zeros and ignoring nulls."""
    return _summarize_airtime(partial(read_table, spark, data)).sorted()


def total_miles(spark: SparkSession, data: TableSource) -> DataFrame:
    """Sum the distance of all stored flights, including cancelled ones."""
    return _summarize_miles(partial(read_table, spark, data)).sorted()


def export_reports_csv(spark: SparkSession, data: TableSource) -> DataFrame:
    """Write the five summaries as sorted CSV files and return the records read back from them."""
    table_names = ("fact_flight", "dim_airline", "dim_airport")
    with temporary_views(
        spark, {n: read_table(spark, data, n) for n in table_names}
    ) as table:
        paths = export_summaries(spark, table, create_work_folder(spark, "export"))
    return union_all(
        read_report_file(spark, path).select(F.lit(name).alias("report"), "*")
        for name, path in paths.items()
    )
