"""Build the airline, airport, state and county dimensions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcase.functions.text import text
from flightcase.operators.lookup import deduplicate_names, unmatched_rows
from flightcase.operators.numbering import get_max_id, number_rows
from flightcase.operators.sizing import prepare_lookup
from flightcase.operators.stacking import union_all
from flightcase.schemas import CODE_LISTS, CodeList
from flightcase.session import map_concurrently
from flightcase.sources.tables import TableSource, read_table
from flightcase.sources.warehouse import Warehouse

Dimensions = Mapping[CodeList, DataFrame]


def build_code_dimension(
    lines_df: DataFrame, code_list: CodeList, after: int = 0
) -> DataFrame:
    """Build one dimension row per code list line, with ids in file order and no deduplication."""
    return number_rows(
        prepare_lookup(lines_df), "line_no", code_list.id_column, after
    ).select(
        code_list.id_column,
        text("code").alias("code"),
        text("description").alias("name"),
    )


def new_counties(
    lines_df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per county name in the case lines that is not in ``existing_df``.

    Each name keeps the spelling of its first occurrence. Ids are assigned in order of first
    occurrence, starting after the maximum existing id.
    """
    names_df = deduplicate_names(lines_df, "county", "line_id")
    max_id = 0
    if existing_df is not None:
        names_df = unmatched_rows(names_df, "name", existing_df, "name")
        max_id = get_max_id(existing_df, "county_id")
    counties_df = number_rows(prepare_lookup(names_df), "line_id", "county_id", max_id)
    return counties_df.select("county_id", "name")


def read_stored_dimensions(spark: SparkSession, data: TableSource) -> Dimensions:
    """Read the existing airline, airport and state dimensions."""
    return {
        code_list: read_table(spark, data, code_list.table) for code_list in CODE_LISTS
    }


def build_staged_dimensions(spark: SparkSession, data: TableSource) -> Dimensions:
    """Build the airline, airport and state dimensions from the staged code lists."""
    return {
        code_list: build_code_dimension(
            read_table(spark, data, code_list.staged_table), code_list
        )
        for code_list in CODE_LISTS
    }


def union_dimensions(dimensions: Dimensions) -> DataFrame:
    """Union the dimensions, adding a ``dimension`` column and renaming each id column to ``id``."""
    return union_all(
        df.select(F.lit(code_list.name).alias("dimension"), "*").withColumnRenamed(
            code_list.id_column, "id"
        )
        for code_list, df in dimensions.items()
    )


def load_dimensions(spark: SparkSession, data: TableSource) -> DataFrame:
    """Write the three code lists as dimensions with ids in file order, and return their union."""
    warehouse = Warehouse.scratch(spark)
    dimensions = build_staged_dimensions(spark, data)
    return union_dimensions(
        map_concurrently(
            spark,
            lambda codes: warehouse.replace(codes.table, dimensions[codes]),
            dimensions,
        )
    )
