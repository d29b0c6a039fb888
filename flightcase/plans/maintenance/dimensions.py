"""Maintain the dimension tables. Surrogate keys never change and rows are never deleted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcase.functions.text import match_key, text
from flightcase.operators.lookup import (
    first_match,
    deduplicate_names,
    look_up,
    unmatched_rows,
)
from flightcase.operators.numbering import get_max_id
from flightcase.operators.stacking import union_all
from flightcase.plans.loading.dimensions import (
    Dimensions,
    build_code_dimension,
    union_dimensions,
    new_counties,
)
from flightcase.plans.loading.rules import CASE_RULES, well_formed
from flightcase.schemas import CODE_LISTS, CodeList, id_column
from flightcase.session import map_concurrently, run_concurrently
from flightcase.sources.delivery import Delivery
from flightcase.sources.tables import TableSource, read_table
from flightcase.sources.warehouse import Warehouse


def add_counties(warehouse: Warehouse, cases: DataFrame) -> DataFrame:
    """Append new county names from ``cases`` to ``dim_county`` and return the full dimension."""
    warehouse.append("dim_county", new_counties(cases, warehouse.read("dim_county")))
    return warehouse.read("dim_county")


def add_all_codes(warehouse: Warehouse, delivery: Delivery) -> Dimensions:
    """Append new codes from the three code lists and return the updated dimensions."""

    def append_new_codes(codes: CodeList) -> DataFrame:
        existing = warehouse.read(codes.table)
        incoming = _first_line_per_code(delivery.lookup(codes))
        warehouse.append(codes.table, _new_codes(existing, incoming, codes))
        return warehouse.read(codes.table)

    return map_concurrently(warehouse.spark, append_new_codes, CODE_LISTS)


def insert_all_codes(warehouse: Warehouse, delivery: Delivery) -> Dimensions:
    """Insert all rows of the three code lists, even existing codes, and return the dimensions."""

    def insert_codes(codes: CodeList) -> DataFrame:
        df = (
            delivery.lookup(codes)
            .orderBy("line_no")
            .select(text("code"), text("description"))
        )
        warehouse.insert(codes.table, ["code", "name"], df)
        return warehouse.read(codes.table)

    return map_concurrently(warehouse.spark, insert_codes, CODE_LISTS)


def upsert_codes(
    warehouse: Warehouse, code_list: CodeList, raw_codes: DataFrame
) -> DataFrame:
    """Upsert a code list into its dimension and return all rows with the ``action`` taken.

    Only the first input row per code is used. It updates the name of the matching row with the
    lowest id, or is inserted if there is no match.
    """
    existing = warehouse.read(code_list.table)
    incoming = _first_line_per_code(raw_codes)
    key = code_list.id_column
    new_names = look_up(
        incoming, "code", first_match(existing, "code", key), key
    ).select(key, text("description").alias("new_name"))
    action = F.when(F.col("new_name") != F.col("name"), "updated").otherwise(
        "unchanged"
    )
    updated = existing.join(new_names, key, "left").select(
        key,
        "code",
        F.coalesce("new_name", "name").alias("name"),
        action.alias("action"),
    )
    inserted = _new_codes(existing, incoming, code_list).withColumn(
        "action", F.lit("inserted")
    )
    return warehouse.replace(code_list.table, updated.unionByName(inserted))


def extend_county_dimension(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return a copy of the county dimension extended with new names from the staged cases.

    Only well-formed rows are used. Existing rows are unchanged, and ``is_new`` flags added rows.
    """
    warehouse = Warehouse.copy_of(spark, data, ["dim_county"])
    max_id = get_max_id(warehouse.read("dim_county"), "county_id")
    cases = well_formed(read_table(spark, data, "raw_cases"), CASE_RULES)
    return add_counties(warehouse, cases).withColumn(
        "is_new", F.col("county_id") > max_id
    )


def upsert_lookup_dimensions(spark: SparkSession, data: TableSource) -> DataFrame:
    """Upsert the staged code lists into copies of the airline, airport and state dimensions."""
    warehouse = Warehouse.copy_of(spark, data, [codes.table for codes in CODE_LISTS])

    def upsert(codes: CodeList) -> DataFrame:
        return upsert_codes(
            warehouse, codes, read_table(spark, data, codes.staged_table)
        )

    return union_dimensions(map_concurrently(spark, upsert, CODE_LISTS))


def insert_with_generated_ids(spark: SparkSession, data: TableSource) -> DataFrame:
    """Insert all staged codes and distinct county names into copies of the four dimensions.

    The input is not checked against existing rows. Ids are generated on insert, and ``is_new``
    flags the rows that received one.
    """
    tables = [*(codes.table for codes in CODE_LISTS), "dim_county"]
    warehouse = Warehouse.copy_of(spark, data, tables)
    max_ids = map_concurrently(
        spark, lambda t: get_max_id(warehouse.read(t), id_column(t)), tables
    )
    delivery = Delivery.from_tables(spark, data)
    counties = deduplicate_names(delivery.cases, "county", "line_id").orderBy("line_id")
    run_concurrently(
        spark,
        lambda: insert_all_codes(warehouse, delivery),
        lambda: warehouse.insert("dim_county", ["name"], counties.select("name")),
    )
    return union_all(
        warehouse.read(table)
        .withColumnRenamed(id_column(table), "id")
        .select(F.lit(table.removeprefix("dim_")).alias("dimension"), "*")
        .withColumn("is_new", F.col("id") > max_id)
        for table, max_id in max_ids.items()
    )


def _first_line_per_code(df: DataFrame) -> DataFrame:
    first_row = F.min_by(F.struct("line_no", "code", "description"), "line_no")
    return (
        df.groupBy(match_key("code").alias("key"))
        .agg(first_row.alias("line"))
        .select("line.*")
    )


def _new_codes(
    existing: DataFrame, incoming: DataFrame, code_list: CodeList
) -> DataFrame:
    missing = unmatched_rows(incoming, "code", existing, "code")
    return build_code_dimension(
        missing, code_list, after=get_max_id(existing, code_list.id_column)
    )
