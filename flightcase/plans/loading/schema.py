"""Initialize an empty warehouse."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flightcase.schemas import STAR_TABLES
from flightcase.session import map_concurrently
from flightcase.sources.tables import TableSource, stored_columns
from flightcase.sources.warehouse import Warehouse


def catalog_columns(warehouse: Warehouse) -> DataFrame:
    """Return the name, position and type of every star table column from the catalog."""
    spark = warehouse.spark
    columns = [
        {
            "table_name": table,
            "column_name": field.name.lower(),
            "column_position": position,
            "data_type": field.dataType.simpleString(),
        }
        for table in STAR_TABLES
        for position, field in enumerate(
            spark.table(warehouse.catalog_name(table)).schema, 1
        )
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(columns),
        "table_name string, column_name string, column_position int, data_type string",
    )


def validate_star_schema(spark: SparkSession, data: TableSource) -> None:
    """Raise unless the given star tables have exactly the declared columns, order and types."""
    actual_columns = map_concurrently(
        spark, lambda table: stored_columns(spark, data, table), STAR_TABLES
    )
    for table, expected_columns in STAR_TABLES.items():
        if actual_columns[table] != list(expected_columns.items()):
            raise ValueError(
                f"{table} has the columns {actual_columns[table]}, not {expected_columns}."
            )


def create_star_schema(spark: SparkSession, data: TableSource) -> DataFrame:
    """Create six empty tables with the source schemas in a new namespace; list their columns."""
    validate_star_schema(spark, data)
    warehouse = Warehouse.scratch(spark, in_catalog=True)
    warehouse.create()
    return catalog_columns(warehouse)
