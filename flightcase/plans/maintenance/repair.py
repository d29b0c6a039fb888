"""Restore key uniqueness and referential integrity in a warehouse loaded without validation."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcase.operators.lookup import first_match, look_up
from flightcase.operators.sizing import prepare_lookup
from flightcase.operators.stacking import union_all
from flightcase.plans.audits.integrity import (
    FOREIGN_KEYS,
    NATURAL_KEYS,
    audit_foreign_keys,
    audit_primary_keys,
)
from flightcase.schemas import STAR_TABLES, id_column
from flightcase.session import map_concurrently, run_concurrently
from flightcase.sources.tables import TableSource, read_table
from flightcase.sources.warehouse import Warehouse

_DIMENSIONS = [table for table in STAR_TABLES if table not in FOREIGN_KEYS]


def repair_into(target: Warehouse, data: TableSource) -> DataFrame:
    """Overwrite the target's star tables with repaired data and return each input row's action.

    Dimensions are deduplicated by code or county name, keeping the lowest id. A fact row with an
    unmatched foreign key is an ``orphan``. The rest are ``rekeyed`` to the surviving ids and
    deduplicated by natural key, keeping the last loaded row. Orphans and ``superseded`` rows are
    moved unchanged to ``removed_<table>``. The result commits atomically, and only if it passes
    the key audits.
    """
    spark = target.spark

    def repair_dimension(name: str) -> DataFrame:
        return _write_repaired_table(
            target, name, _plan_dimension_repair(read_table(spark, data, name), name)
        )

    def repair_fact(name: str) -> DataFrame:
        return _write_repaired_table(
            target,
            name,
            _plan_fact_repair(read_table(spark, data, name), name, dimensions),
        )

    with target.transaction():
        dimensions = map_concurrently(spark, repair_dimension, _DIMENSIONS)
        facts = map_concurrently(spark, repair_fact, FOREIGN_KEYS)
        _require_valid_keys(spark, target.snapshot())
    return union_all([*dimensions.values(), *facts.values()])


def repair_warehouse(spark: SparkSession, data: TableSource) -> DataFrame:
    """Write a repaired copy of the warehouse and return the action taken for each input row.

    ``kept_id`` is the id of the surviving row, or null for an orphan. The ``action`` is
    ``kept``, ``rekeyed``, ``superseded`` or ``orphan``; see ``repair_into``.
    """
    return repair_into(Warehouse.scratch(spark), data)


def _plan_dimension_repair(df: DataFrame, name: str) -> DataFrame:
    key, (natural_key,) = id_column(name), NATURAL_KEYS[name]
    action = F.when(F.col("kept_id") == F.col(key), "kept").otherwise("superseded")
    return look_up(
        df, natural_key, first_match(df, natural_key, key), "kept_id"
    ).withColumn("action", action)


def _plan_fact_repair(
    df: DataFrame, name: str, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``kept_id`` and ``action``, and remap retained rows' foreign keys to surviving ids."""
    key = id_column(name)
    foreign_keys = FOREIGN_KEYS[name]
    for column, dimension in foreign_keys.items():
        id_mapping = (
            dimensions[dimension].select("id", "kept_id").toDF(column, f"new_{column}")
        )
        df = df.join(id_mapping, column, "left")
    is_orphan = reduce(
        operator.or_, (F.isnull(f"new_{column}") for column in foreign_keys)
    )
    is_rekeyed = reduce(
        operator.or_, (F.col(f"new_{c}") != F.col(c) for c in foreign_keys)
    )

    # Most keys are unique, so join back only the duplicates, which rarely requires a shuffle.
    natural_key = [f"new_{c}" if c in foreign_keys else c for c in NATURAL_KEYS[name]]
    duplicate_keys = prepare_lookup(
        df.where(~is_orphan)
        .groupBy(*natural_key)
        .agg(F.max(key).alias("last_id"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    action = (
        F.when(is_orphan, "orphan")
        .when(F.col("last_id") != F.col(key), "superseded")
        .when(is_rekeyed, "rekeyed")
        .otherwise("kept")
    )
    remapped_keys = {
        c: F.expr(f"if(action = 'rekeyed', new_{c}, {c})") for c in foreign_keys
    }
    return (
        df.join(duplicate_keys, natural_key, "left")
        .withColumns(
            {
                "kept_id": F.when(~is_orphan, F.coalesce("last_id", key)),
                "action": action,
            }
        )
        .withColumns(remapped_keys)
        .select(*STAR_TABLES[name], "kept_id", "action")
    )


def _write_repaired_table(
    target: Warehouse, name: str, repair_plan: DataFrame
) -> DataFrame:
    draft = target.draft(
        name, repair_plan, set_aside=F.col("action").isin("orphan", "superseded")
    )
    draft.replace()
    target.append(f"removed_{name}", draft.aside.withColumnRenamed("action", "reason"))
    return draft.rows.union(draft.aside).select(
        F.lit(name).alias("table_name"),
        F.col(id_column(name)).alias("id"),
        "kept_id",
        "action",
    )


def _require_valid_keys(spark: SparkSession, tables: TableSource) -> None:
    orphans, duplicates = run_concurrently(
        spark,
        lambda: audit_foreign_keys(spark, tables).where("orphan_rows > 0").collect(),
        lambda: audit_primary_keys(spark, tables).where("repeated_keys > 0").collect(),
    )
    if orphans or duplicates:
        raise RuntimeError(
            f"The repaired tables fail their audit: {orphans + duplicates}"
        )
