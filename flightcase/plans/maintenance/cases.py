"""Append and upsert case records, and incrementally refresh the persisted new-cases report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcase.functions.periods import month_of
from flightcase.operators.numbering import get_max_id, unique_id
from flightcase.operators.series import daily_change
from flightcase.operators.stacking import union_all
from flightcase.operators.versions import upsert
from flightcase.plans.loading.cases import (
    draft_cases,
    rejected_cases,
    usable_cases,
    with_county_id,
)
from flightcase.plans.loading.profiles import STRICT
from flightcase.plans.maintenance.dimensions import add_counties
from flightcase.plans.reports.grains import STATE_DAY, sum_state_cases
from flightcase.schemas import CASE_KEY
from flightcase.session import run_concurrently
from flightcase.sources.tables import Table, TableSource, read_table
from flightcase.sources.warehouse import Warehouse
from flightcase.workspace import create_work_folder


def append_cases(
    warehouse: Warehouse, raw_cases: DataFrame, states: DataFrame, label: str = ""
) -> None:
    """Add new counties, then append valid rows to ``fact_case`` and quarantine the rest.

    New ids are greater than all existing ids and follow input order. Pass a ``label`` that
    identifies the delivery to make reruns idempotent.
    """
    if label in warehouse.table("fact_case").labels():
        return
    counties, max_id = run_concurrently(
        warehouse.spark,
        lambda: add_counties(warehouse, usable_cases(raw_cases, states)),
        lambda: get_max_id(warehouse.read("fact_case"), "record_id"),
    )
    draft, rejected = draft_cases(
        warehouse, raw_cases, states, counties, STRICT, after=max_id
    )
    warehouse.append("rejected_cases", rejected, label)
    draft.append(label)


def merge_cases(
    warehouse: Warehouse,
    raw_cases: DataFrame,
    states: DataFrame,
    all_months: bool = True,
) -> DataFrame:
    """Upsert cases to one record per county and day, and return the records with their ``action``.

    Each key keeps its latest incoming row, falling back to its latest existing record. New counties
    are added first. Both sides go through a single aggregation, so duplicate keys are combined
    map-side before the shuffle. If ``all_months`` is false, only months present in the input are
    rewritten and returned, and existing duplicates in other months remain.
    """
    table = warehouse.table("fact_case")
    valid_cases = usable_cases(raw_cases, states)
    affected_folders, counties, max_id, _ = run_concurrently(
        warehouse.spark,
        lambda: table.folders() if all_months else table.folders_for(raw_cases),
        lambda: add_counties(warehouse, valid_cases),
        lambda: get_max_id(table.read(), "record_id"),
        lambda: warehouse.append_missing(
            "rejected_cases", rejected_cases(raw_cases, states)
        ),
    )
    measures = ("cases", "deaths")
    before = F.struct(
        *(F.max_by(column, "record_id").alias(column) for column in measures)
    )
    incoming = F.struct(
        *(F.max_by(column, "line_id").alias(column) for column in measures)
    )
    after = F.when(F.max("line_id").isNull(), before).otherwise(incoming)
    action = (
        F.when(F.col("record_id").isNull(), "inserted")
        .when(F.col("after") == F.col("before"), "unchanged")
        .otherwise("updated")
    )
    merged = (
        union_all(
            [
                table.read_folders(affected_folders),
                with_county_id(valid_cases, counties),
            ]
        )
        .groupBy(*CASE_KEY)
        .agg(
            F.max("record_id").alias("record_id"),
            before.alias("before"),
            after.alias("after"),
        )
        .select(
            F.coalesce("record_id", unique_id(max_id)).alias("record_id"),
            *CASE_KEY,
            "after.*",
            action.alias("action"),
        )
    )
    draft = warehouse.draft("fact_case", merged)
    table.commit(
        [*sorted(set(table.folders()) - set(affected_folders)), *draft.folders]
    )
    return draft.rows


class NewCasesReport:
    """Persisted total and new cases per state and day; ``status`` is the last update's effect."""

    def __init__(self, spark: SparkSession, location: str):
        schema = (
            "date date, state_id bigint, cases bigint, new_cases bigint, status string"
        )
        self._table = Table(spark, location, schema)

    def read(self) -> DataFrame:
        """Return the persisted report."""
        return self._table.read()

    def rebuild(self, cases: DataFrame, states: DataFrame) -> None:
        """Recompute the report from all case records and reset the applied-delivery history."""
        report = (
            sum_state_cases(cases)
            .join(states, "state_id", "left_semi")
            .withColumn("new_cases", daily_change("cases", ["state_id"]))
            .withColumn("status", F.lit("added"))
        )
        self._table.draft(report).start_over()

    def apply(self, raw_cases: DataFrame, states: DataFrame, delivery: str) -> None:
        """Apply new rows without rescanning the fact table. Idempotent per ``delivery`` name."""
        if not delivery:
            raise ValueError(
                "A delivery needs a name, so that it is not counted twice."
            )
        report = self.read().withColumn("status", F.lit("same"))
        changes = _recompute_affected_days(
            report, sum_state_cases(usable_cases(raw_cases, states))
        )
        self._table.replace(upsert(report, changes, STATE_DAY), label=delivery)


def append_case_delivery(spark: SparkSession, data: TableSource) -> DataFrame:
    """Append the staged cases to a copy of the warehouse and return monthly row counts.

    Rows are not deduplicated. ``rows_of_new_counties`` counts rows that reference a new county.
    """
    warehouse = Warehouse.copy_of(spark, data, ["dim_county", "fact_case"])
    is_added = F.col("record_id") > get_max_id(warehouse.read("fact_case"), "record_id")
    is_new_county = F.col("county_id") > get_max_id(
        warehouse.read("dim_county"), "county_id"
    )
    raw_cases = read_table(spark, data, "raw_cases")
    append_cases(warehouse, raw_cases, read_table(spark, data, "dim_state"))
    return (
        warehouse.read("fact_case")
        .groupBy(month_of())
        .agg(
            F.count_if(~is_added).alias("rows_before"),
            F.count_if(is_added).alias("rows_added"),
            F.count_if(is_added & is_new_county).alias("rows_of_new_counties"),
        )
    )


def merge_case_corrections(spark: SparkSession, data: TableSource) -> DataFrame:
    """Upsert the staged cases into a copy of ``fact_case``, keeping one row per county and day."""
    warehouse = Warehouse.copy_of(spark, data, ["dim_county", "fact_case"])
    raw_cases = read_table(spark, data, "raw_cases")
    merged = merge_cases(warehouse, raw_cases, read_table(spark, data, "dim_state"))
    return merged.select(*CASE_KEY, "cases", "deaths", "action")


def refresh_new_cases_report(spark: SparkSession, data: TableSource) -> DataFrame:
    """Build the new-cases report, then refresh only the days affected by the staged cases.

    The result equals a full recomputation. ``status`` is ``added``, ``changed`` or ``same``.
    """
    states = read_table(spark, data, "dim_state")
    report = NewCasesReport(spark, create_work_folder(spark, "new-cases"))
    report.rebuild(read_table(spark, data, "fact_case"), states)
    report.apply(read_table(spark, data, "raw_cases"), states, delivery="raw_cases")
    return report.read()


def _recompute_affected_days(report: DataFrame, increments: DataFrame) -> DataFrame:
    """Recompute each incremented day and the next; the previous day is read only for the lag."""
    offset = F.col("offset")
    adjacent_days = (
        increments.withColumn("offset", F.explode(F.lit([-1, 0, 1])))
        .groupBy(F.date_add("date", offset).alias("date"), "state_id")
        .agg(
            F.sum(F.when(offset == 0, F.col("cases"))).alias("added"),
            F.bool_or(offset >= 0).alias("is_touched"),
        )
    )
    existing = report.select(*STATE_DAY, F.struct("cases", "new_cases").alias("old"))
    status = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("old") == F.struct("cases", "new_cases"), "same")
        .otherwise("changed")
    )
    return (
        adjacent_days.join(existing, STATE_DAY, "left")
        .where(F.isnotnull("added") | F.isnotnull("old"))
        .withColumn("cases", F.zeroifnull("old.cases") + F.zeroifnull("added"))
        .withColumn("new_cases", daily_change("cases", ["state_id"]))
        .where("is_touched")
        .select(*STATE_DAY, "cases", "new_cases", status.alias("status"))
    )
