"""Data quality checks to run on a delivery before it is loaded."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightcase.functions.aggregates import arg_max, total
from flightcase.functions.csv_dialect import field_count, strip_carriage_return
from flightcase.functions.fields import parse_date, parse_integer, is_date
from flightcase.functions.periods import month_of
from flightcase.functions.text import is_blank, match_key, text, null_if_blank
from flightcase.operators.lookup import look_up, match_counts
from flightcase.operators.stacking import explode_records, union_all
from flightcase.plans.loading.rules import (
    CASE_RULES,
    FLIGHT_RULES,
    Rule,
    max_length_rule,
    well_formed,
)
from flightcase.schemas import (
    CASE_FIELDS,
    CODE_LISTS,
    FLIGHT_FIELDS,
    FLIGHT_ROLES,
    LOOKUP_FIELDS,
    STATES,
)
from flightcase.sources.tables import TableSource, read_table

# Parquet can store longer strings, but they would not fit a typical relational VARCHAR column.
MAX_TEXT_LENGTH = 255


def _length_rules(*fields: str) -> tuple[Rule, ...]:
    return tuple(max_length_rule(field, MAX_TEXT_LENGTH) for field in fields)


COLUMN_RULES = {
    "raw_flights": FLIGHT_RULES + _length_rules("origin_city_name", "dest_city_name"),
    "raw_cases": CASE_RULES + _length_rules("county"),
} | {code_list.staged_table: _length_rules(*LOOKUP_FIELDS) for code_list in CODE_LISTS}

FIELDS_BY_FOLDER = {
    "lookups/": LOOKUP_FIELDS,
    "flights/": FLIGHT_FIELDS,
    "cases/": CASE_FIELDS,
}


def audit_drop_files(spark: SparkSession, data: TableSource) -> DataFrame:
    """Count each delivered file's empty, short, complete and long lines, excluding the header.

    A complete line has the field count expected for its folder. Header-only files and files in
    subfolders are also reported.
    """
    expected_fields = F.coalesce(
        *(
            F.when(F.col("file_path").startswith(folder), len(fields))
            for folder, fields in FIELDS_BY_FOLDER.items()
        )
    )
    line = strip_carriage_return(F.col("line_text"))
    field_count_diff = F.when(line != "", field_count(line) - F.col("expected_fields"))
    line_checks = {
        "empty_lines": lambda diff: diff.isNull(),
        "short_lines": lambda diff: diff < 0,
        "complete_lines": lambda diff: diff == 0,
        "long_lines": lambda diff: diff > 0,
    }
    # Count all lines and then subtract the header, to avoid a separate pass to find it.
    header_diff = F.min_by("surplus", "line_id")
    counts = [
        (
            F.count_if(check(F.col("surplus")))
            - F.when(check(header_diff), 1).otherwise(0)
        ).alias(name)
        for name, check in line_checks.items()
    ]
    return (
        read_table(spark, data, "drop_lines")
        .withColumn("expected_fields", expected_fields)
        .where(F.isnotnull("expected_fields"))
        .withColumn("surplus", field_count_diff)
        .groupBy("file_path", "expected_fields")
        .agg(*counts)
    )


def audit_columns(spark: SparkSession, data: TableSource) -> DataFrame:
    """Count missing, unparseable and over-long values per column rule, in one scan per table.

    Returns one row per rule in ``COLUMN_RULES``, including rules with no violations. A line may
    violate several rules.
    """

    def count_violations(table: str) -> DataFrame:
        rules = COLUMN_RULES[table]
        counts = F.array(*(F.count_if(rule.is_broken()) for rule in rules))
        rule_results = explode_records(
            {
                "table_name": F.lit(table),
                "column_name": F.lit(rule.field),
                "rule": F.lit(rule.name),
                "violations": F.col("counts")[index],
            }
            for index, rule in enumerate(rules)
        )
        return (
            read_table(spark, data, table)
            .agg(counts.alias("counts"))
            .select(rule_results)
        )

    return union_all(map(count_violations, COLUMN_RULES))


def unmatched_keys(spark: SparkSession, data: TableSource) -> DataFrame:
    """List codes and state names missing from the code lists, with the number of affected lines.

    Returns one row per field (``role``) and exact spelling. Malformed lines are included.
    ``first_line_id`` identifies an example line.
    """
    return (
        _fact_values(spark, data)
        .join(_code_list_values(spark, data), ["key_kind", "key"], "left_anti")
        .select("role", "value", "line_count", "first_line_id")
    )


def repeated_lookup_codes(spark: SparkSession, data: TableSource) -> DataFrame:
    """Find duplicate codes and state names, the line a strict load picks, and their usage counts.

    Returns one row per duplicate key in the code lists. ``uses`` counts the fact fields that
    reference the key, each of which would fan out to ``copies`` rows in a bulk load.
    """
    usage_counts = (
        _fact_values(spark, data)
        .groupBy("key_kind", "key")
        .agg(F.sum("line_count").alias("uses"))
    )
    return (
        _code_list_values(spark, data)
        .groupBy("key_kind", "key")
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.min_by("value", "line_no").alias("value"),
            F.count("*").alias("copies"),
        )
        .where(F.col("copies") > 1)
        .join(usage_counts, ["key_kind", "key"], "left")
        .drop("key")
        .fillna(0, "uses")
    )


def county_identity_conflicts(spark: SparkSession, data: TableSource) -> DataFrame:
    """Find county names for which a load would merge multiple spellings, states or FIPS codes.

    The warehouse keys counties by name alone and drops their codes, so these conflicts cannot be
    detected after loading. Blank values are not counted.
    """
    return (
        read_table(spark, data, "raw_cases")
        .where(~is_blank("county"))
        .groupBy("county", "state", "fips")
        .agg(F.min("line_id").alias("line_id"), F.count("*").alias("lines"))
        .groupBy(match_key("county").alias("key"))
        .agg(
            F.min("line_id").alias("first_line_id"),
            F.min_by("county", "line_id").alias("name"),
            F.sum("lines").alias("line_count"),
            F.count_distinct("county").alias("spellings"),
            F.count_distinct(F.when(~is_blank("state"), match_key("state"))).alias(
                "states"
            ),
            F.count_distinct(null_if_blank("fips")).alias("fips_codes"),
        )
        .where(F.greatest("spellings", "states", "fips_codes") > 1)
        .drop("key")
    )


def compare_load_profiles(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compare monthly flights, miles and air time under the bulk and strict load profiles.

    Neither load is run. Lines are aggregated by month and code combination, and each total is
    weighted by the number of rows that one of its lines would produce.
    """
    air_time = parse_integer("air_time")
    totals = (
        well_formed(read_table(spark, data, "raw_flights"), FLIGHT_RULES)
        .groupBy(
            month_of(parse_date("fl_date")), *(role.field for role in FLIGHT_ROLES)
        )
        .agg(
            F.count("*").alias("lines"),
            total(parse_integer("distance")).alias("miles"),
            total(air_time).alias("minutes"),
            F.count(air_time).alias("timed"),
        )
    )
    matches = {
        code_list: match_counts(read_table(spark, data, code_list.staged_table), "code")
        for code_list in CODE_LISTS
    }
    bulk_weight = F.lit(1)
    for role in FLIGHT_ROLES:
        totals = look_up(
            totals, role.field, matches[role.code_list], f"{role.field}_rows", "left"
        )
        bulk_weight *= F.zeroifnull(f"{role.field}_rows")
    strict_weight = F.least(bulk_weight, F.lit(1))

    def weighted_sum(weight: Column, measure: str) -> Column:
        return F.sum(weight * F.col(measure))

    bulk_airtime = F.try_divide(
        weighted_sum(bulk_weight, "minutes"), weighted_sum(bulk_weight, "lines")
    )
    strict_airtime = F.try_divide(
        weighted_sum(strict_weight, "minutes"), weighted_sum(strict_weight, "timed")
    )
    return totals.groupBy("month").agg(
        F.sum("lines").alias("line_count"),
        weighted_sum(bulk_weight, "lines").alias("bulk_flights"),
        weighted_sum(strict_weight, "lines").alias("strict_flights"),
        weighted_sum(bulk_weight, "miles").alias("bulk_miles"),
        weighted_sum(strict_weight, "miles").alias("strict_miles"),
        bulk_airtime.alias("bulk_average_airtime"),
        strict_airtime.alias("strict_average_airtime"),
    )


def late_lines_by_file(spark: SparkSession, data: TableSource) -> DataFrame:
    """Report late-arriving data per file, to show which closed months it would change.

    A file's ``month`` is the one with the most lines. ``late_lines`` counts lines dated before
    that month, the oldest by ``max_days_late`` days. Lines without a valid date are ignored.
    """

    def count_lines_per_day(source: str, field: str) -> DataFrame:
        counts = (
            read_table(spark, data, f"raw_{source}").groupBy("file_name", field).count()
        )
        date = F.when(is_date(field), parse_date(field)).alias("date")
        return counts.select(F.lit(source).alias("source"), "file_name", date, "count")

    file_keys = ("source", "file_name")
    days_late = F.datediff("main_month", "date")
    return (
        union_all(
            [
                count_lines_per_day("flights", "fl_date"),
                count_lines_per_day("cases", "date"),
            ]
        )
        .where(F.isnotnull("date"))
        .withColumn("month", month_of())
        .withColumn(
            "lines", F.sum("count").over(Window.partitionBy(*file_keys, "month"))
        )
        .withColumn(
            "main_month", arg_max("month", "lines").over(Window.partitionBy(*file_keys))
        )
        .groupBy(*file_keys, "main_month")
        .agg(
            F.sum("count").alias("dated_lines"),
            total(F.when(days_late > 0, F.col("count"))).alias("late_lines"),
            F.greatest(F.max(days_late), F.lit(0)).alias("max_days_late"),
        )
        .withColumnRenamed("main_month", "month")
    )


def _fact_values(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the distinct raw fact values per role, so only these are normalised and joined."""
    flight_roles = {role.field: f"{role.code_list.name}_code" for role in FLIGHT_ROLES}

    def count_references(table: str, key_kinds: dict[str, str]) -> DataFrame:
        values = explode_records(
            {"role": F.lit(field), "key_kind": F.lit(kind), "value": text(field)}
            for field, kind in key_kinds.items()
        )
        return (
            read_table(spark, data, table)
            .groupBy(*key_kinds)
            .agg(F.count("*").alias("lines"), F.min("line_id").alias("line_id"))
            .select("lines", "line_id", values)
        )

    return (
        union_all(
            [
                count_references("raw_flights", flight_roles),
                count_references("raw_cases", {"state": "state_name"}),
            ]
        )
        .groupBy("role", "key_kind", "value")
        .agg(
            F.sum("lines").alias("line_count"), F.min("line_id").alias("first_line_id")
        )
        .withColumn("key", match_key("value"))
    )


def _code_list_values(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return every code and state name in the code lists, with its normalised join key."""
    key_sources = [
        (f"{code_list.name}_code", code_list, "code") for code_list in CODE_LISTS
    ]
    return union_all(
        read_table(spark, data, code_list.staged_table).select(
            F.lit(key_kind).alias("key_kind"), "line_no", text(column).alias("value")
        )
        for key_kind, code_list, column in [
            *key_sources,
            ("state_name", STATES, "description"),
        ]
    ).withColumn("key", match_key("value"))
