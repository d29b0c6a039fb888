"""Reports on cumulative county case counts, which can have date gaps, decreases and duplicates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightcase.functions.periods import month_of, week_of
from flightcase.operators.series import (
    change_since_last,
    daily_change,
    lag_by_days,
    date_ordered_window,
)
from flightcase.operators.sizing import task_count
from flightcase.plans.reports.grains import (
    county_period_end_totals,
    latest_county_daily_totals,
)
from flightcase.schemas import COUNTY_KEY
from flightcase.sources.tables import TableSource, read_table

TOP_COUNTIES = 3
MIN_STREAK_WEEKS = 3


def county_daily_changes(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute daily new cases and deaths per county, flagging decreases in cumulative counts.

    If the previous calendar day has no record, ``has_previous_day`` is false and the full
    cumulative count is reported as new.
    """
    changes = latest_county_daily_totals(read_table(spark, data, "fact_case")).select(
        *COUNTY_KEY,
        "date",
        lag_by_days("cases", COUNTY_KEY).isNotNull().alias("has_previous_day"),
        daily_change("cases", COUNTY_KEY).alias("new_cases"),
        daily_change("deaths", COUNTY_KEY).alias("new_deaths"),
    )
    has_decreased = F.least("new_cases", "new_deaths") < 0
    return changes.withColumn("is_decrease", F.col("has_previous_day") & has_decreased)


def repair_county_series(spark: SparkSession, data: TableSource) -> DataFrame:
    """Build a gap-filled, non-decreasing daily series from each county's first to last record.

    Non-positive counts are treated as missing, because blanks were stored as 0. A downward
    revision caps all earlier values. Gaps between reports are linearly interpolated and rounded
    down. Days before the first report are 0; days after the last are forward-filled.

    Records are sorted once and missing days are generated afterwards, so no task buffers them.
    """
    cases = read_table(spark, data, "fact_case")
    measures = ("cases", "deaths")
    skipped_days = F.datediff("date", _over_reverse_window("lead(date)")) - 1
    county_days = (
        latest_county_daily_totals(cases)
        .repartition(task_count(spark, cases.count()), *COUNTY_KEY)
        .select(
            *COUNTY_KEY,
            "date",
            F.zeroifnull(skipped_days).alias("skipped_days"),
            *(_surrounding_reports(measure).alias(measure) for measure in measures),
        )
        .withColumn("offset", F.explode(F.sequence("skipped_days", F.lit(0))))
        .withColumns(
            {"date": F.date_sub("date", "offset"), "has_record": F.col("offset") == 0}
        )
    )
    current_totals = {m: _interpolate(F.col(m), F.col("date")) for m in measures}
    previous_totals = {
        m: _interpolate(F.col(m), F.date_sub("date", 1)) for m in measures
    }
    return county_days.select(
        *COUNTY_KEY,
        "date",
        "has_record",
        *(current_totals[m].alias(m) for m in measures),
        *((current_totals[m] - previous_totals[m]).alias(f"new_{m}") for m in measures),
    )


def forward_filled_state_totals(cases: DataFrame) -> DataFrame:
    """Compute state totals from each county's latest report, regardless of its age.

    To avoid expanding every county to daily rows, county changes are summed per state and day.
    Their running sum equals the forward-filled total, so only the state rows need gap filling.
    """
    county_changes = latest_county_daily_totals(cases).withColumns(
        {
            "change": change_since_last("cases", COUNTY_KEY),
            "is_first": F.lag("date").over(date_ordered_window(COUNTY_KEY)).isNull(),
        }
    )
    state_window = date_ordered_window(["state_id"])
    dates = cases.select("date").distinct()
    day_before_next = F.date_sub(F.lead("date").over(state_window), 1)
    state_totals = (
        county_changes.groupBy("state_id", "date")
        .agg(
            F.sum("change").alias("change"),
            F.count("*").alias("reporting"),
            F.count_if("is_first").alias("starting"),
        )
        .withColumns(
            {
                "cases": F.sum("change").over(state_window),
                "started": F.sum("starting").over(state_window),
                "valid_until": F.coalesce(
                    day_before_next, dates.agg(F.max("date")).scalar()
                ),
            }
        )
    )
    day_offsets = F.sequence(F.lit(0), F.datediff("valid_until", "date"))
    is_report_day = F.col("age") == 0
    counties_reporting = F.when(is_report_day, F.col("reporting")).otherwise(0)
    return (
        state_totals.withColumn("age", F.explode(day_offsets))
        .withColumn("date", F.date_add("date", "age"))
        .join(dates, "date", "left_semi")
        .select(
            "state_id",
            "date",
            "cases",
            F.when(is_report_day, F.col("change")).otherwise(0).alias("new_cases"),
            counties_reporting.alias("counties_reporting"),
            (F.col("started") - counties_reporting).alias("counties_carried"),
        )
    )


def state_totals_carried_forward(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute daily state totals and new cases from deduplicated, forward-filled county counts.

    One row per state and date in the table, starting at the state's first record.
    ``counties_carried`` is the number of counties forward-filled from an earlier record.
    """
    return forward_filled_state_totals(read_table(spark, data, "fact_case"))


def monthly_cases_and_deaths(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute new cases, new deaths and deaths per case by state and month.

    A county's change is its last cumulative count of the month minus its latest count from any
    earlier month. ``deaths_per_case`` is null unless cases increased.
    """
    changes = county_period_end_totals(
        read_table(spark, data, "fact_case"), month_of()
    ).withColumns(
        {m: change_since_last(m, COUNTY_KEY, "month") for m in ("cases", "deaths")}
    )
    deaths_per_case = F.when(
        F.col("new_cases") > 0, F.col("new_deaths") / F.col("new_cases")
    )
    return (
        changes.groupBy("state_id", "month")
        .agg(
            F.count("*").alias("counties"),
            F.sum("cases").alias("new_cases"),
            F.sum("deaths").alias("new_deaths"),
        )
        .join(read_table(spark, data, "dim_state"), "state_id")
        .select("state_id", "month", "name", "counties", "new_cases", "new_deaths")
        .withColumn("deaths_per_case", deaths_per_case)
    )


def top_counties_by_week(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the top three counties by new cases for each state and week.

    Weeks start on Monday. Only counties in ``dim_county`` with positive new cases are ranked, and
    ties are broken by ascending id.
    """
    counties = read_table(spark, data, "dim_county").withColumnRenamed(
        "name", "county_name"
    )
    rank_window = Window.partitionBy("state_id", "week_start").orderBy(
        F.desc("new_cases"), "county_id"
    )
    return (
        county_period_end_totals(read_table(spark, data, "fact_case"), week_of())
        .withColumn("new_cases", change_since_last("cases", COUNTY_KEY, "week_start"))
        .where(F.col("new_cases") > 0)
        .join(counties, "county_id")
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= TOP_COUNTIES)
        .select(
            "state_id", "week_start", "place", "county_id", "county_name", "new_cases"
        )
    )


def county_growth_streaks(spark: SparkSession, data: TableSource) -> DataFrame:
    """Find each county's streaks of three or more consecutive weeks of increasing new cases.

    Weekly new cases need records in that week and the previous one, so a gap ends a streak.
    """

    def weekly_change(col_name: str) -> Column:
        return F.col(col_name).cast("bigint") - lag_by_days(
            col_name, COUNTY_KEY, 7, "week_start"
        )

    # Gaps and islands: week_start minus row_number weeks is constant within a streak.
    streak_id = F.date_sub(
        "week_start",
        7 * F.row_number().over(date_ordered_window(COUNTY_KEY, "week_start")),
    )
    return (
        county_period_end_totals(read_table(spark, data, "fact_case"), week_of())
        .withColumn("gain", weekly_change("cases"))
        .withColumn("is_rising", weekly_change("gain") > 0)
        .where("is_rising")
        .withColumn("run", streak_id)
        .groupBy(*COUNTY_KEY, "run")
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            F.count("*").cast("int").alias("weeks"),
            F.sum("gain").alias("cases_gained"),
        )
        .where(F.col("weeks") >= MIN_STREAK_WEEKS)
        .drop("run")
    )


def _over_reverse_window(function_sql: str) -> Column:
    """Apply a window function partitioned by county and ordered by date descending.

    Takes a SQL expression because ``lead`` only supports ``IGNORE NULLS`` in SQL.
    """
    return F.expr(
        f"{function_sql} OVER (PARTITION BY {', '.join(COUNTY_KEY)} ORDER BY date DESC)"
    )


def _surrounding_reports(measure: str) -> Column:
    """Return the dates and repaired values of the nearest reports before and at or after a row."""
    report_exprs = [
        f"if({measure} > 0, {column}, NULL)" for column in ("date", measure)
    ]
    before_date, before_value = (
        _over_reverse_window(f"lead({expr}) IGNORE NULLS") for expr in report_exprs
    )
    after_date, after_value = (
        _over_reverse_window(f"min({expr})") for expr in report_exprs
    )
    return F.struct(
        before_date.alias("before_date"),
        F.least(before_value, after_value).alias("before_value"),
        after_date.alias("after_date"),
        after_value.alias("after_value"),
    )


def _interpolate(bounds: Column, day: Column) -> Column:
    """Linearly interpolate a day's value between two reports, either of which may be missing."""
    delta = (bounds["after_value"] - bounds["before_value"]).cast("bigint")
    elapsed_days = F.datediff(day, bounds["before_date"])
    interval_days = F.datediff(bounds["after_date"], bounds["before_date"])
    increment = F.zeroifnull(
        F.call_function("div", delta * elapsed_days, interval_days)
    )
    return (
        F.when(day == bounds["after_date"], bounds["after_value"])
        .when(bounds["before_date"].isNull(), 0)
        .otherwise(bounds["before_value"] + increment)
        .cast("int")
    )
