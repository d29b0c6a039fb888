"""Two-way fixed-effects panel regression of a state's new cases on lagged inbound flights.

The model is ``log(1 + new cases) = effect * log(1 + lagged arrivals) + state + week``. State fixed
effects absorb size and other time-invariant differences; week fixed effects absorb the national
trend. The estimate is not causal: it includes any time-varying confounders within a state.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightcase.functions.flights import was_flown
from flightcase.functions.periods import week_of
from flightcase.operators.series import change_since_last, date_ordered_window
from flightcase.operators.stacking import union_all
from flightcase.plans.reports.grains import latest_county_daily_totals
from flightcase.schemas import COUNTY_KEY
from flightcase.sources.tables import TableSource, read_table
from flightcase.workspace import materialize

LAG_WEEKS = [1, 2, 3, 4]
_Z_95 = NormalDist().inv_cdf(0.975)
# A sum of squares below this is floating-point error and is treated as zero variance.
_VARIANCE_EPSILON = 1e-12


def weekly_panel(flights: DataFrame, cases: DataFrame, states: DataFrame) -> DataFrame:
    """Build a balanced panel of interstate ``arrivals`` and ``new_cases`` per state and week.

    Covers the known states present in both fact tables and the complete weeks that both span. A
    county's new cases are the increase in the running maximum of its cumulative count, so missing
    days and counts that drop and recover do not inflate them.
    """
    date_bounds = [F.min("date").alias("first_day"), F.max("date").alias("last_day")]
    arrivals = (
        flights.where(
            was_flown() & (F.col("origin_state_id") != F.col("destination_state_id"))
        )
        .groupBy(F.col("destination_state_id").alias("state_id"), week_of())
        .agg(F.count("*").alias("arrivals"), *date_bounds)
    )
    new_cases = (
        latest_county_daily_totals(cases)
        .groupBy(*COUNTY_KEY, week_of())
        .agg(F.max("cases").alias("cases"), *date_bounds)
        .withColumn(
            "highest",
            F.max("cases").over(date_ordered_window(COUNTY_KEY, "week_start")),
        )
        .withColumn("new_cases", change_since_last("highest", COUNTY_KEY, "week_start"))
        .groupBy("state_id", "week_start")
        .agg(
            F.greatest(F.sum("new_cases"), F.lit(0)).alias("new_cases"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )
    observed = materialize(union_all([arrivals, new_cases]))
    measures = ("arrivals", "new_cases")
    first_day = F.greatest(
        *(F.min(F.when(F.isnotnull(m), F.col("first_day"))) for m in measures)
    )
    last_day = F.least(
        *(F.max(F.when(F.isnotnull(m), F.col("last_day"))) for m in measures)
    )
    first_week = F.unix_date(week_of(F.date_add(first_day, 6)))
    last_week = F.unix_date(week_of(F.date_sub(last_day, 6)))
    weeks = F.when(first_week <= last_week, F.sequence(first_week, last_week, F.lit(7)))
    return (
        observed.groupBy("state_id")
        .agg(F.least(*map(F.count, measures)).alias("weeks_of_rarer_fact"))
        .where(F.col("weeks_of_rarer_fact") > 0)
        .join(states, "state_id", "left_semi")
        .withColumn("weeks", observed.agg(weeks).scalar())
        .select("state_id", F.explode("weeks").alias("week_start"))
        .withColumn("week_start", F.date_from_unix_date("week_start"))
        .join(observed, ["state_id", "week_start"], "left")
        .groupBy("state_id", "week_start")
        .agg(*(F.zeroifnull(F.sum(measure)).alias(measure) for measure in measures))
    )


def fit_lagged_effects(panel: DataFrame) -> DataFrame:
    """Fit the model to a balanced panel, once for each lag in ``LAG_WEEKS``.

    ``effect`` is an elasticity: the percentage change in new cases after 1% more arrivals, with a
    standard error clustered by state and a 95% confidence interval. ``cases_per_100_arrivals`` is
    the marginal effect at the panel means. All are null if the fixed effects explain all variation
    in arrivals. The interval is a normal approximation and is too narrow with only a few states.
    """
    state_window = date_ordered_window(["state_id"], "week_start")
    lagged_arrivals = F.array(
        *(F.lag("arrivals", lag).over(state_window) for lag in LAG_WEEKS)
    )
    x, y = F.col("x"), F.col("y")
    state_stats = (
        panel.withColumn("by_lag", F.map_from_arrays(F.lit(LAG_WEEKS), lagged_arrivals))
        .select("*", F.explode("by_lag").alias("lag_weeks", "before"))
        .where(F.isnotnull("before"))
        .withColumns({"x": F.log1p("before"), "y": F.log1p("new_cases")})
        .withColumns(_demeaned_columns("state_id"))
        .withColumns(_demeaned_columns("week_start"))
        .groupBy("lag_weeks", "state_id")
        .agg(
            F.sum(x * x).alias("xx"),
            F.sum(x * y).alias("xy"),
            F.count("*").alias("weeks"),
            F.sum("before").alias("arrivals"),
            F.sum("new_cases").alias("new_cases"),
        )
    )
    lag_window = Window.partitionBy("lag_weeks")
    sum_xx = F.sum("xx").over(lag_window)
    effect = F.col("effect")
    se = F.col("standard_error")
    n_states = F.count("*")
    score_variance = F.sum((F.col("xy") - effect * F.col("xx")) ** 2) * F.try_divide(
        n_states, n_states - 1
    )
    cases_per_arrival = (F.sum("new_cases") + F.sum("weeks")) / (
        F.sum("arrivals") + F.sum("weeks")
    )
    return (
        state_stats.withColumn(
            "effect",
            F.when(sum_xx > _VARIANCE_EPSILON, F.sum("xy").over(lag_window) / sum_xx),
        )
        .groupBy("lag_weeks", "effect")
        .agg(
            F.try_divide(F.sqrt(score_variance), F.sum("xx")).alias("standard_error"),
            (100 * effect * cases_per_arrival).alias("cases_per_100_arrivals"),
            n_states.alias("states"),
            F.sum("weeks").alias("observations"),
        )
        .withColumns(
            {"effect_low": effect - _Z_95 * se, "effect_high": effect + _Z_95 * se}
        )
        .orderBy("lag_weeks")
    )


def flight_effect_on_cases(spark: SparkSession, data: TableSource) -> DataFrame:
    """Estimate the lagged effect of air traffic on cases, controlling for state and week."""
    flights, cases, states = (
        read_table(spark, data, name)
        for name in ("fact_flight", "fact_case", "dim_state")
    )
    return fit_lagged_effects(weekly_panel(flights, cases, states))


def _demeaned_columns(group_col: str) -> dict[str, Column]:
    """Return ``x`` and ``y`` demeaned within each lag and ``group_col`` value.

    In a balanced panel, demeaning by state and then by week removes both fixed effects.
    """
    group_window = Window.partitionBy("lag_weeks", group_col)
    return {name: F.col(name) - F.avg(name).over(group_window) for name in ("x", "y")}
