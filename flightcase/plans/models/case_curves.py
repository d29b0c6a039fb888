"""Forecast and cluster county-level cumulative case curves."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcase.functions.periods import month_of, distinct_months
from flightcase.operators.medians import exact_medians
from flightcase.operators.series import lag_by_days, date_ordered_window
from flightcase.operators.sizing import prepare_lookup
from flightcase.plans.reports.grains import latest_county_daily_totals
from flightcase.schemas import COUNTY_KEY
from flightcase.sources.tables import TableSource, read_table
from flightcase.workspace import materialize

HORIZON_DAYS = 7
# The trend is rising or falling if the weekly gain changes by more than this factor week over week.
TREND_FACTOR = 1.15
MIN_EXAMPLES = 20

NUM_CLUSTERS = 3
MIN_PEAK_CASES = 100
_CLUSTERING_ATTEMPTS = 20


def forecast_last_week(cases: DataFrame) -> DataFrame:
    """Forecast the table's last seven days using only earlier data.

    Each county's growth over the previous week is extrapolated and scaled by a percentage. That
    percentage is estimated per forecast horizon and trend as the median over all counties' earlier
    weeks. Those weeks end on the cutoff's weekday, so it also captures weekly reporting seasonality.
    """
    cutoff_str = cases.agg(
        F.date_sub(F.max("date"), HORIZON_DAYS).cast("string")
    ).first()[0]
    cutoff = F.lit(cutoff_str).cast("date")
    days_ahead = F.col("day") + 1
    horizons = (
        materialize(_build_weekly_examples(cases, cutoff))
        .select("*", F.posexplode("next_week").alias("day", "actual_cases"))
        .withColumn("at_same_pace", F.col("gain") * days_ahead / HORIZON_DAYS)
    )
    percent = F.rint(
        100 * F.try_divide(F.col("actual_cases") - F.col("level"), "at_same_pace")
    )
    training = horizons.where(F.col("week_end") < cutoff).withColumn("percent", percent)
    growth_factors = (
        exact_medians(
            training.where(F.isnotnull("percent")), ["day", "trend"], "percent"
        )
        .where(F.col("size") >= MIN_EXAMPLES)
        .select("day", "trend", (F.col("median") / 100).alias("pace"))
    )
    forecast = F.col("level") + F.col("at_same_pace") * F.coalesce("pace", F.lit(1.0))
    return (
        horizons.where(F.col("week_end") == cutoff)
        .join(prepare_lookup(growth_factors), ["day", "trend"], "left")
        .select(
            *COUNTY_KEY,
            F.date_add("week_end", days_ahead).alias("date"),
            "last_cases",
            "actual_cases",
            F.greatest(forecast, F.lit(0.0)).alias("forecast_cases"),
        )
    )


def forecast_county_cases(spark: SparkSession, data: TableSource) -> DataFrame:
    """Forecast each county's cumulative cases one to seven days ahead, alongside the actuals."""
    return forecast_last_week(read_table(spark, data, "fact_case"))


def county_curves(cases: DataFrame) -> DataFrame:
    """Return each county's ``curve``: the share of its ``peak_cases`` reached by each month.

    Counties that never reached ``MIN_PEAK_CASES`` are excluded.
    """

    def share_of_peak(month: Column) -> Column:
        maxima_to_date = F.filter(
            "highs", lambda monthly_max: monthly_max["month"] <= month
        )
        return F.zeroifnull(F.array_max(maxima_to_date["cases"])) / F.col("peak_cases")

    return (
        cases.groupBy(*COUNTY_KEY, month_of())
        .agg(F.max("cases").alias("cases"))
        .groupBy(*COUNTY_KEY)
        .agg(
            F.max("cases").alias("peak_cases"),
            F.collect_list(F.struct("month", "cases")).alias("highs"),
        )
        .where(F.col("peak_cases") >= MIN_PEAK_CASES)
        .withColumn("months", distinct_months(cases))
        .select(
            *COUNTY_KEY,
            "peak_cases",
            F.transform("months", share_of_peak).alias("curve"),
        )
    )


def cluster_county_curves(spark: SparkSession, data: TableSource) -> DataFrame:
    """Group counties into three clusters by outbreak timing, using k-means on their curves.

    Counties that never reached 100 cases are excluded. ``squared_distance`` is the squared
    Euclidean distance from a county's curve to its cluster centroid.
    """
    curves = materialize(county_curves(read_table(spark, data, "fact_case")))
    clustered = _with_clusters(curves.withColumn("features", array_to_vector("curve")))
    centroids = clustered.groupBy("cluster").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean_curve")
    )
    squared_diffs = F.zip_with(
        "curve", "mean_curve", lambda value, mean: (value - mean) ** 2
    )
    squared_distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    return clustered.join(prepare_lookup(centroids), "cluster").select(
        *COUNTY_KEY, "peak_cases", "cluster", squared_distance.alias("squared_distance")
    )


def _build_weekly_examples(cases: DataFrame, cutoff: Column) -> DataFrame:
    """Build features and next-week counts for each county-week with a record on its last day.

    ``level`` is the week's maximum, because a cumulative count may drop to 0 for a day.
    """
    days_to_week_end = F.pmod(F.datediff(cutoff, "date"), F.lit(HORIZON_DAYS))
    daily_counts = F.array(
        *(
            F.max(F.when(days_to_week_end == offset, F.col("cases")))
            for offset in reversed(range(HORIZON_DAYS))
        )
    )
    nonzero_cases = F.nullif(F.col("cases"), F.lit(0))
    weeks = (
        latest_county_daily_totals(cases)
        .groupBy(*COUNTY_KEY, F.date_add("date", days_to_week_end).alias("week_end"))
        .agg(
            daily_counts.alias("counts"),
            F.max("cases").cast("double").alias("level"),
            (HORIZON_DAYS * F.regr_slope(nonzero_cases, -days_to_week_end)).alias(
                "gain_within"
            ),
        )
    )

    def lag_one_week(column: str) -> Column:
        return lag_by_days(column, COUNTY_KEY, HORIZON_DAYS, "week_end")

    gain = F.coalesce(F.col("level") - lag_one_week("level"), "gain_within")
    trend = (
        F.when(F.col("gain") > lag_one_week("gain") * TREND_FACTOR, "rising")
        .when(F.col("gain") * TREND_FACTOR < lag_one_week("gain"), "falling")
        .otherwise("steady")
    )
    window = date_ordered_window(COUNTY_KEY, "week_end")
    has_next_week = F.lead("week_end").over(window) == F.date_add(
        "week_end", HORIZON_DAYS
    )
    null_counts = F.array_repeat(F.lit(None).cast("int"), HORIZON_DAYS)
    next_week = F.when(has_next_week, F.lead("counts").over(window)).otherwise(
        null_counts
    )
    return (
        weeks.withColumn("gain", F.greatest(gain, F.lit(0.0)))
        .select(
            *COUNTY_KEY,
            "week_end",
            F.element_at("counts", -1).alias("last_cases"),
            "level",
            "gain",
            trend.alias("trend"),
            next_week.alias("next_week"),
        )
        .where(F.isnotnull("last_cases"))
    )


def _with_clusters(curves: DataFrame) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed in the rare case of an empty cluster."""
    num_clusters = curves.select("curve").distinct().limit(NUM_CLUSTERS).count()
    if num_clusters < 2:
        return curves.withColumn("cluster", F.lit(0))
    kmeans = KMeans(k=num_clusters, tol=0.0, maxIter=200, predictionCol="cluster")
    for seed in range(_CLUSTERING_ATTEMPTS):
        model = kmeans.setSeed(seed).fit(curves)
        if all(model.summary.clusterSizes):
            return model.transform(curves)
    raise RuntimeError(
        f"k-means left a cluster empty in all {_CLUSTERING_ATTEMPTS} attempts."
    )
