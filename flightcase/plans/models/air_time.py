"""Air time regression and imputation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcase.functions.aggregates import has_multiple_values
from flightcase.functions.flights import was_flown, has_valid_air_time
from flightcase.functions.periods import is_holdout_day
from flightcase.operators.medians import exact_medians
from flightcase.operators.sizing import prepare_lookup
from flightcase.schemas import ROUTE_KEY
from flightcase.sources.tables import TableSource, read_table

# Weight of the global regression in the blend, as an equivalent number of flights on the route.
REGRESSION_WEIGHT = 3
MIN_AIR_TIME = 1.0


def estimate_air_time(training: DataFrame, flights: DataFrame) -> DataFrame:
    """Add ``predicted_air_time`` to the flights; null only if there are no training rows.

    The route median captures winds and detours and is robust to outliers. It is blended with a
    global linear regression on distance, which dominates for sparse and unseen routes.
    """
    route_keys = [*ROUTE_KEY, "distance"]
    slope = F.zeroifnull(
        F.when(has_multiple_values("distance"), F.regr_slope("air_time", "distance"))
    )
    intercept = F.avg("air_time") - slope * F.avg("distance")
    coefs = training.agg(
        F.struct(intercept.alias("intercept"), slope.alias("slope"))
    ).scalar()
    baseline = coefs["intercept"] + coefs["slope"] * F.col("distance")
    sample_size = F.zeroifnull("size")
    blend = (sample_size * F.zeroifnull("median") + REGRESSION_WEIGHT * baseline) / (
        sample_size + REGRESSION_WEIGHT
    )
    estimate = F.when(F.isnotnull("blend"), F.greatest("blend", F.lit(MIN_AIR_TIME)))
    return (
        flights.join(
            prepare_lookup(exact_medians(training, route_keys, "air_time")),
            route_keys,
            "left",
        )
        .withColumn("blend", blend)
        .select(*flights.columns, estimate.alias("predicted_air_time"))
    )


def impute_air_time(spark: SparkSession, data: TableSource) -> DataFrame:
    """Impute missing air times for flown flights, and score holdout days for validation.

    ``role`` is ``missing`` or ``holdout``; all other flown flights with a distance train the model.
    """
    role = F.when(F.zeroifnull("air_time") <= 0, "missing").when(
        is_holdout_day(), "holdout"
    )
    flights = (
        read_table(spark, data, "fact_flight")
        .where(was_flown() & (F.col("distance") > 0))
        .withColumn("role", role)
    )
    training = flights.where(F.isnull("role"))
    to_score = flights.where(F.isnotnull("role"))
    return estimate_air_time(training, to_score).select(
        "flight_id", "role", "predicted_air_time"
    )


def fit_air_time_by_distance(spark: SparkSession, data: TableSource) -> DataFrame:
    """Fit a linear regression of air time on distance per airline; undefined statistics are null.

    Uses all flown flights with a positive air time and distance, including outliers.
    """
    regr_cols = ("air_time", "distance")
    can_fit = has_multiple_values("distance")
    return (
        read_table(spark, data, "fact_flight")
        .where(has_valid_air_time() & (F.col("distance") > 0))
        .groupBy("airline_id")
        .agg(
            F.count("*").alias("flights"),
            F.when(can_fit, F.regr_intercept(*regr_cols)).alias("intercept"),
            F.when(can_fit, F.regr_slope(*regr_cols)).alias("minutes_per_mile"),
            F.when(
                can_fit & has_multiple_values("air_time"), F.regr_r2(*regr_cols)
            ).alias("r_squared"),
        )
    )
