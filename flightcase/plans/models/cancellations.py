"""Predict flight cancellation probability with logistic regression.

Flights with the same date, airline and origin state share the same features. The model is therefore
fitted on these groups, weighted by their counts, so the cost per iteration does not grow with the
number of flights.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightcase.functions.periods import is_holdout_day
from flightcase.operators.sizing import prepare_lookup
from flightcase.operators.stacking import explode_records
from flightcase.plans.reports.grains import compute_daily_new_cases
from flightcase.sources.tables import TableSource, read_table
from flightcase.workspace import materialize

GROUP_KEYS = ["date", "airline_id", "origin_state_id"]

# Feature name -> (grouping columns, window size in days on either side of the date).
RATE_FEATURES = {
    "national_week": ((), 4),
    "national_season": ((), 21),
    "airline_season": (("airline_id",), 21),
    "state_season": (("origin_state_id",), 21),
}
# Pseudo-count that smooths the rates of small airlines and states toward the overall rate.
PRIOR_FLIGHTS = 30


def estimate_cancellation_probabilities(
    training: DataFrame, flights: DataFrame, cases: DataFrame
) -> DataFrame:
    """Add a cancellation ``probability`` to ``flights`` without using their labels."""
    outcomes = training.select(*GROUP_KEYS, "cancelled").unionByName(
        flights.select(*GROUP_KEYS), allowMissingColumns=True
    )
    groups = materialize(
        outcomes.groupBy(*GROUP_KEYS).agg(
            F.count("cancelled").alias("trials"), F.count_if("cancelled").alias("hits")
        )
    )
    num_cancelled, num_flights = (
        groups.agg(F.sum("hits"), F.sum("trials")).fillna(0).first()
    )
    base_rate = (num_cancelled + 0.5) / (num_flights + 1)
    if num_cancelled in (0, num_flights):
        return flights.withColumn("probability", F.lit(base_rate))

    features_df = materialize(_with_features(groups, cases, base_rate))
    features_df = features_df.withColumn("features", array_to_vector("features"))
    weighted_labels = explode_records(
        [
            {"label": F.lit(1.0), "weight": F.col("hits")},
            {"label": F.lit(0.0), "weight": F.col("trials") - F.col("hits")},
        ]
    )
    model = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4).fit(
        features_df.select("features", weighted_labels).where(F.col("weight") > 0)
    )
    probabilities = model.transform(features_df).select(
        *GROUP_KEYS, vector_to_array("probability")[1].alias("probability")
    )
    return flights.join(prepare_lookup(probabilities), GROUP_KEYS)


def predict_cancellations(spark: SparkSession, data: TableSource) -> DataFrame:
    """Train a cancellation model on the schedule and case counts, and score the holdout days."""
    labeled = read_table(spark, data, "fact_flight").where(F.isnotnull("cancelled"))
    scored = estimate_cancellation_probabilities(
        labeled.where(~is_holdout_day()),
        labeled.where(is_holdout_day()),
        read_table(spark, data, "fact_case"),
    )
    return scored.select("flight_id", "cancelled", "probability")


def _with_features(groups: DataFrame, cases: DataFrame, base_rate: float) -> DataFrame:
    lagged_cases = compute_daily_new_cases(cases).select(
        F.date_add("date", 1).alias("date"),
        F.col("state_id").alias("origin_state_id"),
        "new_cases",
    )
    enriched = groups.join(lagged_cases, ["date", "origin_state_id"], "left")
    for name, (keys, days) in RATE_FEATURES.items():
        rates = _surrounding_rate(groups, keys, days, base_rate).withColumnRenamed(
            "rate", name
        )
        enriched = enriched.join(rates, ["date", *keys], "left")
    features = F.array(
        F.log1p(F.greatest("new_cases", F.lit(0))),
        *(_log_odds(F.coalesce(name, F.lit(base_rate))) for name in RATE_FEATURES),
    )
    return enriched.select(*groups.columns, features.alias("features"))


def _surrounding_rate(
    groups: DataFrame, keys: Sequence[str], days: int, prior: float
) -> DataFrame:
    """Compute the smoothed cancellation rate within ``days`` days on either side of each date.

    The date itself is excluded to avoid target leakage, so training and holdout days get their
    features in the same way.
    """
    offsets = [offset for offset in range(-days, days + 1) if offset]
    rate = (F.sum("hits") + prior * PRIOR_FLIGHTS) / (F.sum("trials") + PRIOR_FLIGHTS)
    return (
        groups.groupBy("date", *keys)
        .agg(F.sum("hits").alias("hits"), F.sum("trials").alias("trials"))
        .withColumn("offset", F.explode(F.lit(offsets)))
        .groupBy(F.date_add("date", "offset").alias("date"), *keys)
        .agg(rate.alias("rate"))
    )


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))
