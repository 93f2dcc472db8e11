"""Travel time model trained on ``trips (trip_id, started_at, duration_s)`` and their steps."""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankroute.functions.clock import utc_hour_of_day, is_utc_weekend
from rankroute.operators.graph import non_negative_edges
from rankroute.operators.trips import route_totals
from rankroute.plans.scratch import cleanup_scratch, materialize, store_with_metrics

# Sentinel: a weight of this many seconds or more marks a blocked road, not a travel time.
BLOCKED_WEIGHT = 1_000_000_000

REGULARIZATION = 0.003
# The second fit clips labels to within this distance of the first prediction, in log seconds.
OUTLIER_DISTANCE = 0.4
# Predictions are clipped to between one second and about 2^63 seconds.
MAX_LOG_SECONDS = 43

N_TIME_SLOTS = 48


def time_slot(timestamp_expr: str) -> str:
    """Return SQL for the time slot: the UTC hour, plus 24 on weekends, or -1 if null."""
    return f"coalesce({utc_hour_of_day(timestamp_expr)} + if({is_utc_weekend(timestamp_expr)}, 24, 0), -1)"


def filter_timed_edges(edges: DataFrame) -> DataFrame:
    """Return edges with a valid travel time, excluding unknown weights and blocked roads."""
    return non_negative_edges(edges).filter(f"weight < {BLOCKED_WEIGHT}")


def median_edge_weight(edges: DataFrame) -> int:
    """Return the median edge travel time, used to impute missing weights."""
    return (
        filter_timed_edges(edges).agg(F.percentile_approx("weight", 0.5)).first()[0]
        or 1
    )


@cleanup_scratch
def build_trip_features(
    edges: DataFrame, steps: DataFrame, trips: DataFrame
) -> DataFrame:
    """Return ``(trip_id, duration_s, free_flow_s, n_legs, slot)`` for each distinct trip."""
    routes = route_totals(filter_timed_edges(edges), steps).selectExpr(
        "trip_id",
        "n_legs",
        f"known_cost + n_broken * {median_edge_weight(edges)} AS free_flow_s",
    )
    trip_times = trips.selectExpr(
        "trip_id", "duration_s", f"{time_slot('started_at')} AS slot"
    )
    return materialize(trip_times.distinct().join(routes, "trip_id", "left"))


@dataclass(frozen=True)
class TripTimeModel:
    """A ridge regression of log duration on route features and the departure time slot."""

    regression: LinearRegressionModel | None

    @classmethod
    def fit(cls, features: DataFrame) -> "TripTimeModel":
        """Fit the model on the rows from ``build_trip_features`` that have a positive duration.

        The model is then refitted with labels clipped around the initial predictions. This limits
        the impact of outliers, such as trips whose timer was left running.
        """
        examples, metrics = store_with_metrics(
            features.filter("duration_s > 0"), n="count(*)"
        )
        if not metrics["n"]:
            return cls(None)
        examples = _vectorize(examples).withColumn("label", F.ln("duration_s"))
        estimator = LinearRegression(regParam=REGULARIZATION, solver="normal")
        clipped_label = (
            f"greatest(least(label, prediction + {OUTLIER_DISTANCE}),"
            f" prediction - {OUTLIER_DISTANCE}) AS label"
        )
        initial_predictions = estimator.fit(examples).transform(examples)
        return cls(
            estimator.fit(initial_predictions.selectExpr("features", clipped_label))
        )

    def predict(self, features: DataFrame) -> DataFrame:
        """Return ``(trip_id, duration_s, predicted_s)``, using free-flow time if untrained."""
        if self.regression:
            scored = self.regression.transform(_vectorize(features))
        else:
            scored = features.withColumn("prediction", F.ln("free_flow_s"))
        seconds = f"exp(least(greatest(prediction, 0), {MAX_LOG_SECONDS}))"
        return scored.selectExpr("trip_id", "duration_s", f"{seconds} AS predicted_s")


def _vectorize(features: DataFrame) -> DataFrame:
    route_terms = [
        "log1p(free_flow_s)",
        "pow(log1p(free_flow_s), 2)",
        "ln(n_legs)",
        "1 / n_legs",
        "1",
    ]
    terms = [f"if(n_legs IS NULL, 0D, {term})" for term in route_terms]
    terms += [f"double(slot = {slot})" for slot in range(N_TIME_SLOTS)]
    return features.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(terms)})"))
    )
