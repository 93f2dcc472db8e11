"""Test that road factor fitting shuffles arrays between roads and trips, not one row per leg."""

import numpy as np

from rankroute.learning import edge_weights
from rankroute.plans.scratch import materialize
from tests.compare import assert_rows
from tests.traffic import measure_shuffle


def test_road_factors_match_reference_with_bounded_shuffle(spark):
    rng, tolerance = np.random.default_rng(3), 0.01
    incidence = rng.random((200, 150)) < 0.2
    shares = incidence / incidence.sum(axis=1, keepdims=True)
    n_trips = incidence.sum(axis=0)
    observed = rng.uniform(0.5, 2.5, 200)
    factors = np.ones(150)
    rms_change = 1.0
    while rms_change >= tolerance:
        residuals = np.clip(observed - shares @ factors, -0.5, 0.5)
        updated_factors = (n_trips * factors + residuals @ incidence + 1) / (
            n_trips + 1
        )
        prev_factors = factors
        factors = np.maximum(updated_factors, edge_weights.MIN_FACTOR)
        rms_change = np.sqrt(np.mean((factors - prev_factors) ** 2))
    legs = [
        (trip_id, edge_id, float(observed[trip_id]), float(shares[trip_id, edge_id]))
        for trip_id, edge_id in np.argwhere(incidence).tolist()
    ]
    legs_df = materialize(
        spark.createDataFrame(legs, ["trip_id", "edge_id", "observed", "share"])
    )
    with measure_shuffle(spark) as shuffle_metrics:
        result_df = edge_weights._fit_road_factors(legs_df, tolerance)
    assert_rows(result_df, list(zip(range(150), factors.tolist(), n_trips.tolist())))
    assert 0 < shuffle_metrics.rows < len(legs)
