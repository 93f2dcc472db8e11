"""Test model accuracy on held-out data and check for leakage into training."""

import math
import random
from collections import Counter, defaultdict
from itertools import islice, pairwise
from statistics import median

import pytest

from rankroute.learning.edge_weights import learn_edge_weights
from rankroute.learning.links import LinkHistory
from rankroute.operators.graph import valid_edges
from rankroute.queries import models
from rankroute.queries.inputs import link_edges, pages
from rankroute.sources.tables import read_table
from tests import brute_force
from tests.compare import assert_rows, collect_rows
from tests.odd_tables import EDGE_CASE_ROWS, timestamp_at, load, write_edge_case_tables

ROUTE_TABLES = ("road_edges", "trip_steps")
WEIGHT_COLUMNS = ("learned_weight", "weight")


def spam_auc(rows) -> float:
    spam_scores = [score for _, label, held_out, score in rows if held_out and label]
    non_spam_scores = [
        score for _, label, held_out, score in rows if held_out and label is False
    ]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in spam_scores for neg in non_spam_scores
    )
    return u_statistic / len(spam_scores) / len(non_spam_scores)


def count_link_hits(data_dir, predictions) -> tuple[int, int]:
    """Return hit counts for ``predictions`` and for a baseline that ranks pages by in-degree."""
    rows = load(data_dir, "link_edges", "src", "dst", "seen_at")
    edges = [row for row in rows if row[0] != row[1]]
    train_edges = {
        (src, dst)
        for src, dst, seen_at in edges
        if seen_at < models.LINK_TRAINING_CUTOFF
    }
    test_edges = {(src, dst) for src, dst, _ in edges} - train_edges
    in_degrees = Counter(dst for _, dst in train_edges)
    popular = sorted(in_degrees, key=lambda page: (-in_degrees[page], page))
    baseline = {
        (src, dst)
        for src in {src for src, _ in train_edges}
        for dst in islice(
            (
                page
                for page in popular
                if page != src and (src, page) not in train_edges
            ),
            5,
        )
    }
    predicted_edges = {(src, dst) for src, _, dst, _ in predictions}
    assert (
        len(predicted_edges) == len(predictions) == len(baseline)
        and not predicted_edges & train_edges
    )
    return len(predicted_edges & test_edges), len(baseline & test_edges)


def median_relative_error(rows) -> float:
    return median(
        abs(predicted - actual) / actual
        for _, actual, predicted in rows
        if actual and actual > 0
    )


def median_route_error(data_dir, weights_df, column: str, durations) -> float:
    """Return the median relative error of ``column`` summed over each complete trip route."""
    steps = load(data_dir, "trip_steps", "trip_id", "step_no", "vertex_id")
    routes = defaultdict(list)
    for trip_id, _, vertex in sorted(set(steps)):
        routes[trip_id].append(vertex)
    rows = sorted(collect_rows(weights_df.select("src", "dst", column)), reverse=True)
    weights = {(src, dst): weight for src, dst, weight in rows}
    return median_relative_error(
        (trip_id, duration, sum(weights[leg] for leg in pairwise(routes[trip_id])))
        for trip_id, duration in durations
        if all(leg in weights for leg in pairwise(routes[trip_id]))
    )


def test_spam_classifier_meets_auc_threshold_on_held_out_pages(spark, sample_tables):
    assert (
        spam_auc(collect_rows(models.spam_page_classifier(spark, sample_tables)))
        >= 0.85
    )


def test_spam_scores_ignore_held_out_votes(spark, odd_tables, tmp_path):
    flipped_votes = [
        (page, not vote if page % 5 == 0 else vote)
        for page, vote in EDGE_CASE_ROWS["spam_votes"]
    ]
    rows = collect_rows(models.spam_page_classifier(spark, odd_tables))
    rerun_df = models.spam_page_classifier(
        spark, write_edge_case_tables(tmp_path, spam_votes=flipped_votes)
    )
    assert_rows(rerun_df.select("id", "score"), [(row[0], row[3]) for row in rows])
    assert sorted(row[0] for row in rows) == brute_force.endpoints(
        load(odd_tables, "link_edges", "src", "dst")
    )
    labels = {page: label for page, label, _, _ in rows if label is not None}
    assert labels == {2: True, 30: True, 31: True, 7: False, 9: False, 100: False}
    assert all(
        0 <= score <= 1 and held_out == (page % 5 == 0)
        for page, _, held_out, score in rows
    )


def test_link_prediction_outperforms_popularity_baseline(spark, sample_tables):
    hits, baseline_hits = count_link_hits(
        sample_tables, collect_rows(models.link_prediction(spark, sample_tables))
    )
    assert baseline_hits >= 100 and hits >= 1.5 * baseline_hits


@pytest.mark.usefixtures("split_small_keys")
def test_link_predictions_match_brute_force_top_k(spark, odd_tables):
    edges_df = (
        valid_edges(link_edges(spark, odd_tables)).filter("src != dst").distinct()
    )
    history = LinkHistory(edges_df, pages(spark, odd_tables))
    existing_edges = set(collect_rows(edges_df))
    candidate_pairs = [
        (src, dst)
        for src in {src for src, _ in existing_edges}
        for dst in brute_force.endpoints(existing_edges)
        if src != dst and (src, dst) not in existing_edges
    ]
    candidates_by_src = defaultdict(list)
    for src, dst, returned, on_site, anywhere in collect_rows(
        history.signals(spark.createDataFrame(candidate_pairs, "src LONG, dst LONG"))
    ):
        candidates_by_src[src].append(
            (-(0.125 * returned + 0.5 * on_site + 2 * anywhere), dst)
        )
    expected = [
        (src, position, dst, -score)
        for src, candidates in candidates_by_src.items()
        for position, (score, dst) in enumerate(sorted(candidates)[:5], start=1)
    ]
    assert_rows(
        history.propose({"returned": 0.125, "on_site": 0.5, "anywhere": 2.0}, 5),
        expected,
    )


def test_link_prediction_ignores_links_after_training_cutoff(
    spark, odd_tables, tmp_path
):
    timestamped_rows = [row for row in EDGE_CASE_ROWS["link_edges"] if row[3]]
    train_rows = [
        row for row in timestamped_rows if row[3] < models.LINK_TRAINING_CUTOFF
    ]
    predictions_df = models.link_prediction(
        spark, write_edge_case_tables(tmp_path, link_edges=train_rows)
    )
    assert_rows(predictions_df, collect_rows(models.link_prediction(spark, odd_tables)))


def test_trip_time_model_is_accurate_on_held_out_trips(spark, sample_tables):
    assert (
        median_relative_error(
            collect_rows(models.trip_time_model(spark, sample_tables))
        )
        <= 0.15
    )


def test_trip_time_model_ignores_held_out_durations(spark, odd_tables, tmp_path):
    modified_trips = [
        (*trip[:4], 1 if trip[0] % 5 == 0 else trip[4])
        for trip in EDGE_CASE_ROWS["road_trips"]
    ]
    rows = collect_rows(models.trip_time_model(spark, odd_tables))
    rerun_df = models.trip_time_model(
        spark, write_edge_case_tables(tmp_path, road_trips=modified_trips)
    )
    assert_rows(rerun_df, [(trip_id, 1, predicted) for trip_id, _, predicted in rows])
    assert sorted(row[:2] for row in rows) == [
        (-5, 300),
        (0, 500),
        (5, 900),
        (10, 999),
        (15, None),
    ]
    assert all(0 < predicted < math.inf for _, _, predicted in rows)


@pytest.mark.parametrize(
    "training", [[], [(1, 1, 12, timestamp_at(1), 60)]], ids=["no trip", "one trip"]
)
def test_trip_time_model_handles_minimal_training_data(spark, tmp_path, training):
    trips = [(0, 1, 12, timestamp_at(1), None), (5, None, None, None, None), *training]
    rows = collect_rows(
        models.trip_time_model(
            spark, write_edge_case_tables(tmp_path, road_trips=trips)
        )
    )
    assert len(rows) == 2 and all(0 < predicted < math.inf for _, _, predicted in rows)


def test_learned_weights_identify_slow_roads(spark, tmp_path):
    rng, ring_size = random.Random(7), 30
    true_weights = [180 if road % 10 == 3 else 100 for road in range(ring_size)]
    trips, steps = [], []
    for trip_id in range(900):
        origin = rng.randrange(ring_size)
        route = [(origin + n) % ring_size for n in range(rng.randint(2, 5))]
        duration = sum(true_weights[road] for road in route[:-1]) * rng.uniform(
            0.95, 1.05
        )
        outlier_factor = 50 if trip_id % 100 == 0 else 1
        trips.append(
            (
                trip_id,
                route[0],
                route[-1],
                timestamp_at(1),
                round(duration * outlier_factor),
            )
        )
        steps += [(trip_id, n, vertex) for n, vertex in enumerate(route)]
    roads = [(road, road, (road + 1) % ring_size, 100, 0) for road in range(ring_size)]
    data_dir = write_edge_case_tables(
        tmp_path, road_edges=roads, road_trips=trips, trip_steps=steps
    )
    weights_df = models.learn_edge_weights(spark, data_dir).select(
        "edge_id", "learned_weight"
    )
    assert dict(collect_rows(weights_df)) == pytest.approx(
        dict(enumerate(true_weights)), rel=0.15
    )


def test_training_includes_trips_with_unmatched_legs(spark, tmp_path):
    roads = [(n, n, n + 10, 100, 0) for n in range(3)]
    trips = [
        (trip_id, None, None, timestamp_at(1), 260 if trip_id % 3 == 0 else 200)
        for trip_id in range(90)
    ]
    routes = {trip_id: (trip_id % 3, trip_id % 3 + 10, 99) for trip_id in range(90)}
    steps = [
        (trip_id, *step)
        for trip_id, route in routes.items()
        for step in enumerate(route)
    ]
    data_dir = write_edge_case_tables(
        tmp_path, road_edges=roads, road_trips=trips, trip_steps=steps
    )
    weights_df = models.learn_edge_weights(spark, data_dir).select(
        "edge_id", "learned_weight"
    )
    assert dict(collect_rows(weights_df)) == pytest.approx(
        {0: 160, 1: 100, 2: 100}, abs=5
    )


def test_learned_weights_reduce_error_on_held_out_trips(spark, sample_tables):
    table_names = ("road_edges", "trip_steps", "road_trips")
    edges_df, steps_df, trips_df = (
        read_table(spark, sample_tables, name) for name in table_names
    )
    weights_df = learn_edge_weights(
        edges_df, steps_df, trips_df.filter("trip_id % 5 != 0")
    ).filter("weight >= 0")
    durations = load(sample_tables, "road_trips", "trip_id", "duration_s")
    held_out = [trip for trip in durations if trip[0] % 5 == 0]
    errors = [
        median_route_error(sample_tables, weights_df, column, held_out)
        for column in WEIGHT_COLUMNS
    ]
    assert errors[0] < 0.75 * errors[1]


@pytest.mark.usefixtures("split_small_keys")
def test_learned_weights_cover_edge_case_roads(spark, odd_tables):
    rows = models.learn_edge_weights(spark, odd_tables).collect()
    expected_edges = load(odd_tables, "road_edges", "edge_id", "src", "dst")
    assert sorted(row[:3] for row in rows) == expected_edges
    assert all(row.learned_weight >= 0 for row in rows)
    assert [row.learned_weight for row in rows if row.weight == 2_000_000_000] == [
        2_000_000_000
    ]


def test_off_peak_weights_reduce_error_on_held_out_routes(
    spark, sample_tables, tmp_path
):
    tables = {
        name: collect_rows(read_table(spark, sample_tables, name))
        for name in ROUTE_TABLES
    }
    drives = load(sample_tables, "timed_drives", "drive_id", "trip_id", "duration_s")
    train_dir = write_edge_case_tables(
        tmp_path, timed_drives=[drive for drive in drives if drive[1] % 5], **tables
    )
    weights_df = models.off_peak_edge_weights(spark, train_dir).filter("weight >= 0")
    held_out = [drive[1:] for drive in drives if drive[1] % 5 == 0]
    errors = [
        median_route_error(sample_tables, weights_df, column, held_out)
        for column in WEIGHT_COLUMNS
    ]
    assert errors[0] < 0.5 * errors[1]
