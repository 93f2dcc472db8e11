"""Machine learning jobs. Holdout rows measure how well a model generalizes to unseen data."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rankroute.learning import edge_weights, links, spam
from rankroute.learning.travel_time import TripTimeModel, build_trip_features
from rankroute.operators.rank_reports import majority_spam_labels
from rankroute.queries.inputs import link_edges, pages, start_pages, votes
from rankroute.sources.tables import read_table

LINK_TRAINING_CUTOFF = datetime(2025, 3, 22, tzinfo=UTC)


def _holdout_predicate(key: str) -> str:
    return f"({key} % 5 = 0)"


def _read_trip_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("road_edges", "trip_steps", "road_trips")
    return [read_table(spark, data_dir, name) for name in table_names]


def spam_page_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every page for link spam, training on majority-vote labels with a 20% holdout."""
    labels = majority_spam_labels(votes(spark, data_dir))
    features = spam.build_link_features(
        link_edges(spark, data_dir), start_pages(spark, data_dir)
    )
    scores = spam.predict_spam_scores(
        features, labels.filter(f"NOT {_holdout_predicate('id')}")
    )
    return scores.join(labels, "id", "left").selectExpr(
        "id", "is_spam AS label", f"{_holdout_predicate('id')} AS held_out", "score"
    )


def link_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict five new links per page, training on the first three weeks of the crawl."""
    edges = link_edges(spark, data_dir)
    return links.predict_links(edges, pages(spark, data_dir), LINK_TRAINING_CUTOFF)


def trip_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict trip durations for a 20% holdout set, training on the remaining trips."""
    features = build_trip_features(*_read_trip_tables(spark, data_dir))
    model = TripTimeModel.fit(features.filter(f"NOT {_holdout_predicate('trip_id')}"))
    return model.predict(features.filter(_holdout_predicate("trip_id")))


def learn_edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each road's actual travel time from all trips, to improve routing weights."""
    return edge_weights.learn_edge_weights(*_read_trip_tables(spark, data_dir))


def off_peak_edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each road's off-peak travel time from repeated drives of known routes."""
    edges, steps, _ = _read_trip_tables(spark, data_dir)
    trips = edge_weights.aggregate_drives_to_trips(
        read_table(spark, data_dir, "timed_drives")
    )
    return edge_weights.learn_edge_weights(edges, steps, trips)
