"""Apply a change feed of upserts and deletes to an edge table keyed by ``edge_id``.

For each edge, the change with the latest ``changed_at`` wins, with ties broken by the highest
``change_id``. The result is therefore unaffected by out-of-order or duplicate delivery.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRECEDENCE = ("changed_at", "change_id")
VERSION_SCHEMA = (
    "edge_id LONG, changed_at TIMESTAMP, change_id LONG, deleted BOOLEAN, "
    "src LONG, dst LONG, weight LONG"
)

_VALID_CHANGE_CONDITION = "(op IN ('upsert', 'delete')) IS TRUE AND edge_id IS NOT NULL AND changed_at IS NOT NULL"


def get_rejected_changes(changes: DataFrame) -> DataFrame:
    """Return changes with an unknown ``op``, a null ``edge_id`` or a null ``changed_at``."""
    return changes.filter(f"NOT ({_VALID_CHANGE_CONDITION})")


def changes_to_versions(changes: DataFrame) -> DataFrame:
    """Convert valid changes to edge versions."""
    return changes.filter(_VALID_CHANGE_CONDITION).selectExpr(
        "edge_id", *PRECEDENCE, "op = 'delete' AS deleted", "src", "dst", "weight"
    )


def edges_to_versions(edges: DataFrame) -> DataFrame:
    """Convert edge rows to versions. Any change supersedes a row without change metadata."""
    precedence_cols = (
        name if name in edges.columns else f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in zip(PRECEDENCE, ("TIMESTAMP", "LONG"))
    )
    return edges.selectExpr(
        "edge_id", *precedence_cols, "false AS deleted", "src", "dst", "weight"
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each edge's latest version. Unlike a window, aggregation reduces hot keys map-side."""
    value_cols = [name for name in versions.columns if name != "edge_id"]
    latest = F.max_by(F.struct(*value_cols), F.struct(*PRECEDENCE)).alias("winner")
    return versions.groupBy("edge_id").agg(latest).select("edge_id", "winner.*")


def get_active_edges(latest_versions: DataFrame) -> DataFrame:
    """Return ``(edge_id, src, dst, weight, changed_at, change_id)`` for non-deleted edges."""
    return latest_versions.filter("NOT deleted").select(
        "edge_id", "src", "dst", "weight", *PRECEDENCE
    )


def apply_changes(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` and return the active edges. This operation is idempotent."""
    return get_active_edges(
        get_latest_versions(
            edges_to_versions(edges).unionByName(changes_to_versions(changes))
        )
    )
