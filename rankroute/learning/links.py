"""Link prediction: rank the pages that each page is most likely to link to next.

The arrival rate of new links from ``src`` to ``dst`` is modeled as a weighted sum of three
signals, with learned non-negative weights:

- ``returned``: 1 if ``dst`` already links to ``src`` (reciprocity);
- ``on_site``: the out-degree of ``src`` times the popularity of ``dst`` within their common site;
- ``anywhere``: the out-degree of ``src`` times the global popularity of ``dst``.

A target is eligible unless it is the source itself or the source already links to it. Popularity
increases with in-degree, so a page's top k targets are among its in-neighbors, the top k eligible
pages by in-degree on its site and the top k eligible pages by in-degree globally. Scoring only
these candidates gives the exact top k without a cross join of all pages.

The best eligible targets are nearly always among the top ``N_TOP_TARGETS`` pages of the site or
of the whole graph, so each page only stores bitmasks of which of those are ineligible. Pages with
too few eligible top targets fall back to the full ranking.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankroute.functions.clock import timestamp_literal
from rankroute.operators.graph import with_reversed_edges, degrees, valid_edges
from rankroute.plans.numbering import with_position
from rankroute.plans.scratch import cleanup_scratch, materialize, store_with_metrics
from rankroute.plans.skew import HotKeys, lookup_join

SIGNALS = ("returned", "on_site", "anywhere")
# Fitting stops once the relative change in every weight is within this tolerance.
FIT_TOLERANCE = 1e-3
# Number of top pages by in-degree tracked per site and globally. Each uses one bit of a long.
N_TOP_TARGETS = 64

_PAIR = ["src", "dst"]
# The target attributes needed for scoring.
_TARGET = "struct(id, site, in_degree)"


class LinkHistory:
    """A point-in-time snapshot of distinct links ``(src, dst)`` and pages ``(id, site)``."""

    def __init__(self, known_links: DataFrame, pages: DataFrame):
        self.known = known_links.select(*_PAIR)
        sites = pages.selectExpr("id", "lower(site) AS site")
        vertices, metrics = store_with_metrics(
            degrees(known_links).join(sites, "id", "left"),
            total="coalesce(sum(in_degree + 1), 1)",
        )
        # Detect hot keys once. Use the total degree because links are also read in reverse.
        total_degrees = vertices.selectExpr("id", "out_degree + in_degree AS n_rows")
        hot_pages = HotKeys.from_counts(total_degrees, ["id"])
        self._hot = {endpoint: hot_pages.named(endpoint) for endpoint in _PAIR}
        self._total = metrics["total"]
        # Key each site by its lowest page id, which is cheaper to shuffle than its name.
        site_totals = vertices.groupBy("site").agg(
            F.expr("sum(in_degree + 1) AS site_total"), F.expr("min(id) AS first_page")
        )
        self.members, self.exposure = store_with_metrics(
            lookup_join(vertices, site_totals, ["site"], "left").selectExpr(
                "id",
                "out_degree",
                "in_degree",
                "first_page AS site",
                "site_total",
                "(in_degree + 1) / site_total AS site_popularity",
                f"(in_degree + 1) / {self._total} AS popularity",
            ),
            returned="sum(out_degree)",
            on_site="sum(if(site IS NULL, 0, out_degree))",
            anywhere="sum(out_degree)",
        )
        self._hot["site"] = HotKeys.of(self.members, ["site"])

    def signals(self, pairs: DataFrame) -> DataFrame:
        """Return ``(src, dst, *SIGNALS)`` for materialized, distinct pairs of known vertices."""
        sources = self.members.selectExpr("id AS src", "out_degree", "site AS src_site")
        targets = self.members.selectExpr(
            "id AS dst", "site", "site_popularity", "popularity"
        )
        reversed_links = self.known.selectExpr(
            "dst AS src", "src AS dst", "1D AS returned"
        )
        joined = self._join(pairs.join(reversed_links, _PAIR, "left"), sources, "src")
        return lookup_join(joined, targets, ["dst"], counted=pairs).selectExpr(
            *_PAIR,
            "coalesce(returned, 0) AS returned",
            "if(site = src_site, out_degree * site_popularity, 0) AS on_site",
            "out_degree * popularity AS anywhere",
        )

    def fit(self, new_links: DataFrame) -> dict[str, float]:
        """Fit maximum-likelihood signal weights to the links added since this snapshot.

        Each expectation-maximization step attributes every new link to the signals in proportion
        to their rates, then sets each weight to its signal's expected count divided by its
        exposure (the signal's sum over all pairs).
        """
        examples, metrics = store_with_metrics(
            self.signals(new_links).filter("anywhere > 0"), n="count(*)"
        )
        weights = dict.fromkeys(SIGNALS, 1.0)
        while metrics["n"]:
            expected_counts = examples.selectExpr(
                *(
                    f"sum({weights[name]}D * {name} / ({_weighted_rate_expr(weights)}))"
                    for name in SIGNALS
                )
            ).first()
            previous, weights = weights, {
                name: (expected_count + 1) / (self.exposure[name] + 1)
                for name, expected_count in zip(SIGNALS, expected_counts)
            }
            if all(
                math.isclose(previous[n], weights[n], rel_tol=FIT_TOLERANCE)
                for n in SIGNALS
            ):
                break
        return weights

    def propose(self, weights: Mapping[str, float], count: int) -> DataFrame:
        """Return ``(src, position, dst, score)`` for the top ``count`` new targets per source."""
        pages, top_targets = self._with_places()
        sorted_template = (
            f"sort_array(collect_list(struct({{}}, {_TARGET} AS target))).target"
        )
        site_top_targets = (
            pages.filter("site_place IS NOT NULL")
            .groupBy("site")
            .agg(F.expr(f"{sorted_template.format('site_place')} AS site_leaders"))
        )
        top_targets = top_targets.agg(
            F.expr(f"{sorted_template.format('place')} AS leaders")
        )
        sources = self._surroundings(pages, weights, count)
        fallback = self._beyond_the_leaders(sources, count)
        sources = self._join(
            sources.join(fallback, "src", "left"), site_top_targets, "site", "left"
        )
        truncated_targets = {
            f"{prefix}leaders": F.slice(
                f"{prefix}leaders", 1, count + F.bit_count(f"{prefix}closed")
            )
            for prefix in ("site_", "")
        }
        eligible_targets = (
            f"slice(filter(coalesce({prefix}leaders, array()),"
            f" (target, place) -> getbit({prefix}closed, place) = 0), 1, {count})"
            for prefix in ("site_", "")
        )
        # An in-neighbor outside the top reciprocal candidates is scored as non-reciprocal. This
        # does not affect the result, since it ranks below all of them either way.
        candidates = (
            f"filter(concat({', '.join(eligible_targets)}, coalesce(further, array())),"
            " target -> NOT array_contains(returning.dst, target.id))"
        )
        scored = f"transform({candidates}, target -> {self._option(weights, returned=False)})"
        top_k_expr = f"slice(sort_array(array_distinct(concat(returning, {scored}))), 1, {count})"
        return (
            sources.crossJoin(F.broadcast(top_targets))
            .withColumns(truncated_targets)
            .selectExpr("src", f"posexplode({top_k_expr}) AS (place, best)")
            .selectExpr(
                "src", "place + 1 AS position", "best.dst", "-best.standing AS score"
            )
        )

    def _option(self, weights: Mapping[str, float], returned: bool) -> str:
        """Return a SQL struct of ``target``'s negated score and id, so high scores sort first."""
        on_site = "out_degree * ((target.in_degree + 1) / site_total)"
        signals = {
            "returned": f"{int(returned)}D",
            "on_site": f"if(target.site = site, {on_site}, 0)",
            "anywhere": f"(out_degree * ((target.in_degree + 1) / {self._total}))",
        }
        score = " + ".join(f"{weights[name]}D * {signals[name]}" for name in SIGNALS)
        return f"struct(-({score}) AS standing, target.id AS dst)"

    def _with_places(self) -> tuple[DataFrame, DataFrame]:
        """Rank pages by in-degree and return all pages and the global top targets.

        ``place`` (global rank) and ``site_place`` (rank within the site) are null outside the
        top ``N_TOP_TARGETS``.
        """
        pages = self.members.drop("site_popularity", "popularity")
        pages = pages.withColumn("standing", -F.col("in_degree"))
        order = ["standing", "id"]
        top_targets = materialize(
            pages.orderBy(*order)
            .limit(N_TOP_TARGETS)
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(standing, id, site, in_degree))) AS top"
                )
            )
            .selectExpr("posexplode(top) AS (place, leader)")
            .select("place", "leader.*")
        )
        site_ranked = with_position(
            pages.dropna(subset="site"), order, ["site"], hot=self._hot["site"]
        )
        ranked_pages = (
            site_ranked.unionByName(
                pages.filter("site IS NULL"), allowMissingColumns=True
            )
            .withColumn(
                "site_place",
                F.expr(f"if(position < {N_TOP_TARGETS}, int(position), NULL)"),
            )
            .join(F.broadcast(top_targets.select("id", "place")), "id", "left")
        )
        return materialize(ranked_pages.drop("standing", "position")), top_targets

    def _surroundings(
        self, pages: DataFrame, weights: Mapping[str, float], count: int
    ) -> DataFrame:
        """Return each source's bitmasks of ineligible top targets and top reciprocal candidates."""
        hot_keys = self._hot["dst"]
        dst_keys = ["dst", *hot_keys.slice_columns]
        targets = pages.selectExpr(
            "id AS dst", "site", "in_degree", "place", "site_place"
        )
        # Repartition by target so the reverse-link aggregation and target join share one shuffle.
        neighbors = (
            hot_keys.scatter(with_reversed_edges(self.known), by=["src"])
            .repartition(*dst_keys)
            .groupBy(*dst_keys, "src")
            .agg(F.expr("bool_or(forward) AS linked"))
            .join(hot_keys.replicate(targets), dst_keys)
            .filter("NOT linked OR place IS NOT NULL OR site_place IS NOT NULL")
            .selectExpr(
                "src",
                "site AS dst_site",
                *(
                    f"if(linked, NULL, {name}) AS {name}"
                    for name in ("dst", "in_degree")
                ),
                *(
                    f"if(linked, {name}, NULL) AS {name}"
                    for name in ("place", "site_place")
                ),
            )
        )
        src_columns = ["out_degree", "site", "site_total"]
        sources = pages.filter("out_degree > 0").selectExpr(
            "id AS src",
            *src_columns,
            "place AS own_place",
            "site_place AS own_site_place",
        )
        hot_keys = self._hot["src"]
        src_keys = ["src", *hot_keys.slice_columns]
        score_window = Window.partitionBy(*src_keys).orderBy(
            F.asc_nulls_last("standing"), "dst"
        )
        masks = {
            f"{prefix}closed": " | ".join(
                f"coalesce(shiftleft(1L, {owner}{prefix}place), 0)"
                for owner in ("", "own_")
            )
            for prefix in ("", "site_")
        }
        candidate = (
            f"if(dst IS NOT NULL AND position <= {count}, struct(standing, dst), NULL)"
        )
        top_k_expr = f"slice(sort_array(flatten(collect_list(returning))), 1, {count}) AS returning"
        return materialize(
            hot_keys.scatter(neighbors, by=neighbors.columns)
            .join(hot_keys.replicate(sources), src_keys, "right")
            .withColumn(
                "target", F.expr("struct(dst AS id, dst_site AS site, in_degree)")
            )
            .withColumn(
                "standing", F.expr(f"{self._option(weights, returned=True)}.standing")
            )
            .withColumn("site_place", F.expr("if(dst_site = site, site_place, NULL)"))
            .withColumns({name: F.expr(mask) for name, mask in masks.items()})
            .withColumn("position", F.row_number().over(score_window))
            .groupBy(*src_keys, *src_columns)
            .agg(
                F.expr(f"collect_list({candidate}) returning"),
                *(F.bit_or(n).alias(n) for n in masks),
            )
            .groupBy("src", *src_columns)
            .agg(F.expr(top_k_expr), *(F.bit_or(name).alias(name) for name in masks))
        )

    def _beyond_the_leaders(self, sources: DataFrame, count: int) -> DataFrame:
        """Return fallback targets ``(src, further)`` for pages with too few eligible top targets."""
        fallback = self.members.limit(0).selectExpr("id AS src", f"{_TARGET} AS target")
        for group_keys, mask in ((["site"], "site_closed"), ([], "closed")):
            fallback_sources = sources.filter(
                f"{N_TOP_TARGETS} - bit_count({mask}) < {count}"
            )
            fallback_sources, metrics = store_with_metrics(
                fallback_sources.select("src", *group_keys).dropna(), n="count(*)"
            )
            if metrics["n"]:
                fallback = fallback.unionByName(
                    self._most_linked_open(fallback_sources, group_keys, count)
                )
        return materialize(
            fallback.groupBy("src").agg(F.expr("collect_list(target) AS further"))
        )

    def _join(
        self, facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        return lookup_join(facts, lookup, [key], how, self._hot[key])

    def _most_linked_open(
        self, sources: DataFrame, group_keys: Sequence[str], count: int
    ) -> DataFrame:
        """Return the top ``count`` eligible targets by in-degree within each source's group.

        ``sources`` has the columns ``(src, *group_keys)``.
        """
        pages = self.members.dropna(subset=[*group_keys, "id"]).selectExpr(
            "id", "site", "in_degree", "-in_degree AS standing"
        )
        if group_keys:
            sites = materialize(sources.select("site").distinct())
            pages = self._join(pages, sites, "site", "left_semi")
        ranked_targets = materialize(
            with_position(
                pages, ["standing", "id"], group_keys, hot=self._hot["site"]
            ).selectExpr(*group_keys, f"{_TARGET} AS target", "position AS place")
        )
        excluded_pairs = self._join(self.known, sources, "src").unionByName(
            sources.withColumn("dst", F.col("src"))
        )
        rank_lookup = ranked_targets.selectExpr(
            *group_keys, "target.id AS dst", "place"
        )
        excluded_ranks = lookup_join(
            excluded_pairs, rank_lookup, [*group_keys, "dst"], counted=self._hot["dst"]
        )
        # Each excluded rank has (place - position) eligible ranks before it. The n-th eligible
        # rank is thus n plus the number of excluded ranks preceded by at most n eligible ones.
        rank_exprs = ", ".join(
            f"{n} + count_if(place - position <= {n})" for n in range(count)
        )
        excluded_ranks = materialize(excluded_ranks.select("src", *group_keys, "place"))
        eligible_ranks = materialize(
            with_position(excluded_ranks, ["place"], ["src"], hot=self._hot["src"])
            .groupBy("src", *group_keys)
            .agg(F.expr(f"array({rank_exprs}) AS places"))
            .selectExpr("src", *group_keys, "explode(places) AS place")
        )
        return lookup_join(
            eligible_ranks, ranked_targets, [*group_keys, "place"]
        ).select("src", "target")


def _weighted_rate_expr(weights: Mapping[str, float]) -> str:
    return " + ".join(f"{weights[name]}D * {name}" for name in SIGNALS)


@cleanup_scratch
def predict_links(
    edges: DataFrame,
    pages: DataFrame,
    now: datetime,
    count: int = 5,
    horizon: timedelta = timedelta(days=7),
) -> DataFrame:
    """Predict ``count`` new targets for each page from the ``edges`` seen before ``now``.

    The weights are fitted to links first seen in the last ``horizon``, using signals computed
    from the older links.
    """
    links = materialize(
        valid_edges(edges, "seen_at")
        .filter(f"src != dst AND seen_at < {timestamp_literal(now)}")
        .groupBy(*_PAIR)
        .agg(F.expr(f"min(seen_at) >= {timestamp_literal(now - horizon)} AS recent"))
    )
    weights = LinkHistory(links.filter("NOT recent"), pages).fit(links.filter("recent"))
    return LinkHistory(links, pages).propose(weights, count)
