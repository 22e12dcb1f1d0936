"""Exact spatial k-nearest-neighbour search over events in a lookback window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedmill.operators.frames import top_per_group, union_all
from deedmill.operators.skew import (
    join_with_skew_handling,
    get_hot_key_threshold,
    lookup,
    detect_join_hot_keys,
    repartition_by_keys,
)
from deedmill.sources.scratch import materialize, materialize_with_count

EVENTS_PER_CELL = 50
_RADIUS_FACTOR = 3
_MAX_REFINEMENTS = 10
# Comparing a pair costs far less than shuffling a row.
_PAIRS_PER_ROW = 20

_CELL_KEYS = ["cell_x", "cell_y", "period"]
_SITE_DAY_KEYS = ["site", "x", "y", "day"]


def find_nearest_prior_events(
    events: DataFrame,
    count: int,
    radius: float,
    days: int,
    events_per_cell: int = EVENTS_PER_CELL,
) -> DataFrame:
    """Find each event's ``count`` nearest neighbours within ``radius``, 1 to ``days`` days earlier.

    ``events`` has the columns ``id``, ``site``, ``x``, ``y``, ``day`` and ``value``; events at the
    same site are excluded as neighbours. Returns ``id``, ``position``, ``neighbour_id``,
    ``neighbour_value`` and ``distance``, with ties broken by the smaller ID.

    Events are only compared within adjacent cells of a spatiotemporal grid. In cells with more than
    ``events_per_cell`` events, the search starts with a smaller radius suited to the cell's density
    and expands only for events that still have too few neighbours. Cells that remain dense are
    salted.
    """
    events = materialize(events)
    candidates = materialize(_prune_candidates(events, count))
    pending = events.select(_SITE_DAY_KEYS).distinct()
    results = []
    for outer_radius, dense_cells in reversed(
        _find_dense_cells(candidates, radius, days, events_per_cell)
    ):
        queries = (
            _with_grid_cells(pending, outer_radius, days)
            .join(dense_cells, _CELL_KEYS, "left_semi")
            .select(_SITE_DAY_KEYS)
        )
        neighbours = materialize(
            _nearest_within(
                queries, candidates, count, outer_radius / _RADIUS_FACTOR, days
            )
        )
        completed = neighbours.filter(F.col("position") == count).select(_SITE_DAY_KEYS)
        results.append(neighbours.join(completed, _SITE_DAY_KEYS, "left_semi"))
        pending = materialize(pending.join(completed, _SITE_DAY_KEYS, "left_anti"))
    results.append(_nearest_within(pending, candidates, count, radius, days))
    return lookup(events, union_all(results), _SITE_DAY_KEYS).select(
        "id",
        "position",
        "neighbour_id",
        "neighbour_value",
        F.sqrt("squared").alias("distance"),
    )


def _prune_candidates(events: DataFrame, count: int) -> DataFrame:
    """Drop events that always lose the ID tie-break to others with the same coordinates and day.

    Only the first ``count`` events per site can be selected. Likewise, only the first ``count``
    sites per location are needed, plus one in case the query event's own site is among them.
    """
    per_site = top_per_group(events, _SITE_DAY_KEYS, ["id"], count, "rank")
    site_groups = per_site.groupBy(_SITE_DAY_KEYS).agg(
        F.min("id").alias("first_id"),
        F.collect_list(F.struct("id", "value")).alias("events"),
    )
    per_location = top_per_group(
        site_groups, ["x", "y", "day"], ["first_id"], count + 1, "rank"
    )
    candidates = per_location.select(*_SITE_DAY_KEYS, F.inline("events"))
    return candidates.toDF(*(f"neighbour_{name}" for name in candidates.columns))


def _with_grid_cells(
    rows: DataFrame, radius: float, days: int, prefix: str = ""
) -> DataFrame:
    return rows.withColumns(
        {
            "cell_x": F.floor(F.col(f"{prefix}x") / (2 * radius)),
            "cell_y": F.floor(F.col(f"{prefix}y") / (2 * radius)),
            "period": F.floor(F.col(f"{prefix}day") / days),
        }
    )


def _find_dense_cells(
    offers: DataFrame, radius: float, days: int, events_per_cell: int
) -> list[tuple[float, DataFrame]]:
    """Return decreasing radii, each paired with the dense cells that a finer grid could split."""
    levels = []
    location = F.struct("neighbour_x", "neighbour_y")
    should_split = (F.count("*") > events_per_cell) & (
        F.min(location) != F.max(location)
    )
    for _ in range(_MAX_REFINEMENTS):
        candidates = _with_grid_cells(offers, radius, days, "neighbour_")
        cells = (
            candidates.groupBy(_CELL_KEYS)
            .agg(should_split.alias("divisible"))
            .filter("divisible")
        )
        dense_cells, cell_count = materialize_with_count(cells.select(_CELL_KEYS))
        if not cell_count:
            break
        levels.append((radius, dense_cells))
        radius /= _RADIUS_FACTOR
    return levels


def _nearest_within(
    occasions: DataFrame, offers: DataFrame, count: int, radius: float, days: int
) -> DataFrame:
    def explode_cell_range(low: Column, high: Column, cell_size: float) -> Column:
        return F.explode(
            F.sequence(F.floor(low / cell_size), F.floor(high / cell_size))
        )

    x, y, day = F.col("x"), F.col("y"), F.col("day")
    probes = (
        occasions.withColumn(
            "cell_x", explode_cell_range(x - radius, x + radius, 2 * radius)
        )
        .withColumn("cell_y", explode_cell_range(y - radius, y + radius, 2 * radius))
        .withColumn("period", explode_cell_range(day - days, day - 1, days))
    )
    dx = x - F.col("neighbour_x")
    dy = y - F.col("neighbour_y")
    candidates = _with_grid_cells(offers, radius, days, "neighbour_")
    hot_keys = detect_join_hot_keys(
        [probes, candidates], _CELL_KEYS, _PAIRS_PER_ROW * get_hot_key_threshold(offers)
    )
    pairs = (
        join_with_skew_handling(
            repartition_by_keys(probes, *_CELL_KEYS),
            [candidates],
            _CELL_KEYS,
            hot_keys,
            "inner",
        )
        .withColumn("squared", dx * dx + dy * dy)
        .filter(
            (day - F.col("neighbour_day")).between(1, days)
            & (F.col("squared") <= radius**2)
        )
        .filter(F.col("site") != F.col("neighbour_site"))
        .select(*_SITE_DAY_KEYS, "neighbour_id", "neighbour_value", "squared")
    )
    return top_per_group(
        pairs, _SITE_DAY_KEYS, ["squared", "neighbour_id"], count, "position"
    )
