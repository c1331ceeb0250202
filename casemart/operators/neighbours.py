"""Exact k-nearest-neighbour search on the globe, implemented as a chain of equi-joins.

Sites with the same coordinates are grouped into a location. Locations are numbered along a Z-order curve and
packed into a tree of bounding boxes with a fan-out of 32. Boxes are split by count, so dense areas simply get
smaller boxes. Each location takes an initial search radius from its own leaf box and then traverses the tree
top-down, expanding only the boxes within the radius and tightening the radius at each level.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casemart.functions import geo
from casemart.operators.ordering import top_n_per_group, number_rows
from casemart.workspace import lookup_table, materialize

_FAN_OUT_BITS = 5
# Broadcast tree levels with at most this many boxes or locations (about 100 bytes each); shuffle larger ones.
_BROADCAST_BOXES = 100_000
# Allows for rounding differences between chord distances (for pruning) and great-circle distances (for results).
_TOLERANCE_KM = 1e-7
_UNBOUNDED_RADIUS_KM = 4 * geo.EARTH_RADIUS_KM
_LOCATION_KEY = ("_lat", "_long", "_stage")

# Checks whether the inclusive stage range [first, last] may contain an eligible neighbour of the query location.
_StagePredicate = Callable[[Column, Column], Column]


def nearest_neighbours(
    sites: DataFrame,
    k: int,
    *,
    among: Column | None = None,
    earlier: Column | None = None,
    same: Column | None = None,
    within_km: float = _UNBOUNDED_RADIUS_KM,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add each site's ``k`` nearest sites as ``neighbours``. Requires ``site_id``, ``lat_`` and ``long_``.

    The column is an array of structs of ``distance_km``, ``site_id`` and the ``carry`` columns, ordered by
    distance and then id, or null if there are no neighbours. A site can be its own neighbour. Only sites matching
    ``among`` are candidates. If the integer column ``earlier`` is given, a candidate's value must be less than
    the query site's. If the non-null column ``same`` is given instead, the two values must be equal.
    """
    stage, is_eligible = _stage_and_predicate(earlier, same)
    keyed_sites = materialize(sites.withColumns(_location_columns(stage)))
    sort_cols = (
        ["z", *_LOCATION_KEY] if same is None else ["_stage", "z", "_lat", "_long"]
    )
    locations = _index_locations(
        keyed_sites, k, F.lit(True) if among is None else among, carry, sort_cols
    )
    location_count = locations.count()
    depth = max(1, math.ceil((location_count - 1).bit_length() / _FAN_OUT_BITS))

    def maybe_broadcast(df: DataFrame, level: int) -> DataFrame:
        return (
            F.broadcast(df)
            if location_count >> (level * _FAN_OUT_BITS) <= _BROADCAST_BOXES
            else df
        )

    frontier = _with_initial_radius(locations, k, is_eligible, geo.chord_km(within_km))
    frontier = frontier.withColumn("parent", _box_id_at_level(depth))
    for level in range(depth - 1, 0, -1):
        frontier = _expand_frontier(
            frontier,
            maybe_broadcast(_bounding_boxes(locations, level), level),
            k,
            is_eligible,
        )
    neighbours = _rank_candidates(
        frontier, maybe_broadcast(locations, 0), k, is_eligible, within_km
    )
    return keyed_sites.join(
        lookup_table(neighbours), list(_LOCATION_KEY), "left"
    ).select(*sites.columns, "neighbours")


def _stage_and_predicate(
    earlier: Column | None, same: Column | None
) -> tuple[Column, _StagePredicate]:
    query_stage = F.col("_stage")
    if same is not None:
        return same, query_stage.between
    if earlier is not None:
        return earlier, lambda first, last: first < query_stage
    return F.lit(0), lambda first, last: F.lit(True)


def _location_columns(stage: Column) -> dict[str, Column]:
    """Build the location key, normalizing longitude at the poles and antimeridian so equivalent coordinates match."""
    lat, long = F.col("lat_"), F.col("long_")
    normalized_long = (
        F.when(F.abs(lat) == 90, 0).when(long == -180, 180).otherwise(long)
    )
    return dict(zip(_LOCATION_KEY, (lat, normalized_long, stage)))


def _index_locations(
    keyed_sites: DataFrame,
    k: int,
    among: Column,
    carry: Sequence[str],
    sort_cols: Sequence[str],
) -> DataFrame:
    """Group sites by location and number the locations in ``sort_cols`` order.

    Ties are broken by the smaller id, so each location only needs its ``k`` candidates with the smallest ids.
    """
    flagged_sites = keyed_sites.withColumn("_offered", among)
    top_sites = top_n_per_group(
        flagged_sites, _LOCATION_KEY, [F.desc("_offered"), "site_id"], k, "_place"
    )
    candidates = F.collect_list(F.when(F.col("_offered"), F.struct("site_id", *carry)))
    locations = top_sites.groupBy(*_LOCATION_KEY).agg(candidates.alias("residents"))
    locations = locations.withColumns(
        {"point": geo.to_cartesian("_lat", "_long"), "z": geo.z_order("_lat", "_long")}
    )
    return number_rows(locations, sort_cols, "spot_no").drop("z")


def _box_id_at_level(level: int) -> Column:
    """Return the id of the box containing the location at ``level``, where level 0 is the locations themselves."""
    return F.shiftright(F.col("spot_no") - 1, level * _FAN_OUT_BITS)


def _has_candidates() -> Column:
    return F.size("residents") > 0


def _with_initial_radius(
    locations: DataFrame, k: int, is_eligible: _StagePredicate, max_radius: float
) -> DataFrame:
    """Bound the search radius by ``max_radius`` and the ``k``-th nearest eligible location in the same leaf box."""
    candidate = F.when(
        _has_candidates(), F.struct("point", F.col("_stage").alias("stage"))
    )
    with_siblings = locations.withColumn(
        "mates", F.collect_list(candidate).over(Window.partitionBy(_box_id_at_level(1)))
    )
    eligible = F.filter("mates", lambda loc: is_eligible(loc["stage"], loc["stage"]))
    distances = F.sort_array(
        F.transform(
            eligible, lambda loc: geo.euclidean_distance(loc["point"], F.col("point"))
        )
    )
    radius = F.least(F.get(distances, k - 1), F.lit(max_radius)) + _TOLERANCE_KM
    return with_siblings.select(
        *_LOCATION_KEY, "spot_no", "point", radius.alias("radius")
    )


def _bounding_boxes(locations: DataFrame, level: int) -> DataFrame:
    return (
        locations.filter(_has_candidates())
        .groupBy(
            _box_id_at_level(level + 1).alias("parent"),
            _box_id_at_level(level).alias("child"),
        )
        .agg(
            geo.bounding_box(F.col("point")).alias("box"),
            F.sum(F.size("residents")).alias("population"),
            F.min("_stage").alias("first_stage"),
            F.max("_stage").alias("last_stage"),
        )
    )


def _expand_frontier(
    frontier: DataFrame, boxes: DataFrame, k: int, is_eligible: _StagePredicate
) -> DataFrame:
    """Expand the frontier to its child boxes, pruning those that are ineligible or outside the search radius.

    A box guaranteed to hold ``k`` eligible sites caps the radius at the distance to its farthest corner.
    """
    query_box = geo.point_box(F.col("point"))
    box = F.col("box")
    within_radius = F.col("gap") <= F.col("radius")
    expanded = frontier.join(boxes, "parent").withColumn(
        "gap", geo.min_box_distance(query_box, box)
    )
    first = F.col("first_stage")
    last = F.col("last_stage")
    expanded = expanded.filter(within_radius & is_eligible(first, last))
    min_eligible = F.when(
        is_eligible(first, first) & is_eligible(last, last), F.col("population")
    ).otherwise(1)
    cap = F.min(F.when(min_eligible >= k, geo.max_box_distance(query_box, box))).over(
        Window.partitionBy(*_LOCATION_KEY)
    )
    pruned = expanded.withColumn(
        "radius", F.least("radius", cap + _TOLERANCE_KM)
    ).filter(within_radius)
    return pruned.select(
        *_LOCATION_KEY, "point", "radius", F.col("child").alias("parent")
    )


def _rank_candidates(
    frontier: DataFrame,
    locations: DataFrame,
    k: int,
    is_eligible: _StagePredicate,
    within_km: float,
) -> DataFrame:
    """Expand the leaf boxes and keep the ``k`` nearest sites within the radius, ranked by great-circle distance."""
    target_struct = F.struct(*_LOCATION_KEY, "point", "residents").alias("there")
    targets = locations.filter(_has_candidates()).select(
        _box_id_at_level(1).alias("parent"), target_struct
    )
    within_radius = geo.euclidean_distance(
        F.col("point"), F.col("there.point")
    ) <= F.col("radius")
    target_stage = F.col("there._stage")
    matches = frontier.join(targets, "parent").filter(
        within_radius & is_eligible(target_stage, target_stage)
    )
    candidates = matches.select(
        *_LOCATION_KEY,
        geo.great_circle_km("_lat", "_long", "there._lat", "there._long").alias(
            "distance_km"
        ),
        F.explode("there.residents").alias("resident"),
    ).filter(F.col("distance_km") <= within_km)
    nearest = top_n_per_group(
        candidates, _LOCATION_KEY, ["distance_km", "resident.site_id"], k
    )
    neighbours = F.sort_array(F.collect_list(F.struct("distance_km", "resident.*")))
    return nearest.groupBy(*_LOCATION_KEY).agg(neighbours.alias("neighbours"))
