"""Geometry on a spherical Earth.

Spatial searches use Earth-centred Cartesian coordinates in kilometres. The chord length between two points
increases with their great-circle distance, and there is no discontinuity at the antimeridian or the poles.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from casemart.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# If the mean of the unit vectors is shorter than this, they cancel out and the centroid is undefined.
_MIN_MEAN_LENGTH = 1e-9


def is_valid_coordinate(lat: ColumnOrName, long: ColumnOrName) -> Column:
    """Check whether latitude and longitude are both in range. NaN is invalid."""
    return as_column(lat).between(-90, 90) & as_column(long).between(-180, 180)


def to_cartesian(
    lat: ColumnOrName, long: ColumnOrName, radius: float = EARTH_RADIUS_KM
) -> Column:
    """Convert latitude and longitude on a sphere to a Cartesian ``(x, y, z)`` struct."""
    lat, long = F.radians(lat), F.radians(long)
    unit_vector = (F.cos(lat) * F.cos(long), F.cos(lat) * F.sin(long), F.sin(lat))
    return F.struct(
        *[
            (component * radius).alias(axis)
            for axis, component in zip(AXES, unit_vector)
        ]
    )


def weighted_centroid(lat: ColumnOrName, long: ColumnOrName, weight: Column) -> Column:
    """Aggregate locations into their weighted spherical centroid, a ``(lat, long)`` struct; null if undefined."""
    unit_vector = to_cartesian(lat, long, radius=1.0)
    x, y, z = (
        F.try_divide(F.sum(unit_vector[axis] * weight), F.sum(weight)) for axis in AXES
    )
    mean_lat = F.degrees(F.atan2(z, F.hypot(x, y)))
    mean_long = F.degrees(F.atan2(y, x))
    centroid = F.struct(
        mean_lat.alias("lat"),
        F.when(mean_long > -180, mean_long).otherwise(180.0).alias("long"),
    )
    return F.when(vector_norm([x, y, z]) >= _MIN_MEAN_LENGTH, centroid)


def great_circle_km(
    lat_a: ColumnOrName, long_a: ColumnOrName, lat_b: ColumnOrName, long_b: ColumnOrName
) -> Column:
    """Return the haversine distance in km, rounded to the micrometre so that equidistant locations tie exactly."""
    lat_a, long_a, lat_b, long_b = (
        as_column(c).cast("double") for c in (lat_a, long_a, lat_b, long_b)
    )
    lat_term, long_term = (
        F.sin(F.radians(delta) / 2) ** 2 for delta in (lat_b - lat_a, long_b - long_a)
    )
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * long_term
    half_angle = F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))
    return F.rint(half_angle * (2e9 * EARTH_RADIUS_KM)) / 1e9


def chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length, both in kilometres."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
    )


def vector_norm(components: Sequence[Column]) -> Column:
    """Return the Euclidean norm of a vector."""
    return F.sqrt(reduce(add, [component * component for component in components]))


def euclidean_distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two points."""
    return vector_norm([a[axis] - b[axis] for axis in AXES])


def bounding_box(point: Column) -> Column:
    """Aggregate points into their bounding box, a struct of its ``low`` and ``high`` corners."""
    low, high = (
        F.struct(*[agg_func(point[axis]).alias(axis) for axis in AXES])
        for agg_func in (F.min, F.max)
    )
    return F.struct(low.alias("low"), high.alias("high"))


def point_box(point: Column) -> Column:
    """Return the degenerate bounding box that contains only ``point``."""
    return F.struct(point.alias("low"), point.alias("high"))


def min_box_distance(a: Column, b: Column) -> Column:
    """Return the minimum distance between two bounding boxes; 0 if they overlap."""
    return vector_norm(
        [
            F.greatest(a.low[i] - b.high[i], b.low[i] - a.high[i], F.lit(0.0))
            for i in AXES
        ]
    )


def max_box_distance(a: Column, b: Column) -> Column:
    """Return the maximum distance from a point in one bounding box to a point in the other."""
    return vector_norm(
        [F.greatest(a.high[i] - b.low[i], b.high[i] - a.low[i]) for i in AXES]
    )


def interleave_bits(values: Sequence[Column]) -> Column:
    """Return the Z-order (Morton) code of non-negative integers, which must total fewer than 64 bits.

    Parsing a number's binary digits in base 2**n inserts n - 1 zero bits between adjacent digits.
    """
    spread_bits = [
        F.conv(F.bin(value), 2 ** len(values), 10).cast("bigint") for value in values
    ]
    return reduce(
        add, [F.shiftleft(bits, offset) for offset, bits in enumerate(spread_bits)]
    )


def z_order(lat: ColumnOrName, long: ColumnOrName) -> Column:
    """Return a Z-order sort key, precise to a few centimetres, that mostly preserves spatial locality."""
    steps_per_degree = 2**22
    shifted = [as_column(coordinate).cast("double") + 180 for coordinate in (lat, long)]
    return interleave_bits([F.floor(degrees * steps_per_degree) for degrees in shifted])
