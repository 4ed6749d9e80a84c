"""Geospatial expressions for a spherical Earth model.

Distances are derived from chord lengths between 3D Cartesian points. These sort in the same order as
great-circle distances and need no special handling at the poles or the antimeridian.
"""

import itertools

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    asin,
    call_function,
    cos,
    floor,
    least,
    lit,
    radians,
    sequence,
    shiftright,
    sin,
)

EARTH_RADIUS_M = 6_371_008.8

_HILBERT_BITS = 30
_BITS_PER_STRIDE = 3
# State transition table for the Hilbert curve, with one row per orientation and one entry per quadrant (2x + y).
# Each entry is 4 * (the quadrant's index along the curve) + (the orientation inside that quadrant).
_HILBERT_TRANSITIONS = (
    (1, 4, 15, 8),
    (0, 14, 5, 9),
    (10, 13, 6, 3),
    (11, 7, 12, 2),
)


def is_valid_point(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates are non-null and within range. NaN is out of range."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def to_cartesian(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """Convert latitude and longitude to Earth-centered Cartesian coordinates in meters."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    axis_distance = EARTH_RADIUS_M * cos(lat_rad)
    return (
        axis_distance * cos(lon_rad),
        axis_distance * sin(lon_rad),
        EARTH_RADIUS_M * sin(lat_rad),
    )


def arc_length(chord_m: Column) -> Column:
    """Convert a chord length to a great-circle distance, both in meters."""
    return 2 * EARTH_RADIUS_M * asin(least(chord_m / (2 * EARTH_RADIUS_M), lit(1.0)))


def hilbert_index(latitude: Column, longitude: Column) -> Column:
    """Compute the point's index on a global Hilbert curve. Points with nearby indices are spatially close."""
    max_cell = 2**_HILBERT_BITS - 1
    x = floor((longitude + 180) * (max_cell / 360))
    y = floor((latitude + 180) * (max_cell / 360))
    side = 2**_BITS_PER_STRIDE
    transitions = lit(
        np.array(
            [
                _compose_transitions(*key)
                for key in itertools.product(range(4), range(side), range(side))
            ]
        )
    )

    def apply_transition(acc: Column, shift: Column) -> Column:
        orientation = acc.bitwiseAND(3)
        x_bits, y_bits = (
            call_function("shiftright", coord, shift).bitwiseAND(side - 1)
            for coord in (x, y)
        )
        return (
            side**2 * (acc - orientation)
            + transitions[((orientation * side + x_bits) * side + y_bits).cast("int")]
        )

    shifts = sequence(
        lit(_HILBERT_BITS - _BITS_PER_STRIDE), lit(0), lit(-_BITS_PER_STRIDE)
    )
    return shiftright(aggregate(shifts, lit(0).cast("bigint"), apply_transition), 2)


def _compose_transitions(orientation: int, x_bits: int, y_bits: int) -> int:
    """Compose ``_BITS_PER_STRIDE`` state transitions into a single transition table entry."""
    index = 0
    for bit in reversed(range(_BITS_PER_STRIDE)):
        digit, orientation = divmod(
            _HILBERT_TRANSITIONS[orientation][
                2 * (x_bits >> bit & 1) + (y_bits >> bit & 1)
            ],
            4,
        )
        index = 4 * index + digit
    return 4 * index + orientation
