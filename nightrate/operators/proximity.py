"""Find the nearest place and count the places within a radius for every row of a large table."""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pandas_udf, struct, when

from nightrate.functions.geo import EARTH_RADIUS_M, is_valid_point, to_cartesian
from nightrate.operators.execution import collect_if_small
from nightrate.operators.joins import join_salted
from nightrate.operators.nearest import count_within, nearest_neighbors

# Up to this many places, a brute-force search within each task is cheaper than a shuffle.
MAX_SHIPPED_PLACES = 5_000

_RESULT_SCHEMA = "struct<place: bigint, distance_m: double, nearby: bigint>"
_COORDINATE_COLUMNS = ["latitude", "longitude"]
_MATRIX_CELLS_PER_CHUNK = 2**20


def with_proximity(
    df: DataFrame, places: DataFrame, place_key: str, radius_m: float
) -> DataFrame:
    """Add the nearest place's ``place_key`` and ``distance_m``, and the ``nearby`` count of places within the radius.

    Both tables need ``latitude`` and ``longitude``. Distances are compared to the millimeter, and ties go
    to the smaller key. Rows with invalid coordinates get nulls, and places with invalid coordinates are ignored.
    """
    point = col("latitude"), col("longitude")
    is_valid = is_valid_point(*point)
    places = places.where(is_valid).select(place_key, *point)

    local_places = collect_if_small(
        places.select(place_key, *to_cartesian(*point)), MAX_SHIPPED_PLACES
    )
    if local_places is None:
        enriched = join_salted(
            df,
            _compute_proximity_by_join(df, places, place_key, radius_m),
            _COORDINATE_COLUMNS,
        )
    elif local_places.num_rows == 0:
        enriched = df.withColumn("_found", lit(None).cast(_RESULT_SCHEMA))
    else:
        coordinates = [
            when(is_valid, axis).otherwise(EARTH_RADIUS_M)
            for axis in to_cartesian(*point)
        ]
        enriched = df.withColumn(
            "_found",
            _make_proximity_udf(local_places.sort_by(place_key), radius_m)(
                *coordinates
            ),
        )

    proximity = col("_found")
    return enriched.select(
        *df.columns,
        when(is_valid, proximity["place"]).alias(place_key),
        when(is_valid, proximity["distance_m"]).alias("distance_m"),
        when(is_valid, coalesce(proximity["nearby"], lit(0))).alias("nearby"),
    )


def _compute_proximity_by_join(
    df: DataFrame, places: DataFrame, place_key: str, radius_m: float
) -> DataFrame:
    points = df.select(_COORDINATE_COLUMNS).distinct()
    nearest = nearest_neighbors(points, places, place_key)
    counts = count_within(points, places, place_key, radius_m)
    proximity = struct(col("neighbor")[place_key], "distance_m", "count").cast(
        _RESULT_SCHEMA
    )
    return nearest.join(counts, _COORDINATE_COLUMNS, "left").select(
        *_COORDINATE_COLUMNS, proximity.alias("_found")
    )


def _make_proximity_udf(places: pa.Table, radius_m: float) -> Callable[..., Column]:
    keys, *axes = (column.to_numpy() for column in places.columns)
    place_coordinates = np.column_stack(axes)
    # Prefilter places by dot product before computing exact distances. The margin allows for rounding and ties.
    dot_at_radius = EARTH_RADIUS_M**2 * np.cos(min(radius_m / EARTH_RADIUS_M, np.pi))
    margin = 0.002 * EARTH_RADIUS_M

    def process_chunk(points: np.ndarray) -> pd.DataFrame:
        dot_products = points @ place_coordinates.T
        cutoff = np.minimum(dot_products.max(axis=1), dot_at_radius) - margin
        row_idx, place_idx = np.nonzero(dot_products >= cutoff[:, None])
        chord_length = np.linalg.norm(
            points[row_idx] - place_coordinates[place_idx], axis=1
        )
        distance_m = (
            2
            * EARTH_RADIUS_M
            * np.arcsin(np.minimum(chord_length / (2 * EARTH_RADIUS_M), 1))
        )
        sort_order = np.lexsort((place_idx, np.floor(distance_m * 1000 + 0.5), row_idx))
        nearest = sort_order[np.searchsorted(row_idx, np.arange(len(points)))]
        counts = np.bincount(row_idx[distance_m <= radius_m], minlength=len(points))
        return pd.DataFrame(
            {
                "place": keys[place_idx[nearest]],
                "distance_m": distance_m[nearest],
                "nearby": counts,
            }
        )

    @pandas_udf(_RESULT_SCHEMA)
    def compute_proximity(x: pd.Series, y: pd.Series, z: pd.Series) -> pd.DataFrame:
        chunks = np.array_split(
            np.column_stack([x, y, z]),
            1 + len(x) * len(keys) // _MATRIX_CELLS_PER_CHUNK,
        )
        return pd.concat(map(process_chunk, chunks), ignore_index=True)

    return compute_proximity
