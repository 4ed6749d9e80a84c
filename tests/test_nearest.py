"""Compare the spatial joins with a brute-force search over all pairs."""

import numpy as np
import pytest

from nightrate.functions.geo import EARTH_RADIUS_M
from nightrate.operators import execution, nearest, proximity
from nightrate.operators.nearest import nearest_neighbors
from nightrate.operators.proximity import with_proximity
from nightrate.plans.market.neighborhoods import cross_border_neighbors
from nightrate.plans.modeling.comparables import comparable_listing_price
from nightrate.sources.tables import create_local_dataframe
from tests.support import assert_same_rows, listing, sql_result, work_done, write_tables

SCHEMA = "id bigint, kind string, area string, latitude double, longitude double"


@pytest.fixture(scope="module")
def places() -> list[tuple]:
    """Return points clustered in a town, at a pole and across the date line, with a third at the same coordinates."""
    rng = np.random.default_rng(5)
    points = np.vstack(
        [
            rng.normal([36.4, -41.7], 0.01, (500, 2)).round(4),
            np.full((400, 2), [36.4, -41.7]),
            np.column_stack([rng.uniform(89.99, 90, 100), rng.uniform(-180, 180, 100)]),
            np.column_stack(
                [rng.normal(0, 0.002, 100), (rng.normal(0, 0.002, 100) % 360) - 180]
            ),
            rng.uniform([-90, -180], [90, 180], (100, 2)),
        ]
    )
    ids = rng.permutation(len(points)).tolist()
    kinds = rng.choice(
        ["flat", "room", "boat"], len(points), p=[0.8, 0.195, 0.005]
    ).tolist()
    areas = np.where(
        rng.random(len(points)) < 0.05,
        "stray",
        np.where(points[:, 1] > -41.7, "east", "west"),
    )
    return list(zip(ids, kinds, areas.tolist(), *points.T.tolist()))


def brute_force_neighbors(
    point: tuple, candidates: list[tuple]
) -> list[tuple[int, float]]:
    """Return each candidate's ID and haversine distance in meters, nearest first."""
    lat, lon = np.radians(point[3:])
    lats, lons = np.radians([other[3:] for other in candidates]).reshape(-1, 2).T
    haversine = (
        np.sin((lats - lat) / 2) ** 2
        + np.cos(lat) * np.cos(lats) * np.sin((lons - lon) / 2) ** 2
    )
    distances_m = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine))
    return sorted(
        zip([other[0] for other in candidates], distances_m.tolist()),
        key=lambda pair: (round(pair[1], 3), pair[0]),
    )


@pytest.mark.parametrize(
    ("k", "within_m", "different"),
    [(1, None, None), (1, 400, "area"), (20, None, None), (None, 150, None)],
)
def test_nearest_neighbors(spark, places, k, within_m, different):
    points = places[::4]
    expected = []
    for point in points:
        eligible = [
            other
            for other in places
            if other[1] == point[1] and not (different and other[2] == point[2])
        ]
        in_range = [
            pair
            for pair in brute_force_neighbors(point, eligible)
            if within_m is None or pair[1] <= within_m
        ]
        expected += [(point[0], *pair) for pair in in_range[:k]]

    invalid = [
        (-1, "flat", "east", None, 0.0),
        (-2, "flat", "east", 0.0, 181.0),
        (-3, "flat", "east", np.nan, 0.0),
    ]
    left = create_local_dataframe(spark, points + invalid, SCHEMA)
    right = create_local_dataframe(spark, places + invalid, SCHEMA)
    pairs = nearest_neighbors(
        left, right, "id", k=k, within_m=within_m, same=["kind"], different=different
    )
    assert_same_rows(pairs.select("id", "neighbor.id", "distance_m"), expected)


def test_duplicate_coordinates_are_searched_once_per_group_and_label(
    spark, places, as_if_large, monkeypatch
):
    searches, original_open = [], nearest._open
    monkeypatch.setattr(
        nearest,
        "_open",
        lambda search, *args: searches.append(search) or original_open(search, *args),
    )
    df = create_local_dataframe(spark, places, SCHEMA)
    pairs = nearest_neighbors(df, df, "id", same=["kind"], different="area")

    colocated = [place for place in places if place[3:] == (36.4, -41.7)]
    assert len(colocated) >= len(places) / 3
    assert searches[0].filter("latitude = 36.4 AND longitude = -41.7").count() == len(
        {place[1:] for place in colocated}
    )
    expected = []
    for point in places:
        eligible = [
            other for other in places if other[1] == point[1] and other[2] != point[2]
        ]
        expected += [
            (point[0], *pair) for pair in brute_force_neighbors(point, eligible)[:1]
        ]
    assert_same_rows(pairs.select("id", "neighbor.id", "distance_m"), expected)


def random_places(count: int, seed: int) -> list[tuple]:
    """Generate places of one kind with distinct coordinates, split between two fully overlapping areas."""
    points = (
        np.random.default_rng(seed).normal([36.4, -41.7], 0.01, (count, 2)).tolist()
    )
    return [
        (i, "flat", ["east", "west"][i % 2], *point) for i, point in enumerate(points)
    ]


def test_candidates_are_shuffled_only_for_pruning_and_sorting(spark, tmp_path):
    points, candidates = (
        create_local_dataframe(spark, random_places(count, seed=count), SCHEMA)
        for count in (5, 4_000)
    )
    with work_done(spark, tmp_path) as metrics:
        assert (
            len(
                nearest_neighbors(
                    points, candidates, "id", same=["kind"], different="area"
                ).collect()
            )
            == 5
        )
    assert metrics.rows_shuffled < 2.5 * 4_000


def test_expanded_bounding_boxes_of_small_levels_are_not_shuffled(spark, tmp_path):
    points, candidates = (
        create_local_dataframe(spark, random_places(count, seed=count), SCHEMA)
        for count in (4_000, 200)
    )
    with work_done(spark, tmp_path) as metrics:
        assert (
            len(
                nearest_neighbors(
                    points, candidates, "id", same=["kind"], different="area"
                ).collect()
            )
            == 4_000
        )
    # Each location may be shuffled once per step: count, deduplicate, repartition, rank and join back to its points.
    assert metrics.rows_shuffled < 5.5 * 4_000


def test_candidates_outside_top_k_are_pruned_before_shuffle(
    spark, as_if_large, monkeypatch, tmp_path
):
    monkeypatch.setattr(execution, "SMALL_TABLE_BYTES", 20_000)
    points, candidates = (
        create_local_dataframe(spark, random_places(count, seed=count), SCHEMA)
        for count in (2_000, 4_000)
    )
    with work_done(spark, tmp_path) as metrics:
        pairs = nearest_neighbors(
            points, candidates, "id", k=10, same=["kind"]
        ).collect()
    assert len(pairs) == 20_000 and metrics.rows_shuffled < 3 * len(pairs)


@pytest.mark.parametrize(("k", "different"), [(10, None), (1, "area")])
def test_search_spans_regions_and_splits_skewed_region_across_tasks(
    spark, as_if_large, monkeypatch, k, different
):
    monkeypatch.setattr(nearest, "LEAVES_PER_REGION", 256)
    monkeypatch.setattr(nearest, "SEARCHES_PER_TASK", 300)
    searches, original_open = [], nearest._open
    monkeypatch.setattr(
        nearest,
        "_open",
        lambda search, *args: searches.append(search) or original_open(search, *args),
    )
    candidates = random_places(700, seed=1)
    distant_points = [
        (-1 - i, kind, area, lat + 1, lon)
        for i, kind, area, lat, lon in random_places(1_200, 2)
    ]
    points = random_places(300, seed=3) + distant_points
    left = create_local_dataframe(spark, points, SCHEMA)
    right = create_local_dataframe(spark, candidates, SCHEMA)
    pairs = nearest_neighbors(
        left, right, "id", k=k, same=["kind"], different=different
    )

    expected = []
    for point in points:
        eligible = [
            other for other in candidates if not (different and other[2] == point[2])
        ]
        expected += [
            (point[0], *pair) for pair in brute_force_neighbors(point, eligible)[:k]
        ]
    assert_same_rows(pairs.select("id", "neighbor.id", "distance_m"), expected)
    assert (
        max(row["count"] for row in searches[-2].groupBy("_task").count().collect())
        < len(distant_points) / 2
    )


def test_comparables_skip_incomplete_listings_and_count_duplicates(spark, tmp_path):
    split = sql_result(
        "train_test_split",
        write_tables(tmp_path / "ids", listings=list(map(listing, range(40)))),
    )
    train_ids, test_ids = (
        [row["listing_id"] for row in split.to_pylist() if row["split"] == s]
        for s in ("train", "test")
    )
    train = [
        listing(train_ids[0], price="$50"),
        listing(train_ids[0], price="$50"),
        listing(train_ids[1], price="$70"),
    ]
    test = [listing(test_ids[0]), listing(test_ids[1], room_type="Boat")]
    incomplete = [
        listing(train_ids[2], latitude=None),
        listing(train_ids[3], room_type=None),
        listing(test_ids[2], latitude=91.0),
    ]
    result = comparable_listing_price(
        spark, write_tables(tmp_path / "odd", listings=train + test + incomplete)
    )
    assert_same_rows(
        result,
        [(test_ids[0], 100.0, 3, 50.0, 0.0), (test_ids[1], 100.0, 0, None, None)],
    )


def test_border_pairs_skip_incomplete_listings_and_keep_duplicates(spark, tmp_path):
    def make_listing(
        listing_id: int,
        neighborhood: str | None,
        latitude: float | None = 0.0,
        **overrides,
    ) -> dict:
        return listing(
            listing_id,
            neighborhood=neighborhood,
            latitude=latitude,
            longitude="0",
            **overrides,
        )

    complete = [
        make_listing(5, "east"),
        make_listing(5, "east"),
        make_listing(6, "east", -0.0),
        make_listing(7, "west"),
        make_listing(7, "west"),
        make_listing(8, "north"),
    ]
    incomplete = [
        make_listing(1, None),
        make_listing(2, "west", None),
        make_listing(3, "west", 91.0),
        make_listing(4, "west", room_type=None),
    ]
    pairs = cross_border_neighbors(
        spark, write_tables(tmp_path, listings=complete + incomplete)
    )
    assert_same_rows(
        pairs.select("listing_id", "neighbor_id"),
        [(5, 7), (5, 7), (6, 7), (7, 5), (7, 5), (8, 5)],
    )


def test_empty_input_returns_no_pairs(spark, places):
    df = create_local_dataframe(spark, places[:10], SCHEMA)
    empty_df = create_local_dataframe(spark, [], SCHEMA)
    assert nearest_neighbors(
        df, empty_df, "id", same=["kind"], different="area"
    ).isEmpty()
    assert nearest_neighbors(empty_df, df, "id", k=3).isEmpty()


def test_unbounded_search_raises(spark, places):
    df = create_local_dataframe(spark, places, SCHEMA)
    with pytest.raises(ValueError, match="k or within_m"):
        nearest_neighbors(df, df, "id", k=None)


@pytest.mark.parametrize("step", [9, 1])
def test_proximity_with_small_and_large_landmark_tables(
    spark, places, monkeypatch, step
):
    monkeypatch.setattr(proximity, "MAX_SHIPPED_PLACES", 500)
    landmarks = places[::step]
    expected = []
    for point in places:
        neighbors = brute_force_neighbors(point, landmarks)
        expected.append(
            (
                point[0],
                *neighbors[0],
                sum(distance_m <= 500 for _, distance_m in neighbors),
            )
        )
    landmarks_df = create_local_dataframe(spark, landmarks, SCHEMA).withColumnRenamed(
        "id", "sight"
    )
    result = with_proximity(
        create_local_dataframe(spark, places, SCHEMA), landmarks_df, "sight", 500
    )
    assert_same_rows(result.select("id", "sight", "distance_m", "nearby"), expected)
