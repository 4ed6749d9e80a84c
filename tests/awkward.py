"""Edge-case rows for every table. All data, including the malformed text, is synthetic."""

import math
from datetime import timedelta
from pathlib import Path

from tests.support import (
    FIRST_SCRAPE,
    as_csv,
    listing,
    read_rows,
    review,
    scrape,
    upload,
    write_tables,
)

_EDGE_CASE_VALUES = {
    "price": [
        "$1,250.00",
        "-$5",
        "$0.00",
        "-0",
        "€9",
        "",
        None,
        " $140.00 ",
        "1e2",
        "1d",
        "NaN",
        "1e999",
        "5\n",
        ".5",
    ],
    "longitude": [
        "4,8",
        "",
        None,
        " -41.7 ",
        "-4.17e1",
        "Infinity",
        "0x10",
        "-41.70001",
    ],
    "latitude": [math.nan, math.inf, None, 36.40001],
    "accommodates": ["16+", "two", None, " 2", "2.", "٢"],
    "bathrooms_text": ["Half-bath", " 2 baths", "", None, "1.5", "2\tbaths"],
    "minimum_nights": [None, 0, -1, 365, 366, 1125],
    "host_is_superhost": [None, "", "T", " t"],
    "host_identity_verified": [None, "", " ", "it's \\ odd"] * 3,
    # A character outside the BMP sorts after U+FF5E by code point, but before it in UTF-16.
    "room_type": [None, "～", "\U0001f3e0", "a=b"] * 3,
    "review_scores_rating": [math.nan, -math.inf, None],
    "review_scores_checkin": ["4,8", "NaN", "+5"],
    "host_id": [None, 8],
    "neighborhood": [None, "", "old town", "Elsewhere", "Elsewhere"],
    "availability_30": [None, -1, 31, -(2**31)],
    "availability_365": [29, 305, 306, 2**31 - 1],
    "amenities": [
        None,
        "",
        "[]",
        ' [ "WIFI" ,\n"wifi", " Wifi ", "", " " ] ',
        '["Caf\\u00c9", "24\\" screen", "\\ttab"]',
        '["Wifi", 1]',
        '["Wifi", null]',
        '[["Wifi"]]',
        '["Wifi",]',
        '["Wifi"] junk',
        "['Wifi']",
        '["Wi',
        '{"a": "b"}',
        '"Wifi"',
    ],
}


def _edge_case_listings(first_id: int) -> list[dict]:
    overrides = [
        {name: value} for name, values in _EDGE_CASE_VALUES.items() for value in values
    ]
    return [listing(first_id + i, **override) for i, override in enumerate(overrides)]


def _edge_case_uploads() -> list[dict]:
    quoting_cases = [
        listing(1, title='A "quiet", bright flat\\', description="one\r\ntwo\nthree"),
        listing(2, title=" é "),
    ]
    mistyped = listing(
        "x",
        host_id=" +5 ",
        bedrooms="1.0",
        beds=2**31,
        scraped_at="2025-02-30 08:00:00",
    )
    valid_line = as_csv([listing(3)], header=False).removesuffix("\n")
    return [
        upload(101, as_csv(_edge_case_listings(5_000))),
        upload(
            102,
            as_csv(quoting_cases, "\r\n")
            + "\r\n"
            + as_csv([mistyped], header=False)
            + "\n",
        ),
        upload(103, as_csv(quoting_cases).removesuffix("\n")),
        upload(104, as_csv(quoting_cases).removesuffix("\n")),
        upload(105, ""),
        upload(106, as_csv([], "\r\n")),
        upload(
            -7,
            "\r\n\n"
            + as_csv([])
            + f'4,5,1,,short\r\n4,5,\r\n   \n#6\n{valid_line},\r\n{valid_line},"a\nb"\n',
        ),
    ]


def _edge_case_scrapes() -> list[dict]:
    deadline = FIRST_SCRAPE.replace(day=11)
    return [
        *[
            {**scrape(9_000 + row["listing_id"], 0, 10), **row, "batch_no": 3}
            for row in _edge_case_listings(20)
        ],
        scrape(-1, -20, 1, price="$1.00"),
        scrape(8_001, 1, 12, price="$0.00"),
        scrape(8_002, 1, 11, price="$70.00", batch_no=4),
        *[scrape(8_003, 2, 12, price="$80.00")] * 3,
        scrape(8_004, 2, 12, price="$90.00"),
        scrape(8_005, 3, 10, received_at=deadline),
        scrape(
            8_006,
            3,
            10,
            received_at=deadline + timedelta(microseconds=1),
            room_type="Boat",
        ),
        scrape(8_007, 4, 1, scraped_at=FIRST_SCRAPE - timedelta(days=1)),
    ]


def _edge_case_reviews() -> list[dict]:
    year_before = FIRST_SCRAPE - timedelta(days=365)
    return [
        *[review(-1, 1, "Très BIEN<BR/>très<br/>bien 😊 don't", stars=5)] * 2,
        review(-2, 1, None, posted_at=FIRST_SCRAPE, reviewer_id=None),
        review(-3, 1, "", posted_at=year_before, stars=1),
        review(
            -4,
            1,
            "123 ...",
            posted_at=year_before + timedelta(microseconds=1),
            reviewer_id=2,
        ),
        review(-5, 2, "too late", posted_at=FIRST_SCRAPE + timedelta(microseconds=1)),
        review(-6, 999_999, "静かな部屋 Хорошо"),
    ]


def _edge_case_landmarks() -> list[dict]:
    points = [(36.4, -41.7), (36.4, -41.7), (math.nan, 0.0), (91.0, 0.0), (None, 0.0)]
    return [
        {
            "landmark_id": -i,
            "landmark_name": "Spot",
            "latitude": latitude,
            "longitude": longitude,
        }
        for i, (latitude, longitude) in enumerate(points, start=1)
    ]


def write_edge_case_tables(base_dir: str, folder: Path) -> str:
    edge_cases = {
        "listings": _edge_case_listings(-20),
        "listing_files": _edge_case_uploads(),
        "listing_scrapes": _edge_case_scrapes(),
        "reviews": _edge_case_reviews(),
        "neighborhoods": [
            {"neighborhood": "Old Town", "district": None},
            {"neighborhood": "", "district": "all"},
        ],
        "landmarks": _edge_case_landmarks(),
    }
    write_tables(
        folder, **{name: read_rows(f"{base_dir}/{name}.parquet") for name in edge_cases}
    )
    return write_tables(folder, **edge_cases)
