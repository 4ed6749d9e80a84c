"""Listing schemas and column groups."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Raw listing schema, in the column order of the CSV exports. Several numeric fields arrive as strings.
LISTING_SCHEMA = StructType(
    [
        StructField("listing_id", LongType()),
        StructField("host_id", LongType()),
        StructField("batch_no", IntegerType()),
        StructField("scraped_at", TimestampNTZType()),
        StructField("title", StringType()),
        StructField("description", StringType()),
        StructField("neighborhood", StringType()),
        StructField("host_is_superhost", StringType()),
        StructField("host_total_listings_count", StringType()),
        StructField("host_identity_verified", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", StringType()),
        StructField("room_type", StringType()),
        StructField("accommodates", StringType()),
        StructField("bathrooms_text", StringType()),
        StructField("bedrooms", IntegerType()),
        StructField("beds", IntegerType()),
        StructField("price", StringType()),
        StructField("minimum_nights", IntegerType()),
        StructField("number_of_reviews", DoubleType()),
        StructField("review_scores_rating", DoubleType()),
        StructField("review_scores_accuracy", DoubleType()),
        StructField("review_scores_cleanliness", DoubleType()),
        StructField("review_scores_checkin", StringType()),
        StructField("review_scores_communication", DoubleType()),
        StructField("review_scores_location", DoubleType()),
        StructField("review_scores_value", DoubleType()),
        StructField("instant_bookable", StringType()),
        StructField("reviews_per_month", DoubleType()),
        StructField("amenities", StringType()),
        StructField("availability_30", IntegerType()),
        StructField("availability_60", IntegerType()),
        StructField("availability_90", IntegerType()),
        StructField("availability_365", IntegerType()),
    ]
)

# Scrape feed schema. Each record is a snapshot of one listing.
SCRAPE_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        *LISTING_SCHEMA.fields,
    ]
)

# Raw input columns for modeling.
MODEL_COLUMNS = (
    "host_is_superhost",
    "host_total_listings_count",
    "host_identity_verified",
    "latitude",
    "longitude",
    "room_type",
    "accommodates",
    "bathrooms_text",
    "bedrooms",
    "beds",
    "price",
    "minimum_nights",
    "number_of_reviews",
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_location",
    "review_scores_value",
    "instant_bookable",
    "reviews_per_month",
)

# Columns whose missing values are flagged and imputed during cleansing, in flag column order.
IMPUTED_COLUMNS = (
    "bedrooms",
    "bathrooms",
    "beds",
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_value",
    "review_scores_location",
    "reviews_per_month",
)

CATEGORY_COLUMNS = (
    "host_is_superhost",
    "host_identity_verified",
    "room_type",
    "instant_bookable",
)
AVAILABILITY_COLUMNS = (
    "availability_30",
    "availability_60",
    "availability_90",
    "availability_365",
)

# Model columns after type conversion.
TYPED_COLUMNS = (
    *(name for name in MODEL_COLUMNS if name != "bathrooms_text"),
    "bathrooms",
)
NUMERIC_COLUMNS = tuple(
    name for name in TYPED_COLUMNS if name not in (*CATEGORY_COLUMNS, "price")
)
MISSING_FLAG_COLUMNS = tuple(f"{name}_na" for name in IMPUTED_COLUMNS)
NUMERIC_FEATURES = (*NUMERIC_COLUMNS, *MISSING_FLAG_COLUMNS)
CLEANSED_COLUMNS = ("listing_id", *TYPED_COLUMNS, *MISSING_FLAG_COLUMNS)

# Grouping key for comparable listings: same room type and capacity.
PEER_COLUMNS = ("room_type", "accommodates")
