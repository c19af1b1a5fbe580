"""Declared schemas of every input and of the typed rows the readers produce."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


LINES = _struct(("value", StringType()))

POSTS = _struct(
    ("image_id", StringType()),
    ("unixtime", LongType()),
    ("title", StringType()),
    ("community", StringType()),
    ("upvotes", IntegerType()),
    ("downvotes", IntegerType()),
    ("comments", IntegerType()),
)

RATINGS = _struct(("movie_id", StringType()), ("customer_id", LongType()), ("rating", IntegerType()))

OBJECTS = _struct(("key", StringType()), ("data", BinaryType()))

CHANGES = _struct(("seq", LongType()), ("op", StringType()), ("key", StringType()), ("data", BinaryType()))

REQUESTS = _struct(("request_id", LongType()), ("address", StringType()))

RESPONSES = _struct(("request_id", LongType()), ("http_status", IntegerType()), ("body", StringType()))

GAZETTEER = _struct(
    ("address", StringType()),
    ("candidate_rank", IntegerType()),
    ("lat", DoubleType()),
    ("lng", DoubleType()),
)

BUSINESSES = _struct(
    ("place_id", LongType()),
    ("name", StringType()),
    ("category", StringType()),
    ("rating", DoubleType()),
    ("display_address", ArrayType(StringType())),
    ("lat", DoubleType()),
    ("lng", DoubleType()),
)

TABLES = {
    "post_lines": LINES,
    "rating_lines": LINES,
    "text_lines": LINES,
    "store_objects": OBJECTS,
    "store_changes": CHANGES,
    "address_requests": REQUESTS,
    "geocoder_responses": RESPONSES,
    "search_responses": RESPONSES,
    "gazetteer": GAZETTEER,
    "businesses": BUSINESSES,
}
