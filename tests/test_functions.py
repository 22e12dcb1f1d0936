import csv
import math
import random
from datetime import datetime

import pytest
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)
from deedmill.functions.dates import format_month, format_timestamp
from deedmill.functions.text import address_key, name_key, trigrams
from deedmill.plans.search.maps import as_points

SCHEMA = (
    StructType()
    .add("id", StringType(), nullable=False)
    .add("count", LongType(), nullable=False)
    .add("amount", DoubleType())
    .add("day", TimestampNTZType())
)

# Synthetic CSV lines mapped to their expected defect type. Most are intentionally malformed.
DEFECTS = {
    "A,5,1.5,2014-07-08 00:00:00": None,
    ',"-5",,': None,
    "A,-9223372036854775808,007,0001-01-01 23:59:59": None,
    '"a, ""b""",1,,2012-02-29 00:00:00': None,
    f"A,5,{'0' * 400}1.5,": None,
    f"A,5,1{'0' * 308},": None,
    f"A,5,2{'0' * 308},": "type",
    "A,5,1.5": "shape",
    "A,5,1.5,,": "shape",
    'A"B,5,,': "shape",
    '"A"B,5,,': "shape",
    '"A,5,,': "shape",
    "": "shape",
    "A,5.0,,": "type",
    "A, 5,,": "type",
    "A,+5,,": "type",
    "A,5\u2028,,": "type",
    "A,\u0665,,": "type",
    "A,9223372036854775808,,": "type",
    "A,5,1e5,": "type",
    "A,5,NaN,": "type",
    "A,5,1.,": "type",
    "A,5,,2013-02-29 00:00:00": "type",
    "A,5,,0000-01-01 00:00:00": "type",
    "A,5,,2014-07-08 24:00:00": "type",
    "A,5,,2014-07-08 00:00:60": "type",
    "A,5,,2014-07-08 00:00:009": "type",
    "A,5,,2014-07-08": "type",
    "A,,x,": "type",
    "A,,,": "required",
}


def evaluate(spark, expression, values, data_type="string") -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_name_key_normalizes_case_and_punctuation_but_not_accents(spark):
    names = [" Acme,  L.L.C. ", "é,b", ".,", None]
    assert evaluate(spark, name_key("value"), names) == ["ACME LLC", "é B", "", None]


def test_address_key_expands_abbreviation_only_as_whole_last_token(spark):
    addresses = ["60  oak st ", "1 ST JOHN AVE", "5 EAST", "st", "2 OAK ST."]
    expected = ["60 OAK STREET", "1 ST JOHN AVENUE", "5 EAST", "STREET", "2 OAK ST."]
    assert evaluate(spark, address_key("value"), addresses) == expected


def test_trigrams_use_unicode_code_points(spark):
    actual = evaluate(spark, trigrams("value"), ["a\U0001f3e0\nb", "aaaa", "ab"])
    assert actual == [["a\U0001f3e0\n", "\U0001f3e0\nb"], ["aaa"], []]


def test_timestamp_formatting_preserves_times_in_dst_gap(spark):
    timestamps = [datetime(2013, 3, 10, 2, 30), datetime(200, 1, 2, 3, 4, 5, 60), None]
    assert evaluate(spark, format_timestamp("value"), timestamps, "timestamp_ntz") == [
        "2013-03-10 02:30:00.000000",
        "0200-01-02 03:04:05.000060",
        None,
    ]
    assert evaluate(spark, format_month("value"), timestamps, "timestamp_ntz") == [
        "2013-03",
        "0200-01",
        None,
    ]


def project_to_plane_feet(lon: float, lat: float) -> tuple[float, float]:
    """Project lon/lat to State Plane feet using the standard Lambert conformal conic formulas."""
    e = math.sqrt(1 - (1 - 1 / 298.257222101) ** 2)

    def m(degrees):
        return math.cos(math.radians(degrees)) / math.sqrt(
            1 - (e * math.sin(math.radians(degrees))) ** 2
        )

    def t(degrees):
        e_sin = e * math.sin(math.radians(degrees))
        return math.tan(math.radians(45 - degrees / 2)) * (
            (1 + e_sin) / (1 - e_sin)
        ) ** (e / 2)

    origin = 40 + 1 / 6
    south = 40 + 2 / 3
    north = 41 + 1 / 30
    n = math.log(m(south) / m(north)) / math.log(t(south) / t(north))
    scale = 6378137 * 3937 / 1200 * m(south) / (n * t(south) ** n)
    radius = scale * t(lat) ** n
    angle = n * math.radians(lon + 74)
    return 984250 + radius * math.sin(angle), scale * t(
        origin
    ) ** n - radius * math.cos(angle)


def test_point_projection_round_trips(spark):
    grid = [
        (x, y)
        for x in (-5, 0, 913000, 984250, 1067000)
        for y in (-90000, 0, 120000, 273000)
    ]
    for point in as_points(spark.createDataFrame(grid, "x long, y long")).collect():
        assert project_to_plane_feet(point.lon, point.lat) == pytest.approx(
            (point.x, point.y), abs=1e-5
        )


def test_as_points_drops_non_numeric_coordinates(spark):
    coordinates = [("981000", "199000"), (None, "1"), ("east", "1"), ("1", "NaN")]
    (point,) = as_points(
        spark.createDataFrame(coordinates, "x string, y string")
    ).collect()
    assert (point.lon, point.lat) == pytest.approx(
        (-74.0117232349, 40.7128851399), abs=1e-10
    )
