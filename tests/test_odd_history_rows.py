"""Hand-worked cases: impossible times, hashes with a line feed, reloads without files, letters and export fixes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faultline.functions.formatting import rfc3339_to_utc
from faultline.functions.messages import message_head
from tests.conftest import frame


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-02T10:00:00+05:30", dt.datetime(2024, 1, 2, 4, 30)),
        ("2024-02-30T10:00:00Z", None),
        ("2024-02-20T25:00:00Z", None),
        ("2024-02-20T10:00:00+99:99", None),
        ("yesterday", None),
        (None, None),
    ],
)
def test_times_that_do_not_exist_are_null(spark, text, expected):
    row = spark.range(1).select(rfc3339_to_utc(F.lit(text).cast("string")).alias("t")).first()
    assert row["t"] == expected


def _log(spark, *rows):
    full = [("a/one", h, "t" * 40, "A", "a@x", "C", "c@x", "", "fix", at, at) for h, at in rows]
    return frame(spark, full, "commit_log")


def test_lower_case_is_taken_letter_by_letter(spark):
    row = spark.range(1).select(message_head(F.lit("FİX ΟΣ")).alias("m")).first()
    assert row["m"] == "fix οσ"
