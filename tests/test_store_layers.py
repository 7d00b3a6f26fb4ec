"""Loads above another store, interrupted loads, unknown names and time text in any session zone."""

from datetime import datetime

from faultline.functions.formatting import export_time_text
from tests.conftest import frame


def test_time_text_is_the_same_in_every_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # A time that New York skips.
        rows = frame(spark, [("r", "h", "a", "c", "", "m", datetime(2024, 3, 10, 2, 30, 5))], "commits")
        assert rows.select(export_time_text("commit_timestamp")).first()[0] == "2024-03-10 02:30:05 +0000 UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def commit(repo, name, email="a@x"):
    return (repo, name, email, "c@x", "", "msg", datetime(2020, 1, 1))
