"""Zone-less times must not move with the time zone of the process or the session."""

import datetime as dt
import os
import subprocess
import sys

from pyspark.sql import functions as F

from kinnis.functions.text import as_of_literal, seconds_between, timestamp_literal, to_hours, to_seconds

# 03:30 does not exist on this day in Tallinn, where clocks went forward.
GAP = "2025-03-30 03:30:15.5"


def texts(spark):
    row = spark.range(1).select(timestamp_literal(GAP).alias("t")).select(
        as_of_literal(), timestamp_literal(dt.datetime(2025, 3, 30, 3, 30)), to_seconds("t"), to_hours("t"),
        seconds_between(F.lit("2025-03-30 02:00:00").cast("timestamp_ntz"), "t"))
    return [str(v) for v in row.select(*[F.col(f"`{c}`").cast("string") for c in row.columns]).first()]


WANT = ["2025-07-01 00:00:00", "2025-03-30 03:30:00", "2025-03-30 03:30:15", "2025-03-30 03:00:00", "5415.5"]


def test_session_in_another_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Tallinn")
        assert texts(spark) == WANT
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_process_in_another_zone():
    code = ("from kinnis.session import build_session; from tests.test_time_zones import texts, WANT; "
            "assert texts(build_session('local[1]')) == WANT")
    subprocess.run([sys.executable, "-c", code], check=True, timeout=120,
                   env=os.environ | {"TZ": "Europe/Tallinn", "PYTHONPATH": os.pathsep.join(sys.path)})
