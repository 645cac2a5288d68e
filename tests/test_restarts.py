"""Runs killed during a write must not count as finished."""

from __future__ import annotations

import os
from hubgraph.plans import arcs_jobs


def test_late_arcs_do_not_depend_on_the_session_time_zone(spark, small_tables_dir):
    def report():
        return sorted(map(tuple, arcs_jobs.late_arc_report(spark, small_tables_dir).drop("worst_lateness").collect()), key=str)

    utc = report()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert report() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
