"""Plans and files that keep jobs over long histories within their memory, disk and time."""

import glob
import re

import pytest

from cellscope.plans import ingest, status
from cellscope.session import checkpoint_root


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_polled_uploads_are_parsed_once(spark, small):
    assert "parse_json" not in plan(status.dashboard_poll_feed(spark, small)).lower()


@pytest.mark.parametrize("job", [status.device_daily_rollup, status.chart_history])
def test_readings_are_dealt_out_before_they_are_grouped(spark, small, job):
    assert re.search(r"RepartitionByExpression \[device_id", plan(job(spark, small)))


def test_exported_lines_are_compressed(spark, small):
    rows = ingest.record_export(spark, small)
    folder = max(glob.glob(f"{checkpoint_root(spark).removeprefix('file:')}/cellscope/record_export/*/lines"))
    assert all(f.endswith(".gz") for f in glob.glob(f"{folder}/part-*"))
    assert sorted(r.value for r in spark.read.text(folder).collect()) == sorted(r.record for r in rows.collect())
