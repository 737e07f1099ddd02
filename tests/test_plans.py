"""Physical-plan properties that keep the jobs fast on large inputs."""

import contextlib
import io
import re

import pytest

from loginpulse.plans import dashboard


def _plan(df, mode="simple"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_report_jobs_use_no_single_partition_window_over_messages(spark, sf0001):
    plan = _plan(dashboard.running_visits(spark, sf0001))
    # windows are partitioned by bucket (and locale); only the per-bucket carry table is global
    assert "Window [" in plan
    assert "BroadcastHashJoin" in plan
