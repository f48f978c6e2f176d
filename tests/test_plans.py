"""Test that the main jobs produce physical plans that scale."""

import re

import pytest

from hireloom.catalog import QUERIES
from hireloom.plans.models import build_application_rows
from hireloom.sources.datasets import read_raw
from tests.running import get_physical_plan


def test_application_fact_shuffles_each_input_once_and_preaggregates_events(
    spark, small_dir, as_if_large
):
    raw = read_raw(spark, small_dir)
    plan = get_physical_plan(build_application_rows(raw.applications, raw.events))
    assert plan.count("Exchange") == 2 and "Window" not in plan
    assert re.search(
        r"Exchange hashpartitioning\(application_id.*\n.*partial_max", plan
    )
