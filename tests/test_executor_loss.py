"""Tests that query results do not depend on executor-local state."""

import pytest

from hireloom.catalog import QUERIES
from tests.comparing import assert_rows
from tests.running import simulate_executor_loss


@pytest.mark.parametrize(
    "name", ["status_periods", "duplicate_candidate_groups", "ingest_applications"]
)
def test_result_is_unchanged_after_executor_loss(spark, awkward_dir, name, as_if_large):
    result_df = QUERIES[name](spark, awkward_dir)
    expected = result_df.collect()
    simulate_executor_loss(spark)
    assert_rows(result_df.collect(), expected)
