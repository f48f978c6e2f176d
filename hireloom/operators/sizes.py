"""DataFrame size estimates from query plan statistics. Reading them doesn't trigger a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame

MIN_TASK_BYTES = 128 * 1024


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, based on file sizes. It overestimates after joins and filters."""
    return _plan_size_bytes(rows._jdf.queryExecution().optimizedPlan())


def largest_scan_bytes(rows: DataFrame) -> int:
    """Return the size of the largest source table in the query plan of ``rows``."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return max(_plan_size_bytes(leaves.apply(index)) for index in range(leaves.size()))


def broadcast_threshold(rows: DataFrame) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return _get_sql_conf(rows).autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the broadcast threshold."""
    return estimated_bytes(rows) <= broadcast_threshold(rows)


def repartition_to_cores(rows: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a table whose scan is too small to use all cores, ahead of expensive per-row work."""
    size_bytes = estimated_bytes(rows)
    target_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism, size_bytes // MIN_TASK_BYTES
    )
    scan_partitions = size_bytes // _get_sql_conf(rows).filesOpenCostInBytes() + 1
    return (
        rows.repartition(target_partitions, unique_key)
        if target_partitions > scan_partitions
        else rows
    )


def _plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()
