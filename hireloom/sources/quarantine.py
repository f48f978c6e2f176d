"""Quarantine tables that store rejected records with their original fields and rejection reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hireloom.schemas import TableSpec, text
from hireloom.sources.table import Table


class Quarantine:
    """A table of one source's rejected records, stored in ``namespace`` under the source's name."""

    def __init__(self, spark: SparkSession, namespace: str, source: TableSpec):
        self._identity = ["record_no", *source.fields]
        self.table = Table(
            spark, namespace, TableSpec(source.name, source.columns | text("reason"))
        )

    def add(self, rejected: DataFrame) -> None:
        """Append records that aren't already quarantined, so that reruns and restarts are idempotent."""
        version = self.table.current()
        if version.parts:
            existing = self.table.read(version)
            join_conditions = [
                rejected[column].eqNullSafe(existing[column])
                for column in self._identity
            ]
            rejected = rejected.join(existing, join_conditions, "left_anti")
        self.table.append(rejected)

    def read(self) -> DataFrame:
        return self.table.read()
