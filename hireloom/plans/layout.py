"""Where an installation keeps its tables."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

from hireloom.schemas import RAW_TABLES, SOURCES, WAREHOUSE_TABLES, TableSpec
from hireloom.sources.table import Table

NIGHTLY_REPORTS = (
    "open_jobs",
    "top_departments",
    "frequent_applicants",
    "time_to_hire",
    "quality_report",
)


@dataclass(frozen=True)
class Layout:
    """One directory per namespace. They may be on different storage systems."""

    raw: str
    quarantine: str
    warehouse: str
    reports: str

    @classmethod
    def under(cls, root: str) -> Layout:
        """Return a layout with each namespace as a subdirectory of ``root``."""
        return cls(*[f"{root}/{namespace.name}" for namespace in fields(cls)])

    def tables(self, spark: SparkSession) -> list[Table]:
        """Return the five raw tables and the four warehouse tables."""
        raw_tables = [Table(spark, self.raw, spec) for spec in RAW_TABLES.values()]
        return raw_tables + [
            Table(spark, self.warehouse, spec) for spec in WAREHOUSE_TABLES
        ]


def register_views(spark: SparkSession, layout: Layout) -> None:
    """Make an installation available to ``spark.sql`` as it is now.

    Raw tables, warehouse tables and nightly reports go by their names, and rejected records by
    names such as ``rejected_jobs``.
    """
    views = {table.spec.name: table for table in layout.tables(spark)}
    views |= {
        name: Table(spark, layout.reports, TableSpec(name, {}))
        for name in NIGHTLY_REPORTS
    }
    views |= {
        f"rejected_{name}": Table(spark, layout.quarantine, spec)
        for name, spec in SOURCES.items()
    }
    for name, table in views.items():
        if table.exists():
            table.read().createOrReplaceTempView(name)
