"""Intermediate results partitioned by label, so that each downstream step reads only the partitions it needs."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from hireloom.session import new_folder, clone_session, write_parquet
from hireloom.sources.storage import Location

LABEL = "label"


@dataclass(frozen=True)
class PartitionedRows:
    """A Parquet dataset with one partition folder per label that has rows."""

    spark: SparkSession
    schema: StructType
    folders: dict[str, str]

    def read(self, *labels: str) -> DataFrame:
        """Read the partitions for ``labels``. The planner's size estimate covers only those partitions."""
        folders = [self.folders[label] for label in labels if label in self.folders]
        df = self.spark.read.schema(self.schema).parquet(*folders)
        return df if folders else df.limit(0)


class LabelPartitioner:
    """Materializes DataFrames as Parquet, partitioned by a small, fixed set of ``labels``."""

    def __init__(self, spark: SparkSession, labels: Collection[str]):
        self._spark, self._labels = spark, labels
        # A task falls back to sorting by label once it has this many open writers. The limit can only be set per session.
        self._writer = clone_session(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": len(labels) + 1}
        )

    def materialize(self, df: DataFrame, label: Column) -> PartitionedRows:
        """Compute ``df`` once and write it partitioned by ``label``, without a shuffle or a sort."""
        root = new_folder(self._spark, "rows")
        write_parquet(self._in_writer(df.withColumn(LABEL, label)), root, [LABEL])
        folders = {name: f"{root}/{LABEL}={name}" for name in self._labels}
        written_folders = {
            name: folder
            for name, folder in folders.items()
            if Location(self._spark, folder).exists()
        }
        return PartitionedRows(self._spark, df.schema, written_folders)

    def _in_writer(self, df: DataFrame) -> DataFrame:
        dataset_class = getattr(
            self._writer._jvm, "org.apache.spark.sql.classic.Dataset"
        )
        return DataFrame(
            dataset_class.ofRows(self._writer._jsparkSession, df._jdf.logicalPlan()),
            self._writer,
        )
