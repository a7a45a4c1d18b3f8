"""Intermediate tables in the folder all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cardwatch.session import fresh_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


class Scratch:
    """Tables of one run, each written once and reread by later steps.

    A written table cuts the lineage: a lost executor costs the tasks it ran, not
    the steps before. The shuffle files of a step go as soon as its table is
    written, so the disk holds one step's shuffle at a time.
    """

    def __init__(self, spark: SparkSession, label: str, batch_bytes: int | None = None):
        """``batch_bytes`` limits the Arrow batches that Python functions of the steps get."""
        self.spark = spark
        self._settings = {_SHUFFLE_CLEANUP: "true"} | ({_BATCH_BYTES: str(batch_bytes)} if batch_bytes else {})
        self.folder = fresh_folder(spark, label)
        self._tables: list[tuple[DataFrame, str]] = []

    @contextmanager
    def limits(self) -> Iterator[None]:
        """Run steps that give their result to the driver under the same settings as stored ones."""
        before = {name: self.spark.conf.get(name, None) for name in self._settings}
        try:
            for name, value in self._settings.items():
                self.spark.conf.set(name, value)
            yield
        finally:
            for name, value in before.items():
                if value is None:
                    self.spark.conf.unset(name)
                else:
                    self.spark.conf.set(name, value)

    def keep(self, frame: DataFrame) -> DataFrame:
        """Write ``frame`` and return it as read from the shared folder."""
        path = f"{self.folder}/{len(self._tables):03d}"
        with self.limits():
            frame.write.parquet(path)
        kept = self.spark.read.schema(frame.schema).parquet(path)
        self._tables.append((kept, path))
        return kept

    def drop(self, kept: DataFrame) -> None:
        """Delete a table that this object wrote and that nothing will read again."""
        written = next(path for table, path in self._tables if table is kept)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(written)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
