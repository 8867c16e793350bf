"""Streaming sinks: checkpointed batch handlers and append-only tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.sources.files import Files
from ledgerloom.sources.literals import literal_table
from ledgerloom.sources.outputs import write_table

BatchHandler = Callable[[DataFrame, int], object]


def for_each_batch(
    stream: DataFrame, handler: BatchHandler, output_dir: str
) -> DataStreamWriter:
    """Build a writer that passes new and updated rows to `handler`. The caller sets the trigger."""
    writer = stream.writeStream.outputMode("update").foreachBatch(handler)
    return writer.option("checkpointLocation", f"{output_dir}/checkpoint")


class BatchLog:
    """An append-only Parquet table partitioned by batch ID, so replaying a batch is idempotent."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, batch bigint"

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch's rows and read them back."""
        return write_table(rows, self._path, f"batch={batch_id}")

    def read(self) -> DataFrame:
        if not Files(self._spark, self._path).exists(self._path):
            return literal_table(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(self._path)


class PartitionedBatchLog:
    """A `BatchLog` with partition pruning for lookups against earlier batches.

    Rows are partitioned by the `shelf` expression, then by batch ID. A read lists and opens only
    the requested partitions, so its cost does not grow with the rest of the history.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, shelf: Column
    ) -> None:
        self.shelf = shelf.cast("string")
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, shelf string, batch bigint"

    def append(
        self, rows: DataFrame, batch_id: int, order: Iterable[str], gather: bool = True
    ) -> None:
        """Write one batch's rows, sorted by `order` within each file to enable data skipping.

        `gather` rebalances the rows by the `shelf` partition column. This shuffle is unnecessary
        if each task already holds only a few partition values.
        """
        df = rows.withColumns({"shelf": self.shelf, "batch": F.lit(batch_id)})
        if gather:
            df = df.hint("rebalance", "shelf")
        sorted_df = df.sortWithinPartitions("shelf", "batch", *order)
        writer = sorted_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._path, "overwrite", ["shelf", "batch"])

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given `shelf` partitions, or the whole table if `partitions` is None."""
        names = Files(self._spark, self._path).names_in(self._path)
        existing = {
            name.removeprefix("shelf=") for name in names if name.startswith("shelf=")
        }
        selected = existing if partitions is None else existing.intersection(partitions)
        if not selected:
            return literal_table(self._spark, [], self._schema).drop("shelf")
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(
            *[f"{self._path}/shelf={value}" for value in selected]
        ).drop("shelf")
