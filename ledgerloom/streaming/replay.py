"""Backfill a streaming job from a stored table, processing new rows incrementally on later runs."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from ledgerloom.sources.csv_files import LOSSLESS_CSV
from ledgerloom.sources.files import Files
from ledgerloom.workspace import materialize

BATCH_BYTES_SETTING = "spark.ledgerloom.stream.batchBytes"
DEFAULT_BATCH_BYTES = 8 << 30

_MIN_FILES = 3
# A batch may consist of a few large files. Small row groups keep read parallelism high.
_FORMAT_OPTIONS = {"parquet": {"parquet.block.size": 2**21}, "csv": LOSSLESS_CSV}


def replay(
    df: DataFrame,
    job: Callable[[DataFrame], DataStreamWriter],
    output_dir: str,
    file_format: str = "parquet",
) -> None:
    """Run the streaming `job` on every row of `df` that is not yet in `<output_dir>/inbox`.

    Later calls process only new rows, and an interrupted run resumes where it stopped. Deletes in
    the source are not propagated. A live feed can write to the same inbox.

    A single file is processed first so that a broken job fails fast. The job then resumes from its
    checkpoint for the rest, with batch size capped at the smaller of
    `spark.ledgerloom.stream.batchBytes` and half of the backlog.
    """
    spark = df.sparkSession
    options = {**_FORMAT_OPTIONS[file_format], "recursiveFileLookup": True}
    fs = Files(spark, output_dir)
    inbox_dir = f"{output_dir}/inbox"
    run_id = uuid.uuid4().hex
    if fs.names_in(inbox_dir):
        existing = spark.read.load(inbox_dir, file_format, df.schema, **options)
        df = materialize(df.exceptAll(existing))
    staging_dir = f"{output_dir}/waiting/{run_id}"
    rows_per_file = math.ceil(df.count() / _MIN_FILES)
    df.write.option("maxRecordsPerFile", rows_per_file).save(
        staging_dir, file_format, **options
    )
    fs.make_folder(inbox_dir)

    max_bytes = int(spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)))
    reader = spark.readStream.option(
        "maxBytesPerTrigger", min(max_bytes, fs.size(staging_dir) // 2 + 1)
    )
    stream = reader.load(inbox_dir, file_format, df.schema, **options)
    writer = job(stream).trigger(availableNow=True)
    first_file = next(
        name for name in fs.names_in(staging_dir) if name.startswith("part-")
    )
    for source_path, name in (
        (f"{staging_dir}/{first_file}", first_file),
        (staging_dir, run_id),
    ):
        fs.move(source_path, f"{inbox_dir}/{name}")
        writer.start().awaitTermination()
