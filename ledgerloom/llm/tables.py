"""Tables in a corpus directory and the columns the jobs require.

- `documents`: `doc_id`, `text` and, for training language identification, `lang`
- `labels`: `doc_id` and `toxic` (0 or 1)
- `benchmark`: `item_id` and `text`
- `pages`: `page_id` and `url`
- `embeddings`: `vec_id` and `embedding`
- `conversations`: `conv_id`, `turn`, `role` and `text`
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
