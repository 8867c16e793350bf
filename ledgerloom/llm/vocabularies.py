"""Load tokenizer files and broadcast them to the executors."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_VOCABULARY_BYTES = 64 << 20


def read_vocabulary(path: str | None, default_filename: str) -> bytes:
    """Read the file at `path`, or `default_filename` under `TOKENIZER_DIR` if no path is given.

    The file only needs to exist on the driver.
    """
    if not path and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"give a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR} to the folder of {default_filename}"
        )
    file = (
        Path(path)
        if path
        else Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_filename)
    )
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is too large for a tokenizer vocabulary")
    return file.read_bytes()


def broadcast_vocabulary(
    spark: SparkSession, path: str | None, default_filename: str
) -> Broadcast[bytes]:
    return spark.sparkContext.broadcast(read_vocabulary(path, default_filename))
