"""Compute checksums of chunked texts without reassembling them."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

_BATCH_ROWS = 10_000


def sha256_of_pieces(
    chunks: DataFrame,
    keys: Sequence[str],
    text_columns: Sequence[str],
    count_columns: Sequence[str] = (),
    separator: str = "",
) -> DataFrame:
    """Group by `keys`, hashing each of `text_columns` and summing each of `count_columns`.

    Each hash is the hex SHA-256 of a text's chunks, ordered by `place` and joined by `separator`. A
    chunk flagged `is_whole` is hashed before the shuffle. Partial SHA-256 digests cannot be merged,
    so the other chunks stream through one task per text, one batch in memory at a time.
    """
    schema = chunks.select(*keys, *text_columns, *count_columns).schema

    def hash_group(group: Iterable[dict]) -> dict:
        first_chunk = next(iter(group))
        if first_chunk["is_whole"]:
            return first_chunk
        hashers = {
            name: hashlib.sha256(first_chunk[name].encode()) for name in text_columns
        }
        for chunk in group:
            for name in text_columns:
                hashers[name].update((separator + chunk[name]).encode())
            first_chunk |= {
                name: first_chunk[name] + chunk[name] for name in count_columns
            }
        return first_chunk | {name: hashers[name].hexdigest() for name in text_columns}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
        digests = (
            hash_group(group) for _, group in itertools.groupby(rows, itemgetter(*keys))
        )
        while output_rows := list(itertools.islice(digests, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(output_rows, to_arrow_schema(schema))

    is_whole = F.col("is_whole")
    prehashed_chunks = chunks.withColumns(
        {
            name: F.when(is_whole, F.sha2(name, 256)).otherwise(F.col(name))
            for name in text_columns
        }
    ).select(*schema.names, "place", "is_whole")
    sorted_chunks = prehashed_chunks.repartition(*keys).sortWithinPartitions(
        *keys, "place"
    )
    return sorted_chunks.mapInArrow(hash_partition, schema)
