"""Builders and assertions for small test corpora. All text here and in these tests is synthetic."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.plain_sql import load_sql
from ledgerloom.sources.literals import literal_table

CORPUS_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "_work0",
        "_WORK1",
        "_lane",
        "all",
        "block",
        "component",
        "count",
        "hash",
        "key",
        "label",
    ),
    *(
        "leader",
        "line",
        "node",
        "others",
        "start",
        "text_key",
        "toxic",
        "word",
        "words",
        "a.b",
    ),
)


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return null, blank, very long and duplicate documents. Regular IDs start at 900."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "one"),
        (904, "Éé İß ǅ 梦 🙂 a\u00a0b \x00 \u2028"),
        (905, generate_text(905, 30_000)),
        (906, generate_text(906, 40)),
        (906, generate_text(906, 40)),
        (907, generate_text(907, 40)),
        (907, generate_text(908, 40)),
        (None, generate_text(906, 40)),
        (None, None),
        (2**62, generate_text(908, 40)),
        (-5, "x" * 3000),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return literal_table(spark, rows, "doc_id long, text string")


def conversations(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return literal_table(spark, rows, CORPUS_SCHEMAS["conversations"])


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def with_conflicting_columns(df: DataFrame, *overwritten_columns: str) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` to `df`, plus columns the operator is expected to overwrite."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*CONFLICTING_COLUMNS, *overwritten_columns)}
    )


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}


def collect_as_dicts(df: DataFrame) -> list[dict]:
    assert len(set(df.columns)) == len(df.columns)
    return df.toArrow().to_pylist()


def to_sorted_tuples(rows: Iterable[dict | Sequence], *columns: str) -> list[tuple]:
    """Convert rows to tuples in a null-safe sort order, optionally selecting only `columns`."""
    return sorted(
        (tuple(row[c] for c in columns) if columns else tuple(row) for row in rows),
        key=repr,
    )


def build_component_lookup(
    edges: Iterable[tuple[int, int]],
) -> Callable[[int | None], int | None]:
    parents: dict[int, int] = {}

    def find_root(node: int | None) -> int | None:
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        if min_root != max_root:
            parents[max_root] = min_root
    return find_root


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables as Parquet. Short rows are null-padded; omitted tables are empty."""
    for name, schema in CORPUS_SCHEMAS.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        rows = [dict(zip(arrow_schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    assert_matches_statement(df, load_sql(f"llm/{query_name}"), data_dir)


def assert_matches_statement(df: DataFrame, query: str, data_dir: str) -> None:
    connection = duckdb.connect()
    for table in CORPUS_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(query)
    assert df.columns == expected.columns
    assert to_sorted_tuples(df.collect()) == to_sorted_tuples(expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
