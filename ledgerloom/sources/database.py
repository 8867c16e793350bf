"""Relational database access using Spark JDBC for data and a direct connection for statements."""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

URL_SETTING = "spark.ledgerloom.database.url"
CONNECTIONS_SETTING = "spark.ledgerloom.database.connections"
CREDENTIAL_VARIABLES = {
    "user": "LEDGERLOOM_DB_USER",
    "password": "LEDGERLOOM_DB_PASSWORD",
}

# Derby ships with Spark and runs in-process, so only a local session can use it.
EMBEDDED_URL = "jdbc:derby:memory:ledgerloom;create=true"

# Standard SQLSTATE class codes.
DATA_ERROR_SQLSTATES = ("22", "23")
UNKNOWN_NAME_SQLSTATES = ("42", "3F")

_BATCH_ROWS = "10000"


def sql_literal(value: str | int | None) -> str:
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return "NULL" if value is None else str(value)


@dataclass(frozen=True)
class Database:
    """JDBC client for the database at `url`, limited to `connections` concurrent tasks."""

    spark: SparkSession
    url: str
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> Database:
        """Create a client from the session config, defaulting to embedded Derby in local mode."""
        if url := spark.conf.get(URL_SETTING, None):
            return cls(
                spark,
                url,
                int(spark.conf.get(CONNECTIONS_SETTING, str(cls.connections))),
            )
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        # Additional writers would only contend for the embedded database's locks.
        return cls(spark, EMBEDDED_URL, connections=2)

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    @property
    def text_type(self) -> str:
        """The SQL type for variable-length text that can be used in a key."""
        return "VARCHAR(32672)" if self.is_derby else "TEXT"

    @contextmanager
    def transaction(self, keep: bool = True) -> Iterator[Callable[[str], object]]:
        """Yield a function that executes statements in a single transaction.

        Commits on success if `keep` is true, and rolls back otherwise.
        """
        java = self.spark.sparkContext._jvm.java
        properties = java.util.Properties()
        for name, value in self._credentials().items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement().execute
            if keep:
                connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def fails(
        self, statement: str, sqlstates: Sequence[str], setup: Sequence[str] = ()
    ) -> bool:
        """Return whether `statement` fails with one of the SQLSTATE classes in `sqlstates`.

        The `setup` statements run first. The transaction is always rolled back.
        """
        with self.transaction(keep=False) as execute:
            for setup_statement in setup:
                execute(setup_statement)
            try:
                execute(statement)
            except Py4JJavaError as error:
                cause = error.java_exception
                gateway = self.spark.sparkContext._gateway
                is_sql_error = is_instance_of(gateway, cause, "java.sql.SQLException")
                if is_sql_error and (cause.getSQLState() or "")[:2] in sqlstates:
                    return True
                raise
        return False

    def has_table(self, table: str) -> bool:
        return not self.fails(
            f"SELECT 1 FROM {table} WHERE 1 = 0", UNKNOWN_NAME_SQLSTATES
        )

    def stage(self, table: str, df: DataFrame) -> None:
        """Write `df` to a new, unconstrained staging table. Task retries may insert duplicates."""
        # Shuffle so that the connection limit does not also reduce upstream parallelism.
        writer = df.repartition(self.connections, *df.columns).write
        if self.is_derby:
            # Derby's default text type does not support comparison or grouping.
            types = [
                f"{name} {self.text_type}"
                for name, dtype in df.dtypes
                if dtype == "string"
            ]
            writer = writer.option("createTableColumnTypes", ", ".join(types))
        writer.jdbc(self.url, table, properties=self._properties())

    def read(
        self, table: str, column: str = "", boundaries: Sequence[str] = ()
    ) -> DataFrame:
        """Read a table, optionally in parallel by range-partitioning on `column`.

        `boundaries` must be sorted and `column` must be non-null.
        """
        conditions = [
            f'"{column}" >= {sql_literal(boundary)}' for boundary in boundaries
        ]
        ranges = itertools.pairwise(["1 = 1", *conditions, "1 = 0"])
        predicates = [f"{lower} AND NOT ({upper})" for lower, upper in ranges]
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._properties()
        )

    def borders(self, table: str, column: str) -> list[str]:
        """Return boundaries that split a table into equal-sized partitions, one per connection."""
        total = self.count(table)
        query = f'SELECT "{column}" FROM {table} ORDER BY "{column}"'
        offsets = sorted(
            {total * i // self.connections for i in range(self.connections)} - {0}
        )
        return [
            self._value(f"{query} OFFSET {n} ROWS FETCH FIRST ROW ONLY")
            for n in offsets
        ]

    def count(self, table: str) -> int:
        """Return the table's row count, computed in the database."""
        return self._value(f"SELECT COUNT(*) AS row_count FROM {table}")

    def _value(self, query: str) -> str | int:
        reader = self.spark.read.format("jdbc")
        return reader.load(url=self.url, query=query, **self._properties()).first()[0]

    def _properties(self) -> dict[str, str]:
        return {
            "batchsize": _BATCH_ROWS,
            "fetchsize": _BATCH_ROWS,
            **self._credentials(),
        }

    def _credentials(self) -> dict[str, str]:
        return {
            option: os.environ[env_var]
            for option, env_var in CREDENTIAL_VARIABLES.items()
            if env_var in os.environ
        }
