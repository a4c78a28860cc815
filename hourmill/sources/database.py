"""JDBC reads and upserts for relational databases.

Executors transfer rows to and from the database in parallel. Row values are always sent as bound parameters.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructField

from hourmill.errors import DatabaseError, require_arguments
from hourmill.functions.text import checked_name
from hourmill.functions.times import microsecond_text
from hourmill.schemas import TEXT, TIME, TableSpec
from hourmill.session import java_class
from hourmill.sources import folders
from hourmill.sources.dialects import DERBY, POSTGRES, Dialect, quoted

SETTING_PREFIX = "spark.hourmill.database."
JDBC_BATCH_SIZE = 10_000


@contextmanager
def _redact_errors(action: str) -> Iterator[None]:
    """Re-raise database errors with only their exception names, since messages may contain credentials or row data."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as exc:
        exception_names = dict.fromkeys(
            re.findall(r"\b(?:java|org|com)\.[\w.]+\.(\w+Exception)\b", str(exc))
        )
        raise DatabaseError(
            f"could not {action}: {', '.join(exception_names) or type(exc).__name__}"
        ) from None


@dataclass(frozen=True)
class Database:
    """A database reachable from every executor. ``connections`` limits how many connections a job may open.

    The JDBC driver must be on the classpath when Spark's JVMs start.
    """

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    user: str = field(repr=False)
    password: str = field(repr=False)
    connections: int = 8

    def __post_init__(self) -> None:
        require_arguments(url=self.url, user=self.user, password=self.password)

    @classmethod
    def postgres(
        cls,
        spark: SparkSession,
        dbname: str,
        host: str,
        port: int,
        user: str,
        password: str,
    ) -> Database:
        """Build a ``Database`` from PostgreSQL connection settings."""
        require_arguments(
            dbname=dbname, host=host, port=port, user=user, password=password
        )
        url = f"jdbc:postgresql://{host}:{port}/{dbname}?reWriteBatchedInserts=true"
        return cls(spark, url, user, password)

    @property
    def dialect(self) -> Dialect:
        """The SQL dialect of this database."""
        return DERBY if self.url.startswith("jdbc:derby:") else POSTGRES

    def read(self, table: str, spec: TableSpec) -> DataFrame:
        """Read a table in parallel, with one primary key range per connection."""
        subquery = f"({self.dialect.select(table, spec)}) AS extracted"
        with _redact_errors(f"read {table}"):
            predicates = self._key_ranges(table, spec.schema[spec.key[0]])
            df = self.spark.read.jdbc(
                self.url, subquery, predicates=predicates, properties=self._properties()
            )
        return df.select(
            *(df[column.name].cast(column.dataType) for column in spec.schema)
        )

    def extract(self, table: str, spec: TableSpec, folder: str) -> DataFrame:
        """Extract a table to a new Parquet folder and return a DataFrame backed by it."""
        df = self.read(table, spec)
        with _redact_errors(f"extract {table}"):
            return folders.materialize(df, folder)

    def ensure_table(self, table: str, spec: TableSpec, uuid_key: bool = False) -> None:
        """Create a table with its primary key if it does not exist. ``uuid_key`` uses the database's UUID type."""
        if not self.has_table(table):
            self.execute(self.dialect.create_table(table, spec, uuid_key))

    def upsert(
        self, table: str, spec: TableSpec, batch_df: DataFrame, run_id: str
    ) -> None:
        """Upsert a batch with unique keys through a per-run staging table, merging in one transaction.

        Executors write to the staging table. A task retried after committing leaves duplicates there,
        which the merge ignores, so executor loss is safe at any point. Strings are cast for columns
        that the target table declares as UUID.
        """
        staging_table = checked_name(f"{table}_stage_{run_id}")
        self.ensure_table(table, spec)
        self.drop_table(staging_table)
        self.execute(self.dialect.create_stage(staging_table, spec))
        ts_exprs = {
            column.name: microsecond_text(column.name)
            for column in spec.schema
            if column.dataType == TIME
        }
        staging_df = (
            batch_df.select(*spec.schema.names)
            .withColumns(ts_exprs)
            .repartition(self.connections, *spec.key)
        )
        with _redact_errors(f"fill {staging_table}"):
            staging_df.write.jdbc(self.url, staging_table, "append", self._properties())
        types = self._column_types(table)
        uuid_columns = [
            name
            for name in spec.schema.names
            if name in types and types[name] == self.dialect.uuid
        ]
        self.execute(*self.dialect.merge(table, staging_table, spec, uuid_columns))
        self.drop_table(staging_table)

    def has_table(self, table: str) -> bool:
        """Return whether a table exists. Other failures, such as a missing permission, raise an error."""
        return bool(self._column_types(table))

    def _column_types(self, table: str) -> dict[str, str]:
        """Return SQL type names by column name, or an empty dict if the table does not exist."""
        query = f"SELECT * FROM {checked_name(table)} WHERE 1 = 0"
        with self._connection() as connection, _redact_errors(f"look at {table}"):
            try:
                metadata = (
                    connection.createStatement().executeQuery(query).getMetaData()
                )
            except Py4JJavaError as exc:
                if exc.java_exception.getSQLState() in self.dialect.missing_states:
                    return {}
                raise
            indices = range(1, metadata.getColumnCount() + 1)
            return {
                metadata.getColumnName(index): metadata.getColumnTypeName(index).upper()
                for index in indices
            }

    def drop_table(self, table: str) -> None:
        """Drop a table if it exists."""
        if self.has_table(table):
            self.execute(f"DROP TABLE {table}")

    def execute(self, *statements: str) -> None:
        """Execute statements in a single transaction."""
        with self._connection() as connection, _redact_errors("run a statement"):
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        """Yield a JDBC connection, rolling back uncommitted changes and closing it on exit."""
        with _redact_errors("connect"):
            driver_manager = java_class(self.spark, "java.sql.DriverManager")
            connection = driver_manager.getConnection(
                self.url, self.user, self.password
            )
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            with _redact_errors("disconnect"):
                connection.rollback()
                connection.close()

    def _properties(self) -> dict[str, str]:
        batch_size = str(JDBC_BATCH_SIZE)
        return {
            "user": self.user,
            "password": self.password,
            "fetchsize": batch_size,
            "batchsize": batch_size,
        }

    def _key_ranges(self, table: str, key_field: StructField) -> list[str]:
        """Build disjoint range predicates covering all keys. UUIDs and dense integers are distributed evenly."""
        key_col = quoted(key_field.name)
        indices = range(1, self.connections)
        boundaries = []
        if key_field.dataType == TEXT:
            boundaries = [
                f"'{i * 16**8 // self.connections:08x}-0000-0000-0000-000000000000'"
                for i in indices
            ]
        elif isinstance(key_field.dataType, IntegralType):
            min_max_query = f"(SELECT MIN({key_col}) AS lowest, MAX({key_col}) AS highest FROM {table}) AS extremes"
            low, high = self.spark.read.jdbc(
                self.url, min_max_query, properties=self._properties()
            ).first()
            boundaries = [
                low + (high - low) * i // self.connections
                for i in indices
                if low is not None
            ]
        if not boundaries:
            return ["1 = 1"]
        inner_ranges = [
            f"{key_col} >= {low} AND {key_col} < {high}"
            for low, high in pairwise(boundaries)
        ]
        return [
            f"({key_col} < {boundaries[0]} OR {key_col} IS NULL)",
            *inner_ranges,
            f"{key_col} >= {boundaries[-1]}",
        ]


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary Derby database in the driver JVM. Local mode only, as other processes cannot access it."""
    temp_dir = folders.local_folder()
    java_class(spark, "java.lang.System").getProperties().putIfAbsent(
        "derby.stream.error.file", f"{temp_dir}/derby.log"
    )
    url = f"jdbc:derby:{folders.reserve_folder(temp_dir + '/database')}"
    password = secrets.token_hex(8)
    Database(spark, f"{url};create=true", "app", password).execute()
    try:
        yield Database(spark, url, "app", password)
    finally:
        # Derby reports a clean shutdown as an error.
        with suppress(DatabaseError):
            Database(spark, f"{url};shutdown=true", "app", password).execute()


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database configured by ``spark.hourmill.database.{url,user,password,connections}``."""
    url, user, password = (
        spark.conf.get(SETTING_PREFIX + name, None)
        for name in ("url", "user", "password")
    )
    connections = (
        spark.conf.get(SETTING_PREFIX + "connections", None) or Database.connections
    )
    return Database(spark, url, user, password, int(connections))


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the configured database, falling back to an embedded one in local mode if none is configured."""
    is_local_mode = re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
    if is_local_mode and not spark.conf.get(SETTING_PREFIX + "url", None):
        with embedded_database(spark) as database:
            yield database
    else:
        yield get_configured_database(spark)
