"""Read and write serving tables in a JDBC database."""

import logging
import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from moodwire.workspace import cached, is_local_master

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.moodwire.jdbc."
MAX_LOAD_ATTEMPTS = 3
ROWS_PER_READER = 250_000
# Derby writers contend for a table's last page, so higher parallelism only slows writes down.
EMBEDDED_WRITERS = 2
# The change type column and its values.
ACTION_COLUMN = "action"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"

# The SQLSTATE that Derby raises after successfully dropping a database.
_DERBY_DROPPED_SQLSTATE = "08006"


@dataclass(frozen=True)
class Database:
    """A JDBC client configured with a URL, extra Spark JDBC options and a write parallelism limit.

    Spark commits each partition separately, so a task that fails right after committing writes
    duplicates on retry. Loads therefore write to a staging table, validate its row count, and
    then copy the rows into the serving table in a single transaction.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    writers: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Build a client from ``spark.moodwire.jdbc.*`` settings; return None if no URL is set."""
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            return None
        url = options.pop("url")
        writers = int(options.pop("writers", cls.writers))
        return cls(spark, url, options, writers)

    @classmethod
    def required(cls, spark: SparkSession) -> "Database":
        database = cls.from_settings(spark)
        if database is None:
            raise ValueError(f"set {SETTINGS_PREFIX}url to serve to a database")
        return database

    def read(self, table: str) -> DataFrame:
        """Read a small table or a parenthesised, aliased subquery over a single connection."""
        return self.spark.read.jdbc(self.url, table, properties=self._options())

    def read_in_ranges(self, table: str, partition_column: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on a numeric, date or timestamp column."""
        quoted_column = self.quoted(partition_column)
        stats_query = f"(SELECT COUNT(*) AS n, MIN({quoted_column}) AS low, MAX({quoted_column}) AS high FROM {table}) t"
        n_rows, low, high = (
            self.read(stats_query)
            .selectExpr("n", "string(low)", "string(high)")
            .first()
        )
        if low is None or n_rows <= ROWS_PER_READER:
            return self.read(table)
        n_partitions = min(self.writers, math.ceil(n_rows / ROWS_PER_READER))
        reader = self.spark.read.options(
            partitionColumn=partition_column,
            lowerBound=low,
            upperBound=high,
            numPartitions=n_partitions,
        )
        return reader.jdbc(self.url, table, properties=self._options())

    def quoted(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        return dialect.quoteIdentifier(column)

    def count(self, table: str) -> int:
        return self.read(f"(SELECT COUNT(*) AS n FROM {table}) counted").first()[0]

    def create(self, table: str, columns: Mapping[str, str]) -> None:
        """Create ``table`` from the given SQL column definitions if it does not exist."""
        with self._connection() as connection:
            try:
                connection.createStatement().executeQuery(
                    f"SELECT 1 FROM {table} WHERE 1 = 0"
                )
            except Py4JJavaError:
                column_ddl = ", ".join(
                    f"{self.quoted(name)} {sql}" for name, sql in columns.items()
                )
                connection.createStatement().executeUpdate(
                    f"CREATE TABLE {table} ({column_ddl})"
                )

    def load(
        self,
        df: DataFrame,
        table: str,
        replace: bool = False,
        column_types: str | None = None,
    ) -> None:
        """Append ``df`` to ``table`` or replace its contents, creating the table if needed."""
        df.limit(0).write.jdbc(self.url, table, "append", self._options(column_types))
        delete_statements = [f"DELETE FROM {table}"] if replace else []
        self._write(
            df,
            table,
            lambda staging: [
                *delete_statements,
                self._copy(df.columns, staging, table),
            ],
        )

    def apply(
        self, changes: DataFrame, table: str, key: str, update_columns: Sequence[str]
    ) -> None:
        """Apply ``changes`` as inserts, updates or deletes, based on their ``action`` column.

        Updates modify only ``update_columns``. The ``key`` column must uniquely identify a row of
        ``table`` with a string of at most 64 characters.
        """
        quoted_key = self.quoted(key)
        quoted_action = self.quoted(ACTION_COLUMN)

        def build_statements(staging: str) -> list[str]:
            match_clause = (
                f"FROM {staging} s WHERE s.{quoted_key} = {table}.{quoted_key}"
            )
            assignments = (
                f"{name} = (SELECT s.{name} {match_clause})"
                for name in map(self.quoted, update_columns)
            )
            action_predicate = f"EXISTS (SELECT 1 {match_clause} AND s.{quoted_action} = '{{}}')".format
            insert_sql = self._copy(changes.drop(ACTION_COLUMN).columns, staging, table)
            return [
                f"CREATE UNIQUE INDEX key_{uuid.uuid4().hex[:12]} ON {staging} ({quoted_key})",
                f"DELETE FROM {table} WHERE {action_predicate(DELETED)}",
                f"UPDATE {table} SET {', '.join(assignments)} WHERE {action_predicate(UPDATED)}",
                f"{insert_sql} WHERE {quoted_action} = '{INSERTED}'",
            ]

        self._write(
            changes,
            table,
            build_statements,
            f"{key} VARCHAR(64), {ACTION_COLUMN} VARCHAR(8)",
        )

    def execute(self, *statements: str) -> None:
        """Run SQL statements in one transaction."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except Py4JJavaError:
                connection.rollback()
                raise

    def _options(self, column_types: str | None = None) -> dict[str, str]:
        type_options = {"createTableColumnTypes": column_types} if column_types else {}
        return {
            "batchsize": "10000",
            "fetchsize": "10000",
            **self.options,
            **type_options,
        }

    def _copy(self, columns: Sequence[str], source: str, target: str) -> str:
        column_list = ", ".join(map(self.quoted, columns))
        return (
            f"INSERT INTO {target} ({column_list}) SELECT {column_list} FROM {source}"
        )

    def _write(
        self,
        df: DataFrame,
        table: str,
        build_statements: Callable[[str], list[str]],
        column_types: str | None = None,
    ) -> None:
        """Stage ``df``, validate the row count, then run the SQL built for the staging table."""
        with cached(df.repartition(self.writers)) as repartitioned_df:
            expected_count = repartitioned_df.count()
            for _ in range(MAX_LOAD_ATTEMPTS):
                with self._staged(
                    repartitioned_df, table, self._options(column_types)
                ) as staging:
                    if self.count(staging) == expected_count:
                        self.execute(*build_statements(staging))
                        log.info("wrote %d rows to %s", expected_count, table)
                        return
                log.warning(
                    "a repeated task staged rows of %s twice; starting over", table
                )
        raise RuntimeError(
            f"{MAX_LOAD_ATTEMPTS} attempts to stage exactly the rows of {table} failed"
        )

    @contextmanager
    def _staged(
        self, df: DataFrame, table: str, options: dict[str, str]
    ) -> Iterator[str]:
        staging = f"{table}_load_{uuid.uuid4().hex[:12]}"
        df.limit(0).write.jdbc(self.url, staging, "error", options)
        try:
            df.write.jdbc(self.url, staging, "append", options)
            yield staging
        finally:
            self.execute(f"DROP TABLE {staging}")

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()


def open_database(spark: SparkSession) -> AbstractContextManager[Database]:
    """Open the configured database, falling back to an in-memory one for dry runs."""
    database = Database.from_settings(spark)
    return nullcontext(database) if database else embedded_database(spark)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty in-memory Derby database in the local session's JVM, for dry runs."""
    if not is_local_master(spark):
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
        )
    # Errors are raised as exceptions, so suppress Derby's log file in the working directory.
    properties = spark._jvm.java.lang.System.getProperties()
    properties.putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:moodwire_{uuid.uuid4().hex}"
    Database(spark, f"{url};create=true").execute()
    try:
        yield Database(spark, url, writers=EMBEDDED_WRITERS)
    finally:
        try:
            Database(spark, f"{url};drop=true").execute()
        except Py4JJavaError as exc:
            if exc.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise
