"""JDBC access to relational database tables.

Executors write data through Spark's JDBC writer. Only short statements, such as truncates and row
counts, are issued from the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from cleansheet.functions.sql import quoted
from cleansheet.operators.columns import SchemaError, normalise_column_name
from cleansheet.runtime import create_scratch_folder

_ROWS_PER_STATEMENT = 5_000

# SQLSTATE class for integrity constraint violations.
_CONSTRAINT_VIOLATION = "23"

# Large pages speed up the temporary database. With no lock timeout, a blocked task waits for the lock holder to commit.
_TEMP_DATABASE_SETTINGS = {
    "derby.storage.pageSize": "32768",
    "derby.locks.waitTimeout": "-1",
}
_TEMP_DATABASE_CONNECTIONS = 4


class TableReferencedError(OSError):
    """Raised when a table cannot be emptied because foreign keys reference its rows."""


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL fragments. The defaults are standard SQL.

    Attributes:
        generated_id: The column type for an auto-generated identity column.
        timestamp: The column type for a timestamp without time zone.
        current_year: An expression for the current year, evaluated at query time.
        allow_ids: A statement that enables explicit inserts into ``{column}``, the identity column of
            ``{table}``, for the current connection. ``None`` if not required.
        forbid_ids: The statement that reverts ``allow_ids``.
    """

    generated_id: str = "BIGINT GENERATED BY DEFAULT AS IDENTITY"
    timestamp: str = "TIMESTAMP"
    current_year: str = "EXTRACT(YEAR FROM CURRENT_DATE)"
    allow_ids: str | None = None
    forbid_ids: str | None = None

    @staticmethod
    def of(url: str) -> Dialect:
        """Return the dialect for a JDBC URL."""
        return {"sqlserver": SQL_SERVER, "derby": DERBY}.get(
            url.removeprefix("jdbc:").partition(":")[0], Dialect()
        )


DERBY = Dialect(current_year="YEAR(CURRENT_DATE)")

SQL_SERVER = Dialect(
    generated_id="BIGINT IDENTITY",
    timestamp="DATETIME2",
    current_year="YEAR(CURRENT_TIMESTAMP)",
    allow_ids="SET IDENTITY_INSERT {table} ON",
    forbid_ids="SET IDENTITY_INSERT {table} OFF",
)


@dataclass(frozen=True)
class Database:
    """JDBC connection settings and the operations required for a full refresh.

    Attributes:
        spark: The Spark session.
        url: The JDBC URL.
        properties: JDBC properties, such as the user and password.
        connections: The maximum number of concurrent connections used to read or write a table.
        dialect: The SQL dialect.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    dialect: Dialect = Dialect()

    def check_connection(self) -> None:
        """Raise ``ConnectionError`` if the database is unreachable."""
        with self._connect():
            pass

    def execute(self, *statements: str) -> None:
        """Execute statements in a single transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
            except Py4JJavaError:
                connection.rollback()
                raise
            connection.commit()

    def numbers(self, query: str) -> list[int]:
        """Execute a single-row ``query`` and return its values as integers."""
        with self._connect() as connection:
            result_set = connection.createStatement().executeQuery(query)
            result_set.next()
            return [
                result_set.getLong(index)
                for index in range(1, result_set.getMetaData().getColumnCount() + 1)
            ]

    def quoted(self, *columns: str) -> list[str]:
        """Quote column names with the database's identifier quote character."""
        with self._connect() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString().strip()
        return [quote + column.replace(quote, quote * 2) + quote for column in columns]

    def has(self, name: str) -> bool:
        """Return whether the named table or view exists and is readable."""
        try:
            return bool(self._columns(name))
        except Py4JJavaError:
            return False

    def read(self, table: str, split_by: str) -> DataFrame:
        """Read a table in parallel, range-partitioned on the integer column ``split_by``."""
        (column,) = self.quoted(split_by)
        lower_bound, upper_bound = self.numbers(
            f"SELECT MIN({column}), MAX({column}) FROM {table}"
        )
        options = {"fetchsize": str(_ROWS_PER_STATEMENT), **self.properties}
        return self.spark.read.jdbc(
            self.url,
            table,
            split_by,
            lower_bound,
            upper_bound,
            self.connections,
            properties=options,
        )

    def create_table(self, table: str, template_df: DataFrame) -> None:
        """Create an empty table with the schema of ``template_df`` if it does not exist."""
        template_df.limit(0).write.jdbc(
            self.url, table, "ignore", dict(self.properties)
        )

    def bind(self, table: str, df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
        """Rename columns to match the target table, resolving them case-insensitively by name, then by alias.

        String columns are cast to the target type because undeclared spreadsheet columns are read as strings.

        Raises:
            SchemaError: If a column has no match in the table.
        """
        target_df = self.spark.read.jdbc(
            self.url,
            table,
            properties={"preferTimestampNTZ": "true", **self.properties},
        )
        target_columns = {
            normalise_column_name(column.name): column for column in target_df.schema
        }
        select_exprs, unmatched_columns = [], []
        for name, dtype in df.dtypes:
            column = target_columns.get(
                normalise_column_name(name)
            ) or target_columns.get(normalise_column_name(aliases.get(name, name)))
            if column is None:
                unmatched_columns.append(name)
                continue
            target_type = column.dataType.simpleString() if dtype == "string" else dtype
            select_exprs.append(
                f"CAST({quoted(name)} AS {target_type}) AS {quoted(column.name)}"
            )
        if unmatched_columns:
            raise SchemaError(
                f"The database table {table} has no column for {', '.join(unmatched_columns)}"
            )
        return df.selectExpr(*select_exprs)

    def empty(self, table: str) -> None:
        """Truncate the table, falling back to ``DELETE`` since tables referenced by foreign keys cannot be truncated.

        Raises:
            TableReferencedError: If the delete violates a foreign key constraint. No rows are deleted.
        """
        with suppress(Py4JJavaError):
            self.execute(f"TRUNCATE TABLE {table}")
            return
        try:
            self.execute(f"DELETE FROM {table}")
        except Py4JJavaError as error:
            if (error.java_exception.getSQLState() or "").startswith(
                _CONSTRAINT_VIOLATION
            ):
                raise TableReferencedError(
                    f"{table}: {error.java_exception.getMessage()}"
                ) from error
            raise

    def insert(self, table: str, df: DataFrame) -> None:
        """Add ``rows``, keeping their own values in an identity column too."""
        identity_columns = [
            name
            for name, is_identity in self._columns(table).items()
            if is_identity and name in df.columns
        ]
        if identity_columns and self.dialect.allow_ids:
            self._insert_with_ids(table, df, identity_columns[0])
        else:
            self._write(table, df)

    def _write(self, table: str, df: DataFrame) -> None:
        """Write ``df`` from the executors using batched inserts, with one transaction per task."""
        options = {
            "numPartitions": str(self.connections),
            "batchsize": str(_ROWS_PER_STATEMENT),
        }
        df.write.jdbc(self.url, table, "append", {**options, **self.properties})

    def _insert_with_ids(self, table: str, df: DataFrame, identity_column: str) -> None:
        """Insert via a staging table written by the executors, since identity insert is enabled for one connection only."""
        staging_table = f"{table}_{uuid.uuid4().hex[:8]}"
        column_list = ", ".join(self.quoted(*df.columns))
        format_args = {"table": table, "column": self.quoted(identity_column)[0]}
        self.create_table(staging_table, df)
        try:
            self._write(staging_table, df)
            self.execute(
                self.dialect.allow_ids.format(**format_args),
                f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging_table}",
                self.dialect.forbid_ids.format(**format_args),
            )
        finally:
            self.execute(f"DROP TABLE {staging_table}")

    def _columns(self, table: str) -> dict[str, bool]:
        """Map each of the table's column names to whether it is an identity column."""
        with self._connect() as connection:
            metadata = (
                connection.createStatement()
                .executeQuery(f"SELECT * FROM {table} WHERE 1 = 0")
                .getMetaData()
            )
            column_indexes = range(1, metadata.getColumnCount() + 1)
            return {
                metadata.getColumnLabel(index): metadata.isAutoIncrement(index)
                for index in column_indexes
            }

    @contextmanager
    def _connect(self) -> Iterator:
        java = self.spark._jvm.java
        jdbc_properties = java.util.Properties()
        for name, value in self.properties.items():
            jdbc_properties.setProperty(name, value)
        try:
            connection = java.sql.DriverManager.getConnection(self.url, jdbc_properties)
        except Py4JJavaError as error:
            raise ConnectionError(
                f"Cannot connect to the database: {error.java_exception.getMessage()}"
            ) from error
        try:
            yield connection
        finally:
            connection.close()


@contextmanager
def trial_database(spark: SparkSession) -> Iterator[Database]:
    """Yield an empty embedded database for testing a load in local mode.

    It uses the Derby engine bundled with Spark and opens no port, so executors in other processes
    cannot connect to it.
    """
    scratch_uri = urlparse(create_scratch_folder(spark, "database"))
    if scratch_uri.scheme != "file":
        raise RuntimeError(
            "A trial database needs a single-machine session. Pass the database to load instead."
        )
    java_system = spark._jvm.java.lang.System
    if java_system.getProperty("derby.stream.error.file") is None:
        java_system.setProperty(
            "derby.stream.error.file", f"{scratch_uri.path}/derby.log"
        )

    def shut_down() -> None:
        # Derby signals a successful shutdown by raising a connection error.
        with suppress(ConnectionError):
            Database(spark, f"{url};shutdown=true").check_connection()

    url = f"jdbc:derby:{scratch_uri.path}/trial"
    Database(spark, f"{url};create=true").execute(
        *(
            f"CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('{key}', '{value}')"
            for key, value in _TEMP_DATABASE_SETTINGS.items()
        )
    )
    # The settings take effect when the next connection restarts the database.
    shut_down()
    try:
        yield Database(
            spark, url, connections=_TEMP_DATABASE_CONNECTIONS, dialect=DERBY
        )
    finally:
        shut_down()
