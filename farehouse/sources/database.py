"""Read and write relational database tables over JDBC."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from farehouse.session import is_local
from farehouse.sources.paths import generate_unique_name

JDBC_CONF_PREFIX = "spark.farehouse.jdbc."
BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Database:
    """A JDBC database. `properties` holds credentials and any Spark JDBC data source options.

    Set `truncate` to False for a database whose TRUNCATE cannot be rolled back; DELETE is used instead.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    truncate: bool = True

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """The database at `spark.farehouse.jdbc.url`. Beside it may stand `maxConnections`, and properties."""
        settings = {
            key.removeprefix(JDBC_CONF_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if JDBC_CONF_PREFIX in key
        }
        if "url" not in settings:
            raise ValueError(
                f"Set {JDBC_CONF_PREFIX}url to a database that all executors can reach"
            )
        url = settings.pop("url")
        max_connections = settings.pop("maxConnections", cls.max_connections)
        return cls(url, settings, int(max_connections))

    def replace_rows(self, table: str, df: DataFrame) -> None:
        """Atomically overwrite a table's rows, preserving its definition. Create the table if it does not exist.

        Executors commit independently, so they write to a staging table. A single database transaction then empties
        the target and copies the staged rows, so the previous contents are preserved on failure.
        """
        staging_table = f"{table}_{generate_unique_name()}"
        self._append(table, df.limit(0))
        self._append(staging_table, df.limit(0))
        try:
            # Repartition so that Spark does not coalesce the whole scan and conversion to one task per connection.
            self._append(staging_table, df.repartition(self.max_connections))
            self._take_over(df, staging_table, table)
        finally:
            with self.transaction(df.sparkSession) as statement:
                statement.execute(f"DROP TABLE {staging_table}")

    def read(
        self, spark: SparkSession, table: str, predicates: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a table with one partition per SQL predicate. Each row must match exactly one of `predicates`."""
        reader = spark.read.options(preferTimestampNTZ=True, fetchsize=BATCH_SIZE)
        return reader.jdbc(
            self.url, table, predicates=predicates, properties=dict(self.properties)
        )

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        java = spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _append(self, table: str, df: DataFrame) -> None:
        writer = df.write.options(
            batchsize=BATCH_SIZE, numPartitions=self.max_connections
        )
        writer.jdbc(self.url, table, mode="append", properties=dict(self.properties))

    def _take_over(self, df: DataFrame, staging_table: str, table: str) -> None:
        expected_count = df.count()
        with self.transaction(df.sparkSession) as statement:
            quote = statement.getConnection().getMetaData().getIdentifierQuoteString()
            columns = ", ".join(f"{quote}{name}{quote}" for name in df.columns)
            statement.execute(
                f"TRUNCATE TABLE {table}" if self.truncate else f"DELETE FROM {table}"
            )
            insert_sql = (
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging_table}"
            )
            row_count = statement.executeLargeUpdate(insert_sql)
            # If an executor is lost just after committing, its task is retried and inserts duplicate rows.
            if row_count != expected_count:
                raise RuntimeError(
                    f"{row_count} rows reached {table} instead of {expected_count}; nothing was changed"
                )


@contextmanager
def open_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the configured database. In local mode, fall back to a temporary in-memory Derby database."""
    if spark.conf.get(f"{JDBC_CONF_PREFIX}url", None) or not is_local(spark):
        yield Database.from_settings(spark)
        return
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:farehouse_{generate_unique_name()}"
    try:
        yield Database(f"{url};create=true")
    finally:
        # Derby reports a successful drop as an error.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")
