"""JDBC access to the relational database that serves the dashboard."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from footfall.session import is_local

_SETTING_PREFIX = "spark.footfall.database."
_ENVIRONMENT = {
    "url": "FOOTFALL_DATABASE_URL",
    "user": "FOOTFALL_DATABASE_USER",
    "password": "FOOTFALL_DATABASE_PASSWORD",
}

# Spark settings can override any of these. numPartitions limits the connections per write.
_DEFAULT_OPTIONS = {
    "numPartitions": "8",
    "batchsize": "5000",
    "preferTimestampNTZ": "true",
    "createTableColumnTypes": "cik VARCHAR(4000)",
}


@dataclass(frozen=True)
class Database:
    """A JDBC database client. Every table it reads or writes must have a `cik` column."""

    spark: SparkSession
    options: dict[str, str] = field(repr=False)

    @classmethod
    def configured(cls, spark: SparkSession) -> Database | None:
        """Return the configured database, or None if no URL is set.

        Each `spark.footfall.database.<option>` setting maps to the same Spark JDBC option.
        The url, user and password may also come from `FOOTFALL_DATABASE_*` environment variables.
        """
        options = {
            key: os.environ[name]
            for key, name in _ENVIRONMENT.items()
            if name in os.environ
        }
        for key, value in spark.conf.getAll.items():
            if key.startswith(_SETTING_PREFIX):
                options[key.removeprefix(_SETTING_PREFIX)] = value
        return cls(spark, {**_DEFAULT_OPTIONS, **options}) if "url" in options else None

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Overwrite a table with `df`."""
        writer = df.write.format("jdbc").options(**self.options, dbtable=table)
        writer.mode("overwrite").save()

    def read(self, table: str, split_points: Sequence[int] = ()) -> DataFrame:
        """Read a table in parallel, range-partitioned on `cik` at the ascending `split_points`."""
        keys = [f"'{split_point:010d}'" for split_point in split_points]
        lower_bounds = ["1 = 1", *(f'"cik" >= {key}' for key in keys)]
        upper_bounds = [*(f'"cik" < {key}' for key in keys), "1 = 1"]
        predicates = [
            f"{lower} AND {upper}" for lower, upper in zip(lower_bounds, upper_bounds)
        ]
        properties = {key: value for key, value in self.options.items() if key != "url"}
        return self.spark.read.jdbc(
            self.options["url"], table, predicates=predicates, properties=properties
        )

    def add_index(self, table: str, columns: Sequence[str]) -> None:
        """Create an index with a unique name, since index names persist across table renames."""
        quoted_columns = ", ".join(f'"{column}"' for column in columns)
        index_name = f"footfall_{uuid.uuid4().hex[:16]}"
        with self._transaction() as connection:
            _execute(
                connection, f"CREATE INDEX {index_name} ON {table} ({quoted_columns})"
            )

    def swap_in(self, staging_by_target: Mapping[str, str]) -> None:
        """Replace each target table by renaming its staging table, all in one transaction."""
        gateway = self.spark.sparkContext._gateway
        sql = gateway.jvm.org.apache.spark.sql
        dialect = sql.jdbc.JdbcDialects.get(self.options["url"])
        empty_namespace = gateway.new_array(gateway.jvm.java.lang.String, 0)
        with self._transaction() as connection:
            fold_case = (
                str.upper
                if connection.getMetaData().storesUpperCaseIdentifiers()
                else str
            )
            for target_table, staging_table in staging_by_target.items():
                if _has_table(connection, fold_case(target_table)):
                    _execute(connection, f"DROP TABLE {target_table}")
                staging_id, target_id = (
                    sql.connector.catalog.Identifier.of(
                        empty_namespace, fold_case(name)
                    )
                    for name in (staging_table, target_table)
                )
                _execute(connection, dialect.renameTable(staging_id, target_id))

    def query(self, statement: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return (
            self.spark.read.format("jdbc")
            .options(**self.options, query=statement)
            .load()
        )

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        """Yield a connection from Spark's JDBC factory; commit on success, roll back on error."""
        jvm = self.spark.sparkContext._jvm
        sql = jvm.org.apache.spark.sql
        scala_options = jvm.PythonUtils.toScalaMap(
            {**self.options, "dbtable": "unused"}
        )
        options = sql.execution.datasources.jdbc.JDBCOptions(scala_options)
        factory = sql.jdbc.JdbcDialects.get(
            self.options["url"]
        ).createConnectionFactory(options)
        with closing(factory.apply(-1)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            finally:
                connection.rollback()


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory database for test runs, using Spark's bundled Derby.

    It does not listen on a port, so tasks can only access it in local mode.
    """
    if not is_local(spark):
        raise ValueError(
            f"on a cluster, name a shared database in {_SETTING_PREFIX}url"
        )
    sc = spark.sparkContext
    sc.setSystemProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:footfall-{uuid.uuid4().hex}"
    try:
        yield Database(spark, {**_DEFAULT_OPTIONS, "url": f"{url};create=true"})
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            sc._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")


def _execute(connection: Any, sql: str) -> None:
    with closing(connection.createStatement()) as statement:
        statement.executeUpdate(sql)


def _has_table(connection: Any, table: str) -> bool:
    metadata = connection.getMetaData()
    with closing(
        metadata.getTables(None, connection.getSchema(), table, None)
    ) as result_set:
        return result_set.next()
