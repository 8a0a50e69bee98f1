"""JDBC tables with idempotent writes, so retries never create duplicate rows.

Executors load a staging table in parallel, then a single transaction moves its rows to the target.
Only standard SQL is used. The database's JDBC driver JAR must be on Spark's classpath.

Session settings ``spark.wickflow.jdbc.<name>`` are passed as connection properties, such as ``user``,
``password`` and ``driver``. Two are consumed by this module instead: ``maxConnections`` and ``keyWidth``
(the maximum length of a string key column).
"""

import datetime as dt
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from wickflow.functions.times import within_days
from wickflow.session import get_settings_by_prefix
from wickflow.sources.revisions import REVISION_COLUMN, MergeRule

JDBC_CONFIG_PREFIX = "spark.wickflow.jdbc."

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z0-9_-]+")


def _quote_identifier(name: str) -> str:
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(f"not a plain SQL name: {name!r}")
    return f'"{name}"'


class DatabaseTable:
    """A JDBC table, created on first write. See ``tables.Table`` for the interface."""

    def __init__(self, spark: SparkSession, url: str, name: str):
        self._spark = spark
        self._url = url
        self._name = name
        self._table = _quote_identifier(name)
        self._properties = get_settings_by_prefix(spark, JDBC_CONFIG_PREFIX)
        self._max_connections = int(self._properties.pop("maxConnections", 16))
        self._key_width = int(self._properties.pop("keyWidth", 1024))

    def exists(self) -> bool:
        return self._has_table(self._name)

    def read(
        self,
        schema: StructType,
        first_day: dt.date | None = None,
        last_day: dt.date | None = None,
    ) -> DataFrame:
        rows = self._scan().where(within_days("bar_time", first_day, last_day))
        rows = rows.withColumns(
            {name: F.lit(None) for name in schema.names if name not in rows.columns}
        )
        # Even a redundant cast on a string column would prevent predicate pushdown.
        mismatched_fields = [
            field
            for field in schema
            if field.dataType != rows.schema[field.name].dataType
        ]
        casts = {
            field.name: F.col(field.name).cast(field.dataType)
            for field in mismatched_fields
        }
        return rows.withColumns(casts).select(*schema.names)

    def read_around(self, schema: StructType, candidates: DataFrame) -> DataFrame:
        if not self.exists():
            return candidates.limit(0).to(schema)
        time_bounds = candidates.agg(
            F.unix_micros(F.min("bar_time")), F.unix_micros(F.max("bar_time"))
        ).first()
        min_time, max_time = (
            F.timestamp_micros(F.lit(micros).cast("long")) for micros in time_bounds
        )
        return self.read(schema).where(F.col("bar_time").between(min_time, max_time))

    def days(self) -> list[dt.date]:
        return []

    def create(self, rows: DataFrame) -> None:
        if self.exists():
            raise FileExistsError(f"the table {self._name} exists already")
        self.publish(rows)

    def append_once(self, rows: DataFrame, label: str) -> None:
        if log_insert := self._record_of_new(label):
            with self._staged(rows) as (_, insert_sql):
                self._transact(log_insert, insert_sql)

    append_by_day = append_once

    def load(self, rows: DataFrame, key: Sequence[str]) -> None:
        self.merge(rows, MergeRule(key))

    def merge(
        self, changes: DataFrame, rule: MergeRule, label: str | None = None
    ) -> None:
        log_inserts = [self._record_of_new(label)] if label else []
        if not all(log_inserts):
            return
        if (rule.order or rule.totals) and self.exists():
            existing_rows = (
                self.read_around(changes.schema, changes)
                if "bar_time" in rule.key
                else self.read(changes.schema)
            )
            existing_rows = existing_rows.join(
                changes, list(rule.key), "semi"
            ).withColumn(REVISION_COLUMN, F.lit(0))
            changes = rule.resolve(
                changes.withColumn(REVISION_COLUMN, F.lit(1)).unionByName(existing_rows)
            ).drop(REVISION_COLUMN)
        with self._staged(changes, rule.key) as (staging_table, insert_sql):
            key_condition = " AND ".join(
                f"{staging_table}.{name} = {self._table}.{name}"
                for name in map(_quote_identifier, rule.key)
            )
            delete_sql = f"DELETE FROM {self._table} WHERE EXISTS (SELECT 1 FROM {staging_table} WHERE {key_condition})"
            self._transact(*log_inserts, delete_sql, insert_sql)

    def publish(self, rows: DataFrame) -> None:
        with self._staged(rows) as (_, insert_sql):
            self._transact(f"DELETE FROM {self._table}", insert_sql)

    def compact(self) -> None:
        """No-op: the database manages its own storage."""

    def _record_of_new(self, label: str) -> str | None:
        """Return the INSERT that records a batch in the table's batch log, or None if it is already recorded."""
        log_table = f"{self._name}_batches"
        if not self._has_table(log_table):
            self._transact(
                f'CREATE TABLE {_quote_identifier(log_table)} ("label" VARCHAR(200) NOT NULL PRIMARY KEY)'
            )
        label_literal = "'" + label.replace("'", "''") + "'"
        if self._first_value(
            f'SELECT 1 FROM {_quote_identifier(log_table)} WHERE "label" = {label_literal}'
        ):
            return None
        return f"INSERT INTO {_quote_identifier(log_table)} VALUES ({label_literal})"

    def _scan(self) -> DataFrame:
        """Read the full table, using a parallel JDBC read partitioned on ``bar_time`` when possible."""
        reader = self._spark.read.format("jdbc").options(
            url=self._url, dbtable=self._table, fetchsize=10_000
        )
        reader = reader.options(**self._properties)
        unpartitioned = reader.load()
        if "bar_time" not in unpartitioned.columns:
            return unpartitioned
        min_time, max_time = (
            self._first_value(f'SELECT {agg}("bar_time") FROM {self._table}')
            for agg in ("MIN", "MAX")
        )
        if min_time == max_time:
            return unpartitioned
        partitioned_reader = reader.options(
            partitionColumn="bar_time", lowerBound=min_time, upperBound=max_time
        )
        return partitioned_reader.load(numPartitions=self._max_connections)

    @contextmanager
    def _staged(
        self, rows: DataFrame, key: Sequence[str] = ()
    ) -> Iterator[tuple[str, str]]:
        """Write ``rows`` to a new staging table; yield its name and the INSERT that copies it to the target."""
        staging_table = _quote_identifier(f"staging_{uuid.uuid4().hex}")
        # Use VARCHAR for string keys: some databases map Spark strings to a type that cannot be compared.
        string_keys = [
            name for name in key if isinstance(rows.schema[name].dataType, StringType)
        ]
        options = {"numPartitions": self._max_connections, **self._properties}
        if string_keys:
            options["createTableColumnTypes"] = ", ".join(
                f"{name} VARCHAR({self._key_width})" for name in string_keys
            )
        rows.limit(0).write.options(**options).jdbc(
            self._url, self._table, mode="ignore"
        )
        # A task lost after committing is retried and writes the same row IDs again. Keep the first copy of each.
        rows_with_id = rows.withColumn("staged_row", F.monotonically_increasing_id())
        rows_with_id.limit(0).write.options(**options).jdbc(self._url, staging_table)
        try:
            self._transact(
                f'ALTER TABLE {staging_table} ADD COLUMN "staged_copy" BIGINT GENERATED ALWAYS AS IDENTITY'
            )
            rows_with_id.write.options(**options).jdbc(
                self._url, staging_table, mode="append"
            )
            columns = ", ".join(map(_quote_identifier, rows.columns))
            dedup_condition = f'"staged_copy" IN (SELECT MIN("staged_copy") FROM {staging_table} GROUP BY "staged_row")'
            yield staging_table, f"INSERT INTO {self._table} ({columns}) SELECT {columns} FROM {staging_table} WHERE {dedup_condition}"
        finally:
            self._transact(f"DROP TABLE {staging_table}")

    def _connect(self):
        jvm = self._spark._jvm
        properties = self._spark._jvm.java.util.Properties()
        for name, value in self._properties.items():
            if name == "driver":
                jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                    value
                )
            else:
                properties.setProperty(name, value)
        return closing(jvm.java.sql.DriverManager.getConnection(self._url, properties))

    def _first_value(self, query: str) -> str | None:
        with self._connect() as connection:
            result = connection.createStatement().executeQuery(query)
            return result.getString(1) if result.next() else None

    def _has_table(self, name: str) -> bool:
        with self._connect() as connection:
            return (
                connection.getMetaData()
                .getTables(None, connection.getSchema(), name, None)
                .next()
            )

    def _transact(self, *statements: str) -> None:
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
