"""Output tables and views in one schema of the Spark catalog."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, date_from_unix_date, lit, unix_date

from driftmark.functions.periods import period_number
from driftmark.functions.values import literal, quoted
from driftmark.settings import Output
from driftmark.sources.scratch import results_folder, unique_name

DAY = "utc_day"

# Plain file formats with no transaction support.
_FILE_FORMATS = ("parquet", "orc")


class TableKindError(ValueError):
    """Raised when a history table is used as a full-overwrite table, or vice versa."""


def scratch_output(spark: SparkSession, purpose: str) -> Output:
    """Return output settings with a unique schema, for runs with no configured output."""
    name = unique_name(purpose)
    return Output(schema=name, location=f"{results_folder(spark)}/{name}")


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given DDL schema."""
    return spark.sql(_empty_relation_sql(schema))


def _empty_relation_sql(schema: str) -> str:
    return f"SELECT inline(cast(array() AS array<struct<{schema}>>))"


class Store:
    """Reads and writes the tables of one schema, creating the schema if it does not exist."""

    def __init__(self, spark: SparkSession, output: Output) -> None:
        self.spark = spark
        self.output = output
        self._schema = ".".join(map(quoted, output.schema.split(".")))
        location_clause = (
            f"LOCATION {literal(output.location)}" if output.location else ""
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self._schema} {location_clause}")
        self._location = output.location or self._schema_folder()

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Store:
        """Create a store in a new, uniquely named schema."""
        return cls(spark, scratch_output(spark, purpose))

    def name(self, table: str) -> str:
        """Return the qualified SQL name of a table or view."""
        return f"{self._schema}.{quoted(table)}"

    def path(self, name: str) -> str:
        """Return the path of a table or working directory."""
        if not self._location:
            raise ValueError(
                f"set output.location, so that {name} can lie beside the tables"
            )
        return f"{self._location.rstrip('/')}/{name}"

    def exists(self, table: str) -> bool:
        """Check whether a table or view is in the catalog, or has a complete version from an earlier session."""
        return self._in_catalog(table) or bool(self._versions(table, complete=True))

    def current_path(self, table: str) -> str:
        """Return the directory containing the table's current data."""
        return max(self._versions(table, complete=True), default=self.path(table))

    def read(self, table: str) -> DataFrame:
        """Read the latest state of a table or view, including writes from other sessions."""
        if self._location and not self._in_catalog(table):
            return self.spark.read.load(
                self.current_path(table), self.output.table_format
            )
        self.spark.catalog.refreshTable(self.name(table))
        return self.spark.table(self.name(table))

    def overwrite(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table's schema and data, and return the stored rows. History tables raise `TableKindError`.

        Plain file formats are written to a new version directory before the table location is switched. Readers see
        the complete previous version until then and are unaffected by a failed write. Older versions are not deleted.
        """
        in_catalog = self._in_catalog(table)
        name = self.name(table)
        if self._matches(f"{table}/{DAY}=*") or (
            in_catalog and DAY in self.spark.table(name).columns
        ):
            raise TableKindError(
                f"{name} keeps history; set keep_history, or give this run another schema"
            )
        if not (self._location and self.output.table_format in _FILE_FORMATS):
            options = {"path": self.path(table)} if self._location else {}
            rows.write.saveAsTable(
                name, self.output.table_format, "overwrite", **options
            )
            return self.spark.table(name)

        version = 1 + max(
            (int(path.rpartition("/v")[2]) for path in self._versions(table)), default=0
        )
        version_dir = f"{self.path(table)}/v{version:08}"
        schema = rows.schema.toNullable()
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(version_dir, self.output.table_format)
        if in_catalog and self.spark.table(name).dtypes == rows.dtypes:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {literal(version_dir)}")
        else:
            if in_catalog:
                self.spark.sql(f"DROP TABLE {name}")
            clauses = (
                f"USING {self.output.table_format} LOCATION {literal(version_dir)}"
            )
            self.spark.sql(f"CREATE TABLE {name} ({schema.toDDL()}) {clauses}")
        return self.spark.table(name)

    def declare(
        self, table: str, template_df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Create a table with the schema of `template_df` if it does not exist.

        Files from an earlier session are recovered, so history survives the loss of an in-memory catalog.
        """
        if self._in_catalog(table) and set(partition_by) <= set(
            self.spark.table(self.name(table)).columns
        ):
            return
        if self.exists(table):
            raise TableKindError(
                f"{self.name(table)} is replaced whole by another job; give this one another schema"
            )
        schema_ddl = template_df.schema.toNullable().toDDL()
        table_format = self.output.table_format
        clauses = [f"USING {table_format}"]
        if partition_by:
            clauses += [
                "OPTIONS (partitionOverwriteMode 'dynamic')",
                f"PARTITIONED BY ({', '.join(partition_by)})",
            ]
        if self._location:
            # An empty append creates the directory if it is missing and preserves any existing data.
            empty_dataframe(self.spark, schema_ddl).write.save(
                self.path(table), table_format, "append", list(partition_by)
            )
            clauses.append(f"LOCATION {literal(self.path(table))}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({schema_ddl}) {' '.join(clauses)}"
        )
        if partition_by and self._location and table_format in _FILE_FORMATS:
            self.spark.catalog.recoverPartitions(self.name(table))

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to a declared table."""
        self._in_column_order(table, rows).write.insertInto(self.name(table))

    def replace_partitions(
        self, table: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
        self.declare(table, rows, partition_by)
        writer = self._in_column_order(table, rows).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.insertInto(self.name(table), overwrite=True)

    def empty_partition(self, table: str, partition: dict[str, str]) -> None:
        """Truncate one partition, identified by its column values as strings."""
        partition_spec = ", ".join(
            f"{name} = {literal(value)}" for name, value in partition.items()
        )
        schema_ddl = self.spark.table(self.name(table)).drop(*partition).schema.toDDL()
        self.spark.sql(
            f"INSERT OVERWRITE {self.name(table)} PARTITION ({partition_spec}) {_empty_relation_sql(schema_ddl)}"
        )

    def create_view(self, view: str, query: str) -> None:
        """Create a view, or alter it if it exists. Replacing the view would briefly drop it."""
        self.spark.sql(
            f"{'ALTER' if self._in_catalog(view) else 'CREATE'} VIEW {self.name(view)} AS {query}"
        )

    def _in_catalog(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    def _schema_folder(self) -> str | None:
        """Return the schema's location, or None if a catalog plugin manages table locations."""
        schema = self.spark.catalog.getDatabase(self._schema)
        return (
            unquote(schema.locationUri) if schema.catalog == "spark_catalog" else None
        )

    def _versions(self, table: str, complete: bool = False) -> list[str]:
        paths = self._matches(
            f"{table}/v{'[0-9]' * 8}{'/_SUCCESS' if complete else ''}"
        )
        return [path.removesuffix("/_SUCCESS") for path in paths]

    def _matches(self, pattern: str) -> list[str]:
        """List the paths matching a glob under the store's location, on any Hadoop-compatible file system."""
        if not self._location:
            return []
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(pattern))
        statuses = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(
            path
        )
        return [status.getPath().toString() for status in statuses or []]

    def _in_column_order(self, table: str, rows: DataFrame) -> DataFrame:
        table_columns = self.spark.table(self.name(table)).columns
        if set(table_columns) != set(rows.columns):
            raise ValueError(
                f"{self.name(table)} has the columns {table_columns}, but the new rows have {rows.columns}"
            )
        return rows.selectExpr(*map(quoted, table_columns))


def day_partition_filter(days: Collection[int | None]) -> Column:
    """Build a partition filter for `days`, given as days since 1970-01-01. None selects the null partition."""
    in_days = unix_date(DAY).isin([day for day in days if day is not None])
    return in_days | col(DAY).isNull() if None in days else in_days


@dataclass(frozen=True)
class DayPartitionedTable:
    """A table partitioned by the UTC day of `time_column`, so jobs read and rewrite only the affected days.

    `**part` specifies additional partition columns with one value each, such as the batch or monitor that the rows
    belong to. Days are passed as epoch days because logs may contain years outside Python's date range.
    `compact` rebalances rows into a few files per day; disable it for full log rows, which already yield large files.
    """

    store: Store
    name: str
    time_column: str = "metric_time"
    compact: bool = True

    def declare(self, template_df: DataFrame, **part: int | str) -> None:
        """Create the table from the schema of `template_df` if it does not exist."""
        self.store.declare(
            self.name, self._partitioned(template_df, part), [DAY, *part]
        )

    def read(self, days: Collection[int | None] | None = None) -> DataFrame:
        """Read the given day partitions, or the whole table if `days` is None."""
        rows = self.store.read(self.name)
        return (rows if days is None else rows.filter(day_partition_filter(days))).drop(
            DAY
        )

    def write(self, rows: DataFrame, **part: int | str | Column) -> set[int]:
        """Overwrite the partitions present in `rows` and return the days written. The write is idempotent."""
        observation = Observation()
        days = collect_set(unix_date(DAY)).alias("days")
        rows = self._partitioned(rows, part)
        rows = rows.hint("rebalance", DAY) if self.compact else rows
        self.store.replace_partitions(
            self.name, rows.observe(observation, days), [DAY, *part]
        )
        return set(observation.get["days"])

    def replace_days(
        self, days: Collection[int], rows: DataFrame, **part: int | str
    ) -> None:
        """Overwrite the partitions for `days` with `rows`, truncating any that receive no rows."""
        unwritten_days = set(days) - self.write(rows, **part)
        if not unwritten_days:
            return
        stale_df = self._owned(
            self.store.read(self.name).filter(day_partition_filter(unwritten_days)),
            part,
        )
        for (day,) in stale_df.select(col(DAY).cast("string")).distinct().collect():
            self.store.empty_partition(
                self.name,
                {DAY: day, **{name: str(value) for name, value in part.items()}},
            )

    def upsert(
        self,
        days: Collection[int],
        rows: DataFrame,
        keys_df: DataFrame,
        **part: int | str,
    ) -> None:
        """Upsert `rows`, removing the existing rows in `days` that match `keys_df` on all of its columns."""
        self.declare(rows, **part)
        unmatched_df = self._owned(self.read(days), part).join(
            keys_df, keys_df.columns, "left_anti"
        )
        self.replace_days(days, rows.unionByName(unmatched_df), **part)

    def _partitioned(
        self, rows: DataFrame, part: dict[str, int | str | Column]
    ) -> DataFrame:
        day = date_from_unix_date(period_number(self.time_column))
        return rows.withColumns(
            {DAY: day, **{name: lit(value) for name, value in part.items()}}
        )

    @staticmethod
    def _owned(rows: DataFrame, part: dict[str, int | str]) -> DataFrame:
        for name, value in part.items():
            rows = rows.filter(col(name) == value)
        return rows.drop(*part)


def collect_days(rows: DataFrame, time_column: str = "metric_time") -> set[int | None]:
    """Collect the distinct UTC days in `rows`. The result size depends on the date range, not the row count."""
    return {
        day for (day,) in rows.select(period_number(time_column)).distinct().collect()
    }


def expand_days(days: Collection[int], before: int = 0, after: int = 0) -> set[int]:
    """Return `days` plus the `before` preceding and `after` following days of each."""
    return {day + offset for day in days for offset in range(-before, after + 1)}
