"""Output tables, stored as Parquet directories under one location and registered in the catalog."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.sources.folders import (
    escape_glob,
    make_folder,
    glob_paths,
    scratch_folder,
)
from rollbook.sources.tables import BATCH_BYTES
from rollbook.sources.versions import VersionedFolders

BATCH_ID = "batch_id"

_WRITER = "rollbook"


@dataclass(frozen=True)
class Table:
    """An output table definition. `quality` is its medallion layer, stored as a table property.

    Spark puts partition columns last; use `columns` to override the column order on read.
    """

    name: str
    comment: str
    quality: str | None = None
    partition_by: tuple[str, ...] = ()
    columns: tuple[str, ...] = ("*",)


class Warehouse:
    """A catalog database whose tables and streaming checkpoints share one root location.

    All state is stored in files, so a session with a fresh catalog resumes where the last one
    stopped. Without a location, tables use a scratch directory that lasts until the application exits.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        database: str | None = None,
    ) -> None:
        self.spark = spark
        self.location = make_folder(
            spark, location or scratch_folder(spark, "warehouse")
        )
        if escape_glob(self.location) != self.location:
            # Spark treats a table location as a glob pattern and would find no rows at this path.
            raise ValueError(
                f"tables need a path without brackets or wildcards: {self.location}"
            )
        self.database = database or get_database_name(self.location)
        self._declared: dict[Table, StructType] = {}
        # Dropping a database deletes its directory, so tables are stored outside it. If they were
        # deleted without their checkpoints, the next run would skip the files already ingested.
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(self.database)} "
            f"LOCATION {_quote_literal(self.location + '/database')}"
        )

    def name_of(self, table: Table) -> str:
        return f"{_quote_identifier(self.database)}.{_quote_identifier(table.name)}"

    def location_of(self, table: Table) -> str:
        """Return a table's data directory, using the latest committed version if it has one."""
        versions = self._versions_of(table)
        return versions.current() or versions.parent

    def checkpoint_of(self, table: Table) -> str:
        """Return the checkpoint location of the stream that writes to a table."""
        return f"{self.location}/checkpoints/{table.name}"

    def declare(self, table: Table, schema: StructType) -> None:
        """Register a table in the catalog with its comment and quality property.

        A table from an earlier load is repointed to this location. A table owned by another
        application is left unchanged and raises ValueError.
        """
        name = self.name_of(table)
        location = make_folder(self.spark, self.location_of(table))
        if not self.has(table):
            self.spark.sql(_build_create_table_sql(name, location, table, schema))
        elif self.properties_of(table).get("written_by") != _WRITER:
            raise ValueError(
                f"{name} belongs to another program; choose another database"
            )
        elif not table.partition_by:
            self.spark.sql(
                f"ALTER TABLE {name} SET LOCATION {_quote_literal(location)}"
            )
        elif self.properties_of(table).get("created_in") != location:
            # Partitions would keep their old locations. Dropping an external table keeps its files.
            self.spark.sql(f"DROP TABLE {name}")
            self.spark.sql(_build_create_table_sql(name, location, table, schema))
        self._declared[table] = schema
        # A session with a separate catalog may have added partitions. Tables written by a streaming
        # file sink need no recovery, since their partitions come from the sink's metadata log.
        if table.partition_by and not glob_paths(
            self.spark, location, "_spark_metadata"
        ):
            self.spark.catalog.recoverPartitions(name)

    def take_over(self, other: "Warehouse") -> None:
        """Move the tables declared by another database at the same location into this one."""
        for table, schema in other._declared.items():
            self.declare(table, schema)
            self.spark.sql(f"DROP TABLE {other.name_of(table)}")

    def has(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(self.name_of(table))

    def has_version(self, table: Table) -> bool:
        """Return whether `replace` has committed a version here, regardless of catalog state."""
        return self._versions_of(table).current() is not None

    def properties_of(self, table: Table) -> dict[str, str]:
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.name_of(table)}").collect()
        )

    def read(self, table: Table) -> DataFrame:
        """Refresh and read a table, including everything that streams have committed to it."""
        self.spark.catalog.refreshTable(self.name_of(table))
        return self.spark.read.table(self.name_of(table)).select(*table.columns)

    def read_batch(self, table: Table, batch_id: int) -> DataFrame:
        """Read the rows that one micro-batch wrote to a table."""
        return self.read(table).filter(F.col(BATCH_ID) == batch_id).drop(BATCH_ID)

    def read_state(self, table: Table, batch_id: int) -> DataFrame:
        """Read the state store keys and values of a table's aggregation after a given batch."""
        reader = self.spark.read.format("statestore").option("batchId", batch_id)
        return reader.load(self.checkpoint_of(table)).select("key.*", "value.*")

    def stream(self, table: Table) -> DataFrame:
        """Stream rows from an append-only table as they are committed."""
        reader = self.spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)
        return reader.table(self.name_of(table))

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Write `df` as a table's next version, point the table at it, and return the stored rows.

        Readers see the previous version until the new one is committed, or if the write fails.
        """
        versions = self._versions_of(table)
        version_dir = versions.begin()
        df.write.mode("append").parquet(version_dir)
        versions.complete(version_dir)
        self.declare(table, df.schema)
        return self.read(table)

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Overwrite a declared table. If it is partitioned, replace only the partitions in `df`."""
        name = self.name_of(table)
        aligned_df = df.select(*self.spark.read.table(name).columns)
        if table.partition_by:
            # Rebalance to avoid small files while splitting large partitions across tasks.
            aligned_df = aligned_df.hint("rebalance", *table.partition_by)
        aligned_df.write.insertInto(name, overwrite=True)

    def append_batch(self, table: Table, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its own partition so that retries are idempotent."""
        df.sparkSession.sql(
            f"INSERT OVERWRITE {self.name_of(table)} PARTITION ({BATCH_ID} = {batch_id:d}) "
            "SELECT * FROM {rows}",
            rows=df,
        )

    def _versions_of(self, table: Table) -> VersionedFolders:
        return VersionedFolders(
            self.spark, f"{self.location}/tables/{table.name}", "version"
        )


def get_database_name(location: str) -> str:
    """Derive a deterministic database name from a location."""
    return f"rollbook_{hashlib.sha256(location.encode()).hexdigest()[:12]}"


def _build_create_table_sql(
    name: str, location: str, table: Table, schema: StructType
) -> str:
    columns = [
        f"{_quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in schema
    ]
    is_batch_partitioned = BATCH_ID in table.partition_by
    if is_batch_partitioned:
        columns.append(f"{BATCH_ID} bigint")
    clauses = [
        f"CREATE TABLE {name} ({', '.join(columns)}) USING parquet",
        f"OPTIONS (partitionOverwriteMode '{'static' if is_batch_partitioned else 'dynamic'}')",
        f"LOCATION {_quote_literal(location)} COMMENT {_quote_literal(table.comment)}",
    ]
    if table.partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(table.partition_by)})")
    quality_prop = (
        f", quality = {_quote_literal(table.quality)}" if table.quality else ""
    )
    origin_props = f"written_by = {_quote_literal(_WRITER)}, created_in = {_quote_literal(location)}"
    clauses.append(f"TBLPROPERTIES ({origin_props}{quality_prop})")
    return " ".join(clauses)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
