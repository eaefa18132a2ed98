"""Per-load retraction state: the retracted report paths and the upstream ingestion load.

Streaming sink tables are append-only, so a retraction builds a new load from the stored bronze
rows. The checkpoint of processed files stays with the load that read them, the ingestion load.
New reports are still ingested there, and the current load streams from its bronze table.
"""

from pyspark.sql import DataFrame

from rollbook.layout import PATH_COLUMN
from rollbook.sources.folders import make_folder, glob_paths
from rollbook.sources.warehouse import Table, Warehouse

RETRACTED = Table(
    "retracted_reports", "Paths of reports that were taken back and stay out"
)

_SCHEMA = f"{PATH_COLUMN} string"
_INGESTION_MARKER_PREFIX = "_follows-"


def read_retracted_paths(load: Warehouse) -> DataFrame:
    """Return the load's retracted paths, or an empty DataFrame if there are none."""
    if not load.has_version(RETRACTED):
        return load.spark.createDataFrame([], _SCHEMA)
    return load.spark.read.schema(_SCHEMA).parquet(load.location_of(RETRACTED))


def exclude_retracted(load: Warehouse, df: DataFrame) -> DataFrame:
    """Drop rows with a retracted path from a batch or streaming DataFrame."""
    if not load.has_version(RETRACTED):
        return df
    return df.join(read_retracted_paths(load), PATH_COLUMN, "anti").select(*df.columns)


def get_ingestion_load(load: Warehouse) -> Warehouse:
    """Return the load that ingests the landing folder for `load`, which may be `load` itself."""
    markers = glob_paths(load.spark, load.location, f"{_INGESTION_MARKER_PREFIX}*")
    if not markers:
        return load
    target = load.location.rpartition("/")[0]
    name = markers[0].rpartition(_INGESTION_MARKER_PREFIX)[2]
    return Warehouse(load.spark, f"{target}/{name}")


def set_ingestion_load(load: Warehouse, ingestion_load: Warehouse) -> None:
    """Write a marker linking `load` to its ingestion load, which must be under the same target."""
    make_folder(
        load.spark,
        f"{load.location}/{_INGESTION_MARKER_PREFIX}{ingestion_load.location.rpartition('/')[2]}",
    )
