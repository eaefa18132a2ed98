"""Silver as a star schema for reporting tools: one fact table and three dimensions.

Data arrives in numbered loads. Each load appends one partition to every table and continues each
dimension's surrogate key sequence, so keys are stable and existing data is never rewritten.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.logic import any_null
from rollbook.layout import (
    COUNT_COLUMNS,
    COURSE_KEY,
    VIOLATION_FLAG,
    PATH_COLUMN,
    ROW_KEY,
    SILVER_COLUMNS,
)
from rollbook.operators.joins import fits_broadcast, lookup_join, star_join
from rollbook.operators.ordering import with_exclusive_prefix_sum
from rollbook.session import run_concurrently
from rollbook.sources.folders import materialize, temporary_scratch
from rollbook.sources.versions import VersionedFolders
from rollbook.sources.warehouse import BATCH_ID, Table, Warehouse


@dataclass(frozen=True)
class Dimension:
    """A dimension with one row and a positive surrogate key per combination of `columns`."""

    subject: str
    columns: tuple[str, ...]

    @property
    def key(self) -> str:
        return f"{self.subject}_key"

    @property
    def table(self) -> Table:
        comment = f"Every {self.subject} that the facts refer to"
        return Table(f"dim_{self.subject}", comment, partition_by=(BATCH_ID,))


COURSE = Dimension("course", COURSE_KEY)
INSTRUCTOR = Dimension("instructor", ("Instructor_Full_Name",))
REPORT = Dimension("report", (PATH_COLUMN, "year", "term"))
DIMENSIONS = (COURSE, INSTRUCTOR, REPORT)
FACTS = Table(
    "fact_enrollment",
    "Every silver row, with keys for its descriptions",
    partition_by=(BATCH_ID,),
)

_DIMENSION_KEYS = tuple(dimension.key for dimension in DIMENSIONS)
_DETAIL_COLUMNS = (
    "load_no",
    "sheet_row",
    "Course_Section_Code",
    *COUNT_COLUMNS,
    VIOLATION_FLAG,
)
_FACT_COLUMNS = (*_DIMENSION_KEYS, *_DETAIL_COLUMNS)


def publish_load(warehouse: Warehouse, silver: DataFrame, load_no: int) -> None:
    """Publish silver rows as load `load_no`. Loads must be published in order, starting at 1.

    Idempotent: a completed load is skipped, and an interrupted load is rewritten.
    """
    load_df = silver.withColumn("load_no", F.lit(load_no))
    template = load_df.withColumns(
        dict.fromkeys(_DIMENSION_KEYS, F.lit(0).cast("bigint"))
    )
    warehouse.declare(FACTS, template.select(*_FACT_COLUMNS).schema)
    for dimension in DIMENSIONS:
        warehouse.declare(
            dimension.table, template.select(dimension.key, *dimension.columns).schema
        )

    load_versions = VersionedFolders(
        warehouse.spark, warehouse.checkpoint_of(FACTS), "load"
    )
    last_complete = load_versions.current() or load_versions.folder(0)
    if load_no < 1 or load_versions.folder(load_no - 1) > last_complete:
        raise ValueError(f"load {load_no} does not follow a complete load")
    if load_versions.folder(load_no) <= last_complete:
        return

    load_dim = partial(_append_new_dimension_rows, warehouse, silver, load_no)
    run_concurrently(
        warehouse.spark, *(partial(load_dim, dimension) for dimension in DIMENSIONS)
    )
    with temporary_scratch(warehouse.spark):
        warehouse.append_batch(FACTS, _build_facts(warehouse, load_df), load_no)
    load_versions.complete(load_versions.folder(load_no))


def read_denormalized_facts(warehouse: Warehouse) -> DataFrame:
    """Join facts to their dimensions and return the keys, load number and silver columns."""
    lookups = {dim.key: _read_dimension(warehouse, dim) for dim in (INSTRUCTOR, COURSE)}
    facts = warehouse.read(FACTS)
    reports = materialize(_read_dimension(warehouse, REPORT))
    # Join reports separately: including them would make nearly every key combination unique.
    if fits_broadcast(reports):
        joined = lookup_join(star_join(facts, lookups), reports, [REPORT.key])
    else:
        joined = star_join(star_join(facts, {REPORT.key: reports}), lookups, facts)
    return joined.select(*_DIMENSION_KEYS, "load_no", *ROW_KEY, *SILVER_COLUMNS)


def _build_facts(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Replace dimension attributes with surrogate keys. Compact join keys keep shuffles small."""
    join_keys, lookups = [], {}
    for dimension in DIMENSIONS:
        dim_df = _read_dimension(warehouse, dimension)
        join_keys.append(
            _build_join_key(dim_df, dimension.columns).alias(dimension.subject)
        )
        lookups[dimension.subject] = dim_df.select(join_keys[-1], dimension.key)
    keyed_df = rows.select(*join_keys, *_DETAIL_COLUMNS)
    report_lookup = lookups.pop(REPORT.subject)
    with_report_key = lookup_join(keyed_df, report_lookup, [REPORT.subject]).drop(
        REPORT.subject
    )
    return star_join(with_report_key, lookups, keyed_df).select(*_FACT_COLUMNS)


def _build_join_key(dim_df: DataFrame, columns: tuple[str, ...]) -> Column:
    """Build a join key by hashing `columns`, falling back to JSON on a collision in `dim_df`."""
    digest = _digest(columns)
    is_unique = dim_df.groupBy(digest).count().filter(F.col("count") > 1).isEmpty()
    return F.when(
        ~any_null(columns), digest if is_unique else F.to_json(F.struct(*columns))
    )


def _digest(columns: tuple[str, ...]) -> Column:
    return F.xxhash64(*columns)


def _read_dimension(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    return warehouse.read(dimension.table).drop(BATCH_ID)


def _append_new_dimension_rows(
    warehouse: Warehouse, silver: DataFrame, load_no: int, dimension: Dimension
) -> None:
    columns = list(dimension.columns)
    existing_df = warehouse.read(dimension.table).filter(F.col(BATCH_ID) < load_no)
    new_df = silver.select(*columns).distinct().join(existing_df, columns, "anti")
    with temporary_scratch(warehouse.spark):
        numbered = with_exclusive_prefix_sum(new_df, [], columns, F.lit(1), "position")
        surrogate_key = F.col("position") + existing_df.count() + 1
        warehouse.append_batch(
            dimension.table, numbered.select(surrogate_key, *columns), load_no
        )
