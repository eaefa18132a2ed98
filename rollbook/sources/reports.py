"""Read bronze and silver rows from a data directory, with `sheet_row`, `landed_at` and file path.

The persisted silver table drops these lineage columns, so reports that reference a source file or
group by school use these readers. Nothing is persisted, and Spark prunes unused columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.periods import YearWindow
from rollbook.operators.expectations import Rules, build_standard_rules
from rollbook.operators.files import get_latest_snapshot_rows
from rollbook.operators.layers import to_bronze, to_silver, with_missing_cell_names
from rollbook.sources.tables import ACADEMIC_TERMS, COURSE_CATALOG, SHEET_ROWS


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_bronze(SHEET_ROWS.read(spark, data_dir))


def read_silver(
    spark: SparkSession, data_dir: str, window: YearWindow | None = None
) -> DataFrame:
    """Read silver rows in a year window, or all rows (including undated ones) if none is given."""
    silver_df = to_silver(read_bronze(spark, data_dir))
    return silver_df.filter(window.covers()) if window else silver_df


def read_current(
    spark: SparkSession, data_dir: str, columns: Sequence[str], window: YearWindow
) -> DataFrame:
    """Read silver columns from the latest report per school and term, deduplicated by sheet row."""
    return get_latest_snapshot_rows(SHEET_ROWS.read(spark, data_dir), columns, window)


def read_rules(spark: SparkSession, data_dir: str) -> Rules:
    """Build the standard rules from a data directory's course catalog and academic calendar."""
    catalog_df = COURSE_CATALOG.read(spark, data_dir)
    calendar_df = ACADEMIC_TERMS.read(spark, data_dir)
    return build_standard_rules(catalog_df, calendar_df)


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream silver rows from new files, with the names of each row's missing cells."""
    return to_silver(
        with_missing_cell_names(to_bronze(SHEET_ROWS.stream(spark, data_dir)))
    )
