"""Transformations from raw sheet rows to the bronze, silver and audit layers.

Every step is row-level, needs no shuffle, and supports both batch and streaming DataFrames. Extra
columns, such as `sheet_row` and `landed_at`, pass through. The large column expressions are
constant, so they are built once per process.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import layout
from rollbook.functions.cells import parse_count
from rollbook.functions.logic import all_of, any_null
from rollbook.functions.paths import (
    extract_folder,
    parse_filename_term,
    parse_filename_year,
    strip_extension,
    extract_workbook_name,
)
from rollbook.layout import (
    AUDITED_COLUMNS,
    CELL_COLUMNS,
    COUNT_COLUMNS,
    VIOLATION_FLAG,
    GRID_COLUMNS,
    NO_YEAR,
    PATH_COLUMN,
    TEXT_COLUMNS,
    UNKNOWN,
)

MISSING_CELLS = "missing_cells"


def drop_reasons() -> dict[str, Column]:
    """Map each reason for dropping a non-data sheet row to its predicate, in priority order."""
    first, second = map(F.col, GRID_COLUMNS[:2])
    return {
        "title": first.contains(layout.TITLE_TEXT),
        "time_run": first.contains(layout.TIME_RUN_TEXT),
        "header": first == layout.HEADER_TEXT,
        "grand_total": first.startswith(layout.GRAND_TOTAL_TEXT),
        "criteria": (first == layout.CRITERIA_JOINER)
        | second.contains(layout.CRITERIA_TEXT),
        "footer": second.contains(layout.ROW_COUNT_TEXT),
        "no_id": first.isNull(),
        "no_title": second.isNull(),
    }


@cache
def is_data_row() -> Column:
    """Return whether a sheet row belongs in bronze. The result is never null."""
    return all_of(~reason for reason in drop_reasons().values())


@cache
def is_incomplete() -> Column:
    """Return whether a bronze row with file metadata has a null cell, year or term."""
    return any_null(AUDITED_COLUMNS)


def name_cells(sheet_rows: DataFrame) -> DataFrame:
    """Rename the positional grid columns to their report column names."""
    return sheet_rows.withColumnsRenamed(dict(zip(GRID_COLUMNS, CELL_COLUMNS)))


def to_bronze(sheet_rows: DataFrame) -> DataFrame:
    """Filter to data rows and rename the grid columns, preserving raw text and duplicates."""
    return name_cells(sheet_rows.filter(is_data_row()))


def with_file_metadata(df: DataFrame) -> DataFrame:
    """Add `folder`, `filename`, `year` (null if undated) and `term` from the source path."""
    path_cols, period = _file_metadata_columns()
    enriched = df.withColumns(path_cols).select("*", period)
    return enriched.withColumn("filename", strip_extension(F.col("filename")))


def with_missing_cell_names(bronze: DataFrame) -> DataFrame:
    """Add the names of each row's null cells, which cannot be identified after nulls are filled."""
    names = F.array(*(F.when(F.isnull(name), name) for name in CELL_COLUMNS))
    return bronze.withColumn(MISSING_CELLS, F.array_except(names, F.array(F.lit(None))))


def cast_and_fill_cells(bronze: DataFrame) -> DataFrame:
    """Cast the cells, filling null text with 'Unknown' and null or unparseable counts with 0."""
    return bronze.withColumns(_filled_cell_columns())


def to_silver(bronze: DataFrame) -> DataFrame:
    """Add file metadata, flag rows with missing values, then cast the cells and fill nulls."""
    return cast_and_fill_cells(
        with_file_metadata(bronze).withColumns(_flag_and_year_columns())
    )


def to_audit(bronze: DataFrame) -> DataFrame:
    """Return incomplete bronze rows with their raw values, source file and per-column null flags."""
    return (
        with_file_metadata(bronze)
        .filter(is_incomplete())
        .select(
            *CELL_COLUMNS,
            "year",
            "term",
            PATH_COLUMN,
            "filename",
            F.current_timestamp().alias("detected_at"),
            *(
                F.isnull(column).alias(f"{column.lower()}_is_null")
                for column in AUDITED_COLUMNS
            ),
        )
    )


@cache
def _file_metadata_columns() -> tuple[dict[str, Column], Column]:
    path, name = F.col(PATH_COLUMN), F.col("filename")
    # A single-row generator evaluates the regexes once per row. With plain columns, Catalyst would
    # inline them into every downstream filter on year or term.
    period = F.stack(
        F.lit(1), parse_filename_year(name), parse_filename_term(name)
    ).alias("year", "term")
    return {
        "folder": extract_folder(path),
        "filename": extract_workbook_name(path),
    }, period


@cache
def _filled_cell_columns() -> dict[str, Column]:
    text_cols = {name: F.coalesce(name, F.lit(UNKNOWN)) for name in TEXT_COLUMNS}
    count_cols = {
        name: F.coalesce(parse_count(F.col(name)), F.lit(0)) for name in COUNT_COLUMNS
    }
    return text_cols | count_cols


@cache
def _flag_and_year_columns() -> dict[str, Column]:
    return {VIOLATION_FLAG: is_incomplete(), "year": F.coalesce("year", F.lit(NO_YEAR))}
