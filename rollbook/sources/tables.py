"""Batch and streaming readers for the Parquet input tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from rollbook.layout import GRID_COLUMNS
from rollbook.sources.folders import is_file, escape_glob

# Cap the micro-batch size so that a failure during a backlog causes little reprocessing.
BATCH_BYTES = 256 * 2**30

GRID_SCHEMA = ", ".join(f"{column} string" for column in GRID_COLUMNS)


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that ingests every file once, regardless of its age."""
    # By default Spark skips files a week older than the newest one, which would lose
    # reports that are copied in with their original modification time.
    return spark.readStream.option("maxFileAge", "36500d")


@dataclass(frozen=True)
class InputTable:
    """A fixed-schema table stored as the file or directory `<data_dir>/<name>.parquet`."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(escape_glob(data_dir)))

    def stream(
        self, spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES
    ) -> DataFrame:
        """Stream rows from new files, with a soft limit of `batch_bytes` per micro-batch."""
        # The file source accepts a single file only as a glob; this one matches just the table.
        dot = "[.]" if is_file(spark, self.path(data_dir)) else "."
        path = f"{escape_glob(data_dir)}/{self.name}{dot}parquet"
        reader = create_file_stream_reader(spark).option(
            "maxBytesPerTrigger", batch_bytes
        )
        return reader.schema(self.schema).parquet(path)


SHEET_ROWS = InputTable(
    "report_rows",
    f"source_file_path string, sheet_row int, landed_at timestamp_ntz, {GRID_SCHEMA}",
)
WORKBOOK_ARCHIVE = InputTable(
    "report_workbooks",
    "source_file_path string, landed_at timestamp_ntz, file_size bigint, file_bytes binary",
)
COURSE_CATALOG = InputTable(
    "course_catalog",
    "course_id string, course_title string, course_name string, unit_id bigint, replaced_by string",
)
ACADEMIC_TERMS = InputTable(
    "academic_terms",
    "term_id bigint, term_year int, term_name string, starts_on date, ends_on date",
)
ACADEMIC_UNITS = InputTable(
    "academic_units",
    "unit_id bigint, unit_name string, parent_unit_id bigint",
)
