"""Select and normalize the document ID and text columns used by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitize_utf8(column: str = "text") -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD. Spark tolerates them, but Python does not."""
    return F.make_valid_utf8(column).alias(column)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to prune other columns and avoid output name collisions."""
    return documents.select(F.col("doc_id").cast("long"), sanitize_utf8())
