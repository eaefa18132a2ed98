"""Exact token counts from a histogram of encoded lengths.

The corpus is encoded once, and each task emits one row per distinct length. A corpus of T tokens
has at most sqrt(2T) + 1 distinct lengths. Suffix sums over them give exact totals, quantiles and
truncation statistics for any context limit, without rescanning the texts.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.batches import slice_text_batches
from rollbook.llm.encoding import Encoder, Vocabulary
from rollbook.llm.texts import sanitize_utf8
from rollbook.operators.ordering import with_exclusive_prefix_sum
from rollbook.sources.folders import materialize


def length_histogram(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per encoded length `n_tokens`, with its `documents` count and these columns:

    - `documents_longer`, `tokens_longer`: document and token counts for longer documents;
    - `truncated_tokens`: the tokens remaining if every document is truncated to this length;
    - `share_within`: the cumulative fraction of documents at or below this length;
    - `total_documents`, `total_tokens`: corpus totals, repeated in every row.

    Only `text` is encoded, without truncation or special tokens. Null and empty texts have length
    0, duplicate rows are counted separately, and empty input returns no rows.
    """

    def count_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, counter = Encoder(vocabulary), Counter()
        for batch in slice_text_batches(batches):
            _, offsets = encoder.encode(batch["text"])
            counter.update(np.diff(offsets).tolist())
        if counter:
            yield pa.record_batch(
                {"n_tokens": list(counter), "documents": list(counter.values())}
            )

    partial_df = documents.select(sanitize_utf8()).mapInArrow(
        count_lengths, "n_tokens long, documents long"
    )
    counts = materialize(
        partial_df.groupBy("n_tokens").agg(F.sum("documents").alias("documents"))
    )
    length = F.col("n_tokens")
    count = F.col("documents")
    total_documents, total_tokens = counts.agg(
        F.sum(count), F.sum(count * length)
    ).first()
    all_documents, all_tokens = (
        F.lit(n).cast("long") for n in (total_documents, total_tokens)
    )

    sums = with_exclusive_prefix_sum(
        counts, [], [length.desc()], count, "documents_longer"
    )
    sums = with_exclusive_prefix_sum(
        sums, [], [length.desc()], count * length, "tokens_longer"
    )
    documents_longer = F.col("documents_longer")
    return sums.withColumns(
        {
            "truncated_tokens": all_tokens
            - F.col("tokens_longer")
            + length * documents_longer,
            "share_within": (all_documents - documents_longer) / all_documents,
            "total_documents": all_documents,
            "total_tokens": all_tokens,
        }
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest `n_tokens` whose cumulative document fraction reaches each `share`."""
    decimal_probs = F.array(*(F.lit(Decimal(str(p))) for p in probabilities))
    exploded_df = histogram.withColumn("share", F.explode(decimal_probs))
    cumulative_count = F.col("total_documents") - F.col("documents_longer")
    candidates = exploded_df.filter(
        cumulative_count >= F.col("share") * F.col("total_documents")
    )
    by_quantile = candidates.groupBy(F.col("share").cast("double").alias("share"))
    return by_quantile.agg(F.min("n_tokens").alias("n_tokens"))


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `documents_cut`, `tokens_kept` and `tokens_lost` for each `context_limit`."""
    limit = F.col("context_limit")
    length = F.col("n_tokens")
    count = F.col("documents")
    exploded_df = histogram.withColumn("context_limit", F.explode(F.lit(list(limits))))

    def sum_above_limit(value, suffix_sum_col: str):
        """Return the inclusive suffix sum at the shortest length above the limit (the maximum)."""
        return F.zeroifnull(
            F.max(F.when(length > limit, value + F.col(suffix_sum_col)))
        )

    num_truncated = sum_above_limit(count, "documents_longer")
    tokens_lost = (
        sum_above_limit(count * length, "tokens_longer") - limit * num_truncated
    )
    return exploded_df.groupBy(limit).agg(
        num_truncated.alias("documents_cut"),
        (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )
