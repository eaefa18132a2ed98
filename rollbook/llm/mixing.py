"""Mix sources to target weights by upsampling or downsampling their documents.

Sizes are summed per source, targets are derived from the weights, and a source's sampling rate is
its target divided by its size. A document is emitted floor(rate) times, plus once more if its hash
falls below the fractional part of the rate. Only built-in Spark functions are used, and texts are
never shuffled when there are few sources.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.operators.ordering import with_exclusive_prefix_sum
from rollbook.sources.folders import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Null-safe join key for a source: two non-null columns that also sort the null source last.
_SOURCE_KEY = ["unnamed", "name"]
_RANDOM_BITS = 53


@dataclass(frozen=True)
class MixConfig:
    """Sampling weights and limits for mixing sources.

    `weights` is either a mapping from source to weight, defaulting to 0, or a list assigned
    round-robin to the sources in code point order, nulls last. The total target is `budget` times
    the corpus size. Each source is capped at `max_rate` times its own size. The excess is
    redistributed by weight, and goes unused only if every source has reached its cap.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_rate: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_rate) < 0:
            raise ValueError(
                "a mix needs weights, and no weight, budget or rate may be negative"
            )


def word_count(text_col: str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(_WORD_PATTERN)).cast(
        "long"
    )


def compute_source_targets(
    documents: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Return one row per `source` with `source_size`, `weight`, `target` and sampling `rate`."""
    sizes = documents.groupBy(*_source_key()).agg(
        F.sum(_resolve_size(size)).alias("source_size")
    )
    sources = materialize(_with_weight(materialize(sizes), config.weights))
    cap = F.col("source_size") * float(config.max_rate)
    target = F.least(
        cap, F.col("weight") * _solve_target_per_weight(sources, cap, config.budget)
    )
    return sources.select(
        F.when(~F.col("unnamed"), F.col("name")).alias("source"),
        "source_size",
        "weight",
        target.alias("target"),
        F.zeroifnull(F.try_divide(target, "source_size")).alias("rate"),
    )


def plan_copies(
    documents: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Return each row as a `document` struct with its `size`, number of `copies`, and its source's
    `source_size` and `target`.

    `size` defaults to the word count, but can be any measure, such as a token count column. A null
    text has size 0, null is treated as a separate source, and a source of size 0 gets no copies.
    Sampling depends only on the seed, `doc_id` and `text`, even if null, so it is deterministic
    regardless of partitioning. Duplicate rows are counted separately and get the same number of
    copies. Other columns pass through whatever their names, and empty input returns no rows.
    """
    targets = compute_source_targets(documents, config, size)
    rates = targets.select(*_source_key(), "source_size", "target", "rate")
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), "doc_id", "text"), 64 - _RANDOM_BITS
    )
    keyed_df = documents.select(
        F.struct("*").alias("document"),
        *_source_key(),
        _resolve_size(size).alias("size"),
        (bits / 2**_RANDOM_BITS).alias("draw"),
    )
    base_copies = F.floor("rate")
    copies = base_copies + (F.col("draw") < F.col("rate") - base_copies).cast("long")
    joined_df = lookup_join(keyed_df, rates, _SOURCE_KEY)
    return joined_df.select(
        "document", "size", copies.alias("copies"), "source_size", "target"
    )


def mix_sources(
    documents: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Emit each row of `documents`, unchanged, the number of times given by `plan_copies`."""
    plan_df = plan_copies(documents, config, size)
    once_per_copy = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return plan_df.select("document", once_per_copy).select("document.*")


def _resolve_size(size: Column | None) -> Column:
    return word_count() if size is None else F.zeroifnull(size.cast("long"))


def _source_key() -> list[Column]:
    return [
        F.isnull("source").alias("unnamed"),
        F.coalesce("source", F.lit("")).alias("name"),
    ]


def _with_weight(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        by_name = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = F.create_map(
            *(F.lit(item) for pair in by_name.items() for item in pair)
        )
        mapped_weight = F.try_element_at(weight_map.cast("map<string, double>"), "name")
        weight = F.when(F.col("unnamed"), float(weights.get(None, 0))).otherwise(
            mapped_weight
        )
        return sources.withColumn("weight", F.zeroifnull(weight))
    ranked_df = with_exclusive_prefix_sum(
        sources, [], _SOURCE_KEY, F.lit(1), "position"
    )
    weight_idx = (F.col("position") % len(weights)).cast("int")
    return ranked_df.withColumn(
        "weight", F.lit([float(weight) for weight in weights])[weight_idx]
    )


def _solve_target_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Compute the target per unit of weight for uncapped sources, by water-filling.

    Sources saturate in order of cap / weight. Assuming that only a given prefix is saturated never
    overestimates the level, so the true level is the maximum over all prefixes.
    """
    weight = F.col("weight")
    total_size, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    if not total_weight:
        return 0.0
    order_by = [cap / weight, *_SOURCE_KEY]
    sums = with_exclusive_prefix_sum(
        sources.filter(weight > 0), [], order_by, cap, "given"
    )
    sums = with_exclusive_prefix_sum(sums, [], order_by, weight, "spent")
    level = F.try_divide(
        budget * total_size - F.col("given"), total_weight - F.col("spent")
    )
    return sums.agg(F.max(level)).first()[0]
