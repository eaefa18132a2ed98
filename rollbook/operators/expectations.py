"""Expectations: named data quality rules that validate silver rows without dropping any."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.layout import COUNT_COLUMNS, VIOLATION_FLAG
from rollbook.operators.joins import with_match_flag

FAILED_RULES = "failed_rules"
VALID_COUNT_RANGE = (0, 5000)


@dataclass(frozen=True)
class Known:
    """Referential integrity rule: a row must have a match in `values` on the same-named columns."""

    values: DataFrame


# A rule is either a row-level predicate, which fails when false or null, or a referential rule.
Rules = Mapping[str, Column | Known]


def known_courses(catalog: DataFrame) -> DataFrame:
    return catalog.select(F.col("course_id").alias("Course_ID"))


def known_terms(calendar: DataFrame) -> DataFrame:
    return calendar.select(
        F.col("term_year").alias("year"), F.col("term_name").alias("term")
    )


def build_standard_rules(
    catalog: DataFrame,
    calendar: DataFrame,
    count_range: tuple[int, int] = VALID_COUNT_RANGE,
) -> Rules:
    """Build the standard rules: no missing values, counts in range, and a known course and term."""
    low, high = count_range
    return {
        "complete": ~F.col(VIOLATION_FLAG),
        "counts_in_range": (F.least(*COUNT_COLUMNS) >= low)
        & (F.greatest(*COUNT_COLUMNS) <= high),
        "known_course": Known(known_courses(catalog)),
        "known_term": Known(known_terms(calendar)),
    }


def with_failed_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Add a comma-separated list of the rules each row fails, or an empty string if all pass."""
    if any("," in name or not name for name in rules):
        raise ValueError("a rule's name must not be empty or hold a comma")
    checked_df, failures = df, []
    for index, (name, rule) in enumerate(rules.items()):
        passed = rule
        if isinstance(rule, Known):
            checked_df = with_match_flag(checked_df, rule.values, f"_known_{index}")
            passed = F.col(f"_known_{index}")
        failures.append(F.when(passed, None).otherwise(name))
    return checked_df.select(
        *df.columns, F.concat_ws(",", *failures).alias(FAILED_RULES)
    )


def passes_all_rules() -> Column:
    return F.col(FAILED_RULES) == ""


def fails_rule(name: str) -> Column:
    return F.array_contains(F.split(FAILED_RULES, ","), name)


def compute_rule_metrics(checked_df: DataFrame, rule_names: Sequence[str]) -> DataFrame:
    """Return one row of pass and fail counts per rule, given the output of `with_failed_rules`."""
    counts = checked_df.groupBy(FAILED_RULES).count()

    def count_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    def build_metric(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("rule_name"),
            count_where(~fails_rule(name)).alias("passed_rows"),
            count_where(fails_rule(name)).alias("failed_rows"),
        )

    return counts.agg(F.array(*map(build_metric, rule_names)).alias("all")).select(
        F.inline("all")
    )
