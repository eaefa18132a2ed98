"""Entity resolution for instructors whose names are spelled inconsistently across reports."""

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.names import (
    PLACEHOLDERS,
    TEAM_SEPARATOR,
    split_names,
    normalize_name,
)
from rollbook.layout import NO_YEAR, UNKNOWN
from rollbook.operators.graphs import group_connected_members
from rollbook.operators.joins import lookup_join
from rollbook.operators.spelling import with_most_common_variant
from rollbook.session import bounded_tasks
from rollbook.sources.folders import materialize

INSTRUCTOR = "Instructor_Full_Name"

_ACCENT_PATTERN = "[\N{COMBINING GRAVE ACCENT}-\N{COMBINING LATIN SMALL LETTER X}]"
# Normalized forms of the placeholders and of the column header, which can appear as a data value.
_PLACEHOLDER_NAMES = [
    word.lower() for word in (*PLACEHOLDERS, INSTRUCTOR.replace("_", " "))
]


def find_name_variants(silver: DataFrame) -> DataFrame:
    """Find names within edit distance 1 of a more frequent name at the same school.

    Case and whitespace do not count as edits. Multi-instructor cells and placeholders are excluded.
    """
    name = F.col(INSTRUCTOR)
    name_counts = materialize(
        silver.filter(~name.isin(*PLACEHOLDERS) & ~name.contains(TEAM_SEPARATOR))
        .groupBy("folder", name.alias("name"))
        .agg(F.count("*").alias("uses"))
        .withColumn("form", normalize_name(F.col("name")))
    )
    return (
        with_most_common_variant(name_counts, ["folder"])
        .filter(F.col("nearby_uses") > F.col("uses"))
        .select(
            "folder",
            F.col("name").alias("variant"),
            F.col("nearby_name").alias("suggestion"),
            F.col("uses").alias("variant_rows"),
            F.col("nearby_uses").alias("suggestion_rows"),
        )
    )


def resolve_identities(
    silver: DataFrame,
    typo_ratio: float = 3,
    max_gap_years: int = 8,
    min_department_share: float = 0.25,
) -> DataFrame:
    """Assign each instructor an id and return one row per instructor, school and spelling.

    1. Split multi-instructor cells and normalize case, accents and whitespace.
    2. Treat a name as a typo if a name within edit distance 1 is at least `typo_ratio` times as
       frequent at the same school. Similar names are not merged if both are common or they are in
       different departments. Then drop placeholders, including names corrected to a placeholder.
    3. Sessionize each name's history at a school into stints, starting a new one when consecutive
       mentions are more than `max_gap_years` apart.
    4. Merge stints with the same name if they share a department that accounts for at least
       `min_department_share` of each stint's rows. Otherwise treat them as different people.
    """
    with bounded_tasks(silver):
        mentions = _correct_typos(_count_mentions(silver), typo_ratio)
        stints = materialize(
            _aggregate_stints(
                mentions.filter(~F.col("name").isin(_PLACEHOLDER_NAMES)), max_gap_years
            )
        )
        main_departments = materialize(_fields(stints, min_department_share))
        stint_groups = group_connected_members(
            main_departments, "stint", ["name", "department"]
        )
        spellings = materialize(
            lookup_join(stints, stint_groups, ["stint"], "left")
            .groupBy(
                F.coalesce("group_id", "stint").alias("instructor_id"),
                "folder",
                "spelling",
            )
            .agg(
                F.min("first_year").alias("first_year"),
                F.max("last_year").alias("last_year"),
                F.sum("uses").alias("row_count"),
            )
        )
    top_spelling = F.min_by("spelling", F.struct(-F.col("row_count"), "spelling"))
    canonical_names = spellings.groupBy("instructor_id").agg(
        top_spelling.alias("instructor_name")
    )
    return lookup_join(spellings, canonical_names, ["instructor_id"]).select(
        "instructor_id", "instructor_name", *spellings.columns[1:]
    )


def _count_mentions(silver: DataFrame) -> DataFrame:
    """Count mentions of each spelling by school, department and year, and add its normalized `name`."""

    @F.pandas_udf("string")
    def normalize_spellings(spellings: pd.Series) -> pd.Series:
        decomposed = spellings.str.casefold().str.normalize("NFKD")
        return (
            decomposed.str.replace(_ACCENT_PATTERN, "", regex=True)
            .str.split()
            .str.join(" ")
        )

    department = F.nullif(F.col("Course_Department"), F.lit(UNKNOWN))
    # A file named '1.2.98' parses as 2098, which would create a false gap and start a new stint.
    year = F.when(F.col("year") <= F.year("landed_at") + 1, F.col("year")).otherwise(
        NO_YEAR
    )
    spelling = F.explode(split_names(F.col(INSTRUCTOR)))
    return materialize(
        silver.withColumn("spelling", spelling)
        .groupBy("folder", year.alias("year"), "Course_Department", "spelling")
        .agg(F.count("*").alias("uses"))
        .select(
            "folder",
            "year",
            F.nullif(normalize_name(department), F.lit("")).alias("department"),
            "spelling",
            "uses",
        )
        .withColumn("name", normalize_spellings("spelling"))
    ).filter(F.col("name") != "")


def _correct_typos(mentions: DataFrame, typo_ratio: float) -> DataFrame:
    mention_count = F.sum("uses").alias("uses")
    department_counts = materialize(
        mentions.groupBy("folder", "name", "department").agg(mention_count)
    )
    name_counts = materialize(
        department_counts.groupBy("folder", "name").agg(mention_count)
    )
    candidates = (
        with_most_common_variant(
            name_counts.withColumn("form", F.col("name")), ["folder"]
        )
        .filter(
            (F.col("nearby_uses") >= typo_ratio * F.col("uses"))
            & ~F.col("name").isin(_PLACEHOLDER_NAMES)
        )
        .select("folder", "name", "nearby_name")
    )
    match_departments = department_counts.drop("uses").withColumnRenamed(
        "name", "nearby_name"
    )
    typos = (
        lookup_join(department_counts, candidates, ["folder", "name"])
        .join(
            match_departments.withColumn("shared", F.lit(True)),
            match_departments.columns,
            "left",
        )
        .groupBy(*candidates.columns)
        .agg(((F.count("shared") > 0) | (F.count("department") == 0)).alias("is_typo"))
        .filter("is_typo")
        .drop("is_typo")
    )
    corrected = lookup_join(mentions, typos, ["folder", "name"], "left")
    return corrected.withColumn("name", F.coalesce("nearby_name", "name")).drop(
        "nearby_name"
    )


def _aggregate_stints(mentions: DataFrame, max_gap_years: int) -> DataFrame:
    """Aggregate each spelling's mention count and first and last year by `stint` and department.

    Undated mentions are assigned to the name's first stint at the school. Each window partition has
    one row per year, department and spelling of a name, regardless of the number of sections.
    """
    name_window = Window.partitionBy("folder", "name").orderBy("year")
    previous_year = F.lag("year").over(name_window)
    is_new_stint = (previous_year != NO_YEAR) & (
        F.col("year") - previous_year > max_gap_years
    )
    year = F.nullif(F.col("year"), F.lit(NO_YEAR))
    return (
        mentions.filter(F.isnotnull("folder"))
        .withColumn("returns", is_new_stint)
        .withColumn("number", F.count_if("returns").over(name_window))
        .groupBy("folder", "name", "number", "department", "spelling")
        .agg(
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            F.sum("uses").alias("uses"),
        )
        .withColumn("stint", F.md5(F.to_json(F.struct("folder", "name", "number"))))
        .drop("number")
    )


def _fields(stints: DataFrame, min_share: float) -> DataFrame:
    """Return departments with at least `min_share` of a stint's rows, ignoring null departments."""
    with_department = stints.filter(F.isnotnull("department"))
    departments = with_department.groupBy("stint", "name", "department").agg(
        F.sum("uses").alias("uses")
    )
    with_totals = departments.withColumn(
        "all_uses", F.sum("uses").over(Window.partitionBy("stint"))
    )
    return with_totals.filter(F.col("uses") >= min_share * F.col("all_uses"))
