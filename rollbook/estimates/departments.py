"""Predict a course's department from its title, short name and school.

The model is a back-off classifier. Training records the most frequent department for each feature,
such as "subject ECON at this school". Prediction uses the course's most specific known feature.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.layout import COURSE_KEY, UNKNOWN
from rollbook.operators.joins import lookup_join
from rollbook.sources.folders import materialize

_EXAMPLE_KEY = ("folder", *COURSE_KEY)
_FEATURE_KEY = ("level", "school", "text")


def suggest_departments(
    silver: DataFrame, holdout_suffixes: Sequence[str] = ("0", "5")
) -> DataFrame:
    """Predict departments for unlabelled courses and for a holdout set used for evaluation.

    The holdout set is selected by the last character of the course id, so all spelling variants of
    a course fall in the same split.
    """
    examples = materialize(silver.select(*_EXAMPLE_KEY).distinct())
    is_labelled = ~F.col("Course_Department").isin("", UNKNOWN)
    is_training = is_labelled & ~F.right("Course_ID", F.lit(1)).isin(*holdout_suffixes)
    model = materialize(train(examples.filter(is_training)))
    return predict(model, examples.filter(~is_training))


def train(examples: DataFrame) -> DataFrame:
    """Return the most frequent department and a confidence score for each feature."""
    counts = (
        _explode_features(examples).groupBy(*_FEATURE_KEY, "Course_Department").count()
    )
    top_department = F.min_by(
        "Course_Department", F.struct(-F.col("count"), "Course_Department")
    )
    # Smooth the denominator so a feature seen only once does not get full confidence.
    confidence = F.max("count") / (F.sum("count") + 1)
    return counts.groupBy(*_FEATURE_KEY).agg(
        top_department.alias("department"), confidence.alias("confidence")
    )


def predict(model: DataFrame, courses: DataFrame) -> DataFrame:
    """Add `suggested_department` to distinct courses; it is null only if the model is empty."""
    sort_key = F.struct("level", -F.col("confidence"), "department")
    suggestion = F.min_by("department", F.when(F.isnotnull("department"), sort_key))
    matches = lookup_join(_explode_features(courses), model, _FEATURE_KEY, "left")
    return matches.groupBy(*courses.columns).agg(
        suggestion.alias("suggested_department")
    )


def _explode_features(courses: DataFrame) -> DataFrame:
    """Return one row per course and feature. Lower levels are more specific; the last is a catch-all."""

    def normalize(column: str) -> Column:
        return F.lower(F.trim(F.nullif(F.col(column), F.lit(UNKNOWN))))

    name = normalize("Course_Name")
    title = normalize("Course_Title")
    subject = F.array(F.regexp_extract(name, r"\p{L}+", 0))
    words = F.array_distinct(F.split(F.coalesce(title, F.lit("")), r"[^\p{L}\p{M}]+"))
    same_school = F.col("folder")
    any_school = F.lit("")
    wildcard = F.lit(["*"])
    levels = [
        (same_school, F.array(name)),
        (same_school, F.array(title)),
        (same_school, subject),
        (any_school, subject),
        (same_school, words),
        (any_school, words),
        (same_school, wildcard),
        (any_school, wildcard),
    ]
    features = (
        F.struct(
            F.lit(level).alias("level"), school.alias("school"), texts.alias("texts")
        )
        for level, (school, texts) in enumerate(levels)
    )
    return (
        courses.select("*", F.inline(F.array(*features)))
        .select(*courses.columns, "level", "school", F.explode("texts").alias("text"))
        .filter(F.col("text") != "")
    )
