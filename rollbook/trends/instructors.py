"""Instructor teaching load report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.names import extract_team_members
from rollbook.layout import SECTION_KEY


def teaching_load(sections: DataFrame) -> DataFrame:
    """Count sections, courses and enrollments per instructor and year.

    Enrollments in a team-taught section are split equally among its instructors.
    """
    instructor_year_key = ("folder", "instructor", "year")
    enrollment_share = F.greatest("Total", F.lit(0)) / F.size("team")
    return (
        sections.withColumn("team", extract_team_members(F.col("Instructor_Full_Name")))
        .withColumn("instructor", F.explode("team"))
        .groupBy(*instructor_year_key, "term", *SECTION_KEY)
        .agg(F.sum(enrollment_share).alias("credit"))
        .groupBy(*instructor_year_key)
        .agg(
            F.count("*").alias("sections"),
            F.count_distinct("Course_ID").alias("course_ids"),
            F.sum("credit").alias("credited_enrollments"),
        )
    )
