"""One-year-ahead enrollment forecasts per school and course.

A single linear regression is fitted across all courses on ln(1 + enrollment), so large and small
courses carry similar weight. Most features are medians of a course's earlier terms, which are
robust to outliers from mistyped counts or truncated reports.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.periods import period_index
from rollbook.sources.folders import materialize

_FEATURES = (
    "latest",
    "median_of_three",
    "median_of_five",
    "median_of_all",
    "median_of_season",
)


def forecast_terms(sections: DataFrame, year: int) -> DataFrame:
    """Forecast each course's enrollment per term of `year` from earlier years, alongside actuals.

    `baseline` is the naive forecast: the course's enrollment in its latest term before `year`.
    Courses with no such term are excluded.
    """
    examples = materialize(_build_features(sections.filter(F.col("year") <= year)))
    log_prediction = _fit_forecast_expression(examples.filter(F.col("year") < year))
    predicted = F.greatest(F.expm1(log_prediction), F.lit(0.0)).alias("predicted")
    test_set = examples.filter(F.col("year") == year)
    return test_set.select(
        "folder", "Course_ID", "term", "actual", "baseline", predicted
    )


def _build_features(sections: DataFrame) -> DataFrame:
    """Return one row per course and term, with features computed from earlier calendar years."""
    course_key = ("folder", "Course_ID")
    term = F.struct(
        period_index(), "year", "term", "actual", F.log1p("actual").alias("level")
    )
    past_levels = F.col("past.level")
    seasonal_levels = F.filter("past", lambda x: x.term == F.col("term")).level
    return (
        sections.groupBy(*course_key, "year", "term")
        .agg(F.greatest(F.sum("Total"), F.lit(0)).alias("actual"))
        # With two terms a year, a course's full time series is small enough to collect into an array.
        .groupBy(*course_key)
        .agg(F.sort_array(F.collect_list(term)).alias("series"))
        .select(*course_key, "series", F.inline("series"))
        .withColumn("past", F.filter("series", lambda x: x.year < F.col("year")))
        .filter(F.size("past") > 0)
        .withColumn("season", _last(seasonal_levels, 3))
        .select(
            *course_key,
            "year",
            "term",
            "actual",
            "level",
            F.element_at("past.actual", -1).alias("baseline"),
            F.element_at(past_levels, -1).alias("latest"),
            _array_median(_last(past_levels, 3)).alias("median_of_three"),
            _array_median(_last(past_levels, 5)).alias("median_of_five"),
            _array_median(past_levels).alias("median_of_all"),
            F.coalesce(
                _array_median(F.col("season")), _array_median(past_levels)
            ).alias("median_of_season"),
        )
    )


def _fit_forecast_expression(training_set: DataFrame) -> Column:
    """Fit the model and return its log-scale prediction, or the five-term median without training data."""
    if training_set.isEmpty():
        return F.col("median_of_five")
    vectors = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(training_set)
    # The features are nearly collinear; light L2 regularization keeps the normal equations solvable.
    model = LinearRegression(labelCol="level", solver="normal", regParam=0.001).fit(
        vectors
    )
    # Round for reproducibility: the last digits depend on task completion order.
    weights = (round(float(weight), 6) for weight in model.coefficients)
    weighted_sum = sum(
        F.col(feature) * weight for feature, weight in zip(_FEATURES, weights)
    )
    return weighted_sum + round(model.intercept, 6)


def _last(values: Column, count: int) -> Column:
    return F.slice(F.reverse(values), 1, count)


def _array_median(values: Column) -> Column:
    """Return the median of an array, or null if it is empty."""
    ordered = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(ordered, F.shiftright(size - 1, 1))
        + F.get(ordered, F.shiftright(size, 1))
    ) / 2
