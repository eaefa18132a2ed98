"""Group near-duplicate vectors using an exact epsilon grid order join.

Based on Böhm et al., "Epsilon Grid Order", 2001. Unit vectors with a cosine similarity of at
least t lie within epsilon = sqrt(2 - 2t) of each other, and projecting onto orthonormal axes never
increases that distance. Vectors are sorted by their cell in a grid of that width on the leading
principal axes. Intervals of the sorted sequence are then joined recursively, pruning any pair whose
bounding boxes are more than epsilon apart. Spark runs the recursion down to leaves of bounded size,
one level per join, and a task continues it within each leaf pair. Tasks return counts and spanning
edges, never the matching pairs themselves. Full vectors are stored once; sorting and recursion
shuffle only the projected coordinates.

Pruning depends on the data. Without dominant principal axes, every leaf pair within a label must be
compared, which is still exact but takes quadratic time.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.components import connected_components, merge_components
from rollbook.llm.sampling import bounded_sample
from rollbook.llm.vectors import (
    as_matrix,
    most_common_dimension,
    is_valid_vector,
    normalize_rows,
)
from rollbook.operators.joins import lookup_join
from rollbook.operators.ordering import with_exclusive_prefix_sum
from rollbook.sources.folders import materialize

# Blocking key: only vectors that match on these columns are compared.
_VECTOR_SPACE_KEY = ["label", "length"]
# Two halves of a 128-bit hash, used instead of the full vector to join duplicates to their point.
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_BRANCHING_FACTOR = 16
_COMPARISON_BATCH_SIZE = 256
# Tolerance added to the squared radius so rounding errors never prune a borderline match.
_EPSILON = 1e-9


def group_similar_vectors(
    vectors: DataFrame,
    threshold: float,
    axes: int = 12,
    leaf_size: int = 4096,
    sample_size: int = 10_000,
) -> DataFrame:
    """Link rows with the same `label` and an `embedding` cosine similarity of at least `threshold`.

    For each row, return `vec_id`, `n_links` (the number of other rows linked to it), `component_id`
    (the smallest id in its connected component) and `kept` (whether that id is its own). The
    principal axes are fitted on at most `sample_size` vectors. `axes`, `leaf_size` and
    `sample_size` affect only performance.

    Rows have no links if their label or id is null, or if their vector is null, empty, zero or
    contains a null or non-finite value. Vectors of different dimensions are not compared. Duplicate
    rows link to each other, and rows with the same id belong to the same component. Other columns
    are ignored, and empty input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    df = vectors.select(F.col("vec_id").cast("long"), "label", "embedding")
    is_valid = (
        F.isnotnull("vec_id") & F.isnotnull("label") & is_valid_vector("embedding")
    )
    valid_df = df.filter(is_valid).withColumns(
        {
            column: F.xxhash64(F.lit(column), "label", "embedding")
            for column in _DIGEST_COLUMNS
        }
    )
    points = _points(valid_df, _fit_principal_axes(valid_df, axes, sample_size))
    reach = 2 - 2 * threshold + _EPSILON
    ordered = _sort_by_grid(points, reach, leaf_size)
    leaf_points = points.join(ordered.select("point", "position", "leaf"), "point")
    matches = materialize(
        _join_leaves(
            leaf_points,
            _find_candidate_leaf_pairs(ordered, axes, reach),
            threshold,
            reach,
        )
    )

    degrees = matches.groupBy("point").agg(F.sum("neighbours").alias("neighbours"))
    n_links = (F.zeroifnull("neighbours") + F.col("copies") - 1).alias("n_links")
    point_stats = points.join(degrees, "point", "left").select(
        *_DIGEST_COLUMNS, "first_id", n_links
    )
    members = lookup_join(
        valid_df.select("vec_id", *_DIGEST_COLUMNS), point_stats, _DIGEST_COLUMNS
    )
    members = materialize(members.drop(*_DIGEST_COLUMNS))
    edges = members.select("vec_id", "first_id").union(
        matches.select("first_id", "linked_id")
    )
    components = connected_components(edges.toDF("high", "low").filter("high <> low"))

    invalid_df = df.filter(~is_valid).select("vec_id", F.lit(0))
    all_rows = members.select("vec_id", "n_links").union(invalid_df)
    return all_rows.join(
        components.toDF("vec_id", "smallest"), "vec_id", "left"
    ).select(
        "vec_id",
        "n_links",
        F.coalesce("smallest", "vec_id").alias("component_id"),
        F.isnull("smallest").alias("kept"),
    )


def _fit_principal_axes(valid_df: DataFrame, axes: int, sample_size: int) -> np.ndarray:
    """Return orthonormal PCA axes by descending variance, zero-padded to `axes` columns."""
    dimension, row_count = most_common_dimension(valid_df, "embedding")
    embeddings = valid_df.filter(F.size("embedding") == dimension).select("embedding")
    sample = bounded_sample(embeddings, sample_size, row_count).toArrow()["embedding"]
    basis = np.zeros((dimension, axes))
    if len(sample):
        unit_vectors = normalize_rows(as_matrix(sample))
        centred = unit_vectors - unit_vectors.mean(axis=0)
        top_eigenvectors = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :axes]
        basis[:, : top_eigenvectors.shape[1]] = top_eigenvectors
    return basis


def _points(valid_df: DataFrame, basis: np.ndarray) -> DataFrame:
    """Deduplicate vectors per label, adding an id, a `copies` count and projected `coordinates`."""

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        coordinates = np.zeros((len(vectors), basis.shape[1]))
        for length in np.unique(lengths):
            unit_vectors = normalize_rows(as_matrix(vectors.filter(lengths == length)))
            coordinates[lengths == length] = (
                unit_vectors[:, : len(basis)] @ basis[:length]
            )
        return pa.array(list(coordinates), pa.list_(pa.float64()))

    deduplicated = valid_df.groupBy(*_DIGEST_COLUMNS, "label", "embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    projected = deduplicated.withColumn("coordinates", project("embedding"))
    key_columns = {
        "length": F.size("embedding"),
        "point": F.monotonically_increasing_id(),
    }
    return materialize(projected.withColumns(key_columns))


def _sort_by_grid(points: DataFrame, reach: float, leaf_size: int) -> DataFrame:
    """Return each point's coordinates, its `position` in grid order and its `leaf`."""
    cell = F.transform(
        "coordinates", lambda coordinate: F.floor(coordinate / reach**0.5)
    )
    with_cells = points.select(
        *_VECTOR_SPACE_KEY, "point", "coordinates", cell.alias("cell")
    )
    sort_keys = ["cell", "coordinates", "point"]
    ranked = with_exclusive_prefix_sum(
        with_cells, _VECTOR_SPACE_KEY, sort_keys, F.lit(1), "position"
    ).drop("cell")
    return materialize(ranked.withColumn("leaf", F.expr(f"position DIV {leaf_size:d}")))


def _find_candidate_leaf_pairs(
    ordered: DataFrame, axes: int, reach: float
) -> DataFrame:
    """Find leaf pairs `a` <= `b` that may contain a match, pruning top-down by bounding box."""

    def merge_boxes(boxes: DataFrame, fanout: int) -> DataFrame:
        parents = boxes.groupBy(
            *_VECTOR_SPACE_KEY, F.expr(f"node DIV {fanout}").alias("node")
        )
        low = F.array(*(F.min(F.col("low")[axis]) for axis in range(axes)))
        high = F.array(*(F.max(F.col("high")[axis]) for axis in range(axes)))
        return materialize(parents.agg(low.alias("low"), high.alias("high")))

    corners = (F.col("coordinates").alias(corner) for corner in ("low", "high"))
    levels = [
        merge_boxes(
            ordered.select(*_VECTOR_SPACE_KEY, F.col("leaf").alias("node"), *corners), 1
        )
    ]
    last_leaf = levels[0].agg(F.max("node")).first()[0] or 0
    while last_leaf >= _BRANCHING_FACTOR ** (len(levels) - 1):
        levels.append(merge_boxes(levels[-1], _BRANCHING_FACTOR))

    def axis_gap(axis: int):
        a_to_b = F.col("b_low")[axis] - F.col("a_high")[axis]
        return F.greatest(
            a_to_b, F.col("a_low")[axis] - F.col("b_high")[axis], F.lit(0)
        )

    pairs = levels.pop().select(
        *_VECTOR_SPACE_KEY, F.col("node").alias("a"), F.col("node").alias("b")
    )
    for boxes in reversed(levels):
        for side in "ab":
            first_child = F.col(side) * _BRANCHING_FACTOR
            children = pairs.withColumn(
                side,
                F.explode(F.sequence(first_child, first_child + _BRANCHING_FACTOR - 1)),
            )
            side_boxes = boxes.toDF(
                *_VECTOR_SPACE_KEY, side, f"{side}_low", f"{side}_high"
            )
            pairs = children.join(side_boxes, [*_VECTOR_SPACE_KEY, side])
        candidates = pairs.filter("a <= b").filter(
            sum(axis_gap(axis) ** 2 for axis in range(axes)) <= reach
        )
        pairs = materialize(candidates.select(*_VECTOR_SPACE_KEY, "a", "b"))
    return pairs


def _join_leaves(
    ordered: DataFrame, pairs: DataFrame, threshold: float, reach: float
) -> DataFrame:
    """Return each matched point's `neighbours` count and local component id, per leaf pair."""

    def join_pair(members: pa.Table) -> pa.Table:
        members = members.sort_by("position")
        unit_vectors = normalize_rows(as_matrix(members["embedding"]))
        copies = members["copies"].to_numpy()
        leaf_ids = members["leaf"].to_numpy()
        leaf_a = slice(0, np.searchsorted(leaf_ids, leaf_ids[0], "right"))
        leaf_b = slice(np.searchsorted(leaf_ids, leaf_ids[-1]), len(leaf_ids))
        degrees = np.zeros(len(leaf_ids), np.int64)
        roots = np.arange(len(leaf_ids))
        for a, b in _iter_candidate_intervals(
            as_matrix(members["coordinates"]), leaf_a, leaf_b, reach
        ):
            is_match = unit_vectors[a] @ unit_vectors[b].T >= threshold
            is_match = np.triu(is_match, 1) if a == b else is_match
            if is_match.any():
                degrees[a] += is_match @ copies[b]
                degrees[b] += copies[a] @ is_match
                left, right = np.nonzero(is_match & (roots[a, None] != roots[b]))
                merge_components(roots, left + a.start, right + b.start)
        columns = {
            "point": members["point"],
            "neighbours": degrees,
            "first_id": members["first_id"],
            "linked_id": members["first_id"].take(roots),
        }
        return pa.table(columns).filter(degrees > 0)

    exploded_pairs = pairs.withColumn(
        "leaf", F.explode(F.array_distinct(F.array("a", "b")))
    )
    grouped = exploded_pairs.join(ordered, [*_VECTOR_SPACE_KEY, "leaf"]).groupBy(
        *_VECTOR_SPACE_KEY, "a", "b"
    )
    schema = "point long, neighbours long, first_id long, linked_id long"
    return grouped.applyInArrow(join_pair, schema)


def _iter_candidate_intervals(
    coordinates: np.ndarray, a: slice, b: slice, reach: float
) -> Iterator[tuple[slice, slice]]:
    """Recursively bisect two equal or disjoint intervals, yielding batch-sized pairs whose
    bounding boxes are within a squared distance of `reach`."""
    points_a = coordinates[a]
    points_b = coordinates[b]
    gaps = np.maximum(
        points_a.min(axis=0) - points_b.max(axis=0),
        points_b.min(axis=0) - points_a.max(axis=0),
    )
    if np.square(gaps.clip(0)).sum() > reach:
        return
    if max(len(points_a), len(points_b)) <= _COMPARISON_BATCH_SIZE:
        yield a, b
        return
    for half_a in _bisect_interval(a):
        for half_b in _bisect_interval(b):
            if half_a.start <= half_b.start:
                yield from _iter_candidate_intervals(coordinates, half_a, half_b, reach)


def _bisect_interval(interval: slice) -> list[slice]:
    if interval.stop - interval.start <= _COMPARISON_BATCH_SIZE:
        return [interval]
    middle = (interval.start + interval.stop) // 2
    return [slice(interval.start, middle), slice(middle, interval.stop)]
