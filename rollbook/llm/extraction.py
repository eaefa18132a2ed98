"""Extract the main text of web pages by voting on content paths per host.

A long disclaimer can outscore a short article on a single page, but a site's template puts articles
in a consistent location. Each page therefore scores its containers and votes for the best one's
path, built from tags and class names without serial numbers. Votes are aggregated per host, and a
second pass extracts text using each host's top paths. Only votes are shuffled, provided the
selected paths are small enough to broadcast.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.page_layout import Page
from rollbook.llm.texts import sanitize_utf8
from rollbook.operators.joins import lookup_join
from rollbook.operators.ordering import top_per_group
from rollbook.sources.folders import materialize

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:\s]+)"
)


def select_template_paths(
    pages: DataFrame, max_templates: int = 3, min_vote_ratio: float = 0.25
) -> DataFrame:
    """Return the most-voted `paths` for each `host`, breaking ties lexicographically.

    A host may use several layouts, so up to `max_templates` paths are selected, each with at least
    `min_vote_ratio` times the top path's votes. Pages without a host or without prose do not vote.
    """

    def count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = (Page(html.as_py() or "").best_path() for html in batch["html"])
            votes = Counter(zip(batch["host"].to_pylist(), paths))
            rows = [(*key, count) for key, count in votes.items() if key[1] is not None]
            if rows:
                yield pa.record_batch(list(zip(*rows)), ["host", "path", "votes"])

    pages_with_host = pages.select(_extract_host(), sanitize_utf8("html")).filter(
        "host <> ''"
    )
    partial_counts = pages_with_host.mapInArrow(
        count_votes, "host string, path string, votes long"
    )
    totals = partial_counts.groupBy("host", "path").agg(F.sum("votes").alias("votes"))
    top_paths = top_per_group(
        totals, ["host"], [F.desc("votes"), "path"], max_templates
    )
    vote_ratio = F.col("votes") / F.max("votes").over(Window.partitionBy("host"))
    selected = top_paths.withColumn("share", vote_ratio).filter(
        F.col("share") >= min_vote_ratio
    )
    sorted_paths = F.sort_array(F.collect_list(F.struct("position", "path")))
    return materialize(selected.groupBy("host").agg(sorted_paths.path.alias("paths")))


def extract_main_text(
    pages: DataFrame, template_paths: DataFrame | None = None
) -> DataFrame:
    """Add a `text` column with the article extracted from each full `html` document.

    Menus, ads, comments and markup are removed. Character references are decoded, whitespace and
    line breaks within a block collapse to one space, and blocks are joined with newlines.

    `template_paths` is the output of `select_template_paths`, e.g. from an earlier crawl, and is
    computed from `pages` if omitted. A page with no valid `url`, or with none of its host's paths,
    falls back to its own best container. Null or empty pages and pages without an article produce
    an empty string. All rows and columns are preserved, duplicate rows each count as a vote, and
    an existing `text` column is overwritten.
    """

    @F.arrow_udf("string")
    def extract_text(documents: pa.Array, paths: pa.Array) -> pa.Array:
        parsed = (Page(html.as_py() or "") for html in documents)
        texts = (
            page.main_text(host_paths or [])
            for page, host_paths in zip(parsed, paths.to_pylist())
        )
        return pa.array(texts, pa.string(), size=len(documents))

    template_paths = (
        select_template_paths(pages) if template_paths is None else template_paths
    )
    pages_with_host = pages.select(F.struct("*").alias("page"), _extract_host())
    joined = lookup_join(pages_with_host, template_paths, ["host"], "left")
    text = extract_text(sanitize_utf8("page.html"), "paths")
    return joined.select(F.col("page").withField("text", text).alias("page")).select(
        "page.*"
    )


def _extract_host() -> Column:
    """Return the lowercase host of `url`, or an empty string if it has none."""
    url = F.coalesce(sanitize_utf8("url"), F.lit(""))
    return F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)).alias("host")
