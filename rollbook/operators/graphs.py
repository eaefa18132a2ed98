"""Graph traversal to arbitrary depth using iterative joins.

Each iteration shortens paths by a constant factor rather than by one hop. Its result is
checkpointed to the shared folder, so query plans stay small and a lost executor costs at most part
of one iteration. Each checkpoint is released as soon as the next one is written.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.sources.folders import IterationCheckpointer, materialize


def group_connected_members(
    memberships: DataFrame, member_col: str, keys: Sequence[str]
) -> DataFrame:
    """Find the connected components of members that share values in the `keys` columns.

    Returns `member_col` and `group_id`, the component's smallest member, for every other member.
    Members that share a key are linked to the smallest of them rather than pairwise. The edges are
    then merged by alternating large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014), which never increase the edge count.
    """
    deduped = memberships.select(*keys, F.col(member_col).alias("high")).distinct()
    key_stats = deduped.groupBy(*keys).agg(
        F.min("high").alias("low"), F.count("*").alias("size")
    )
    linked = lookup_join(deduped, key_stats.filter(F.col("size") > 1), keys)
    links = materialize(linked.select("high", "low").filter("high <> low").distinct())
    checkpointer = IterationCheckpointer(links.sparkSession)
    while not is_star_forest(links):
        links = checkpointer.store(_merge_stars, links)
    return links.toDF(member_col, "group_id")


def find_terminal_nodes(successors: DataFrame) -> DataFrame:
    """Follow each `node`'s single `next` pointer to its terminal node (`last`), counting `hops`.

    A terminal node has no row in `successors`. Both values are null if the chain enters a cycle.
    """
    chains = successors.select("node", "next", F.lit(1).cast("bigint").alias("hops"))
    chains = chains.withColumn("ended", F.lit(False))
    ended_count = 0
    checkpointer = IterationCheckpointer(chains.sparkSession)
    while True:
        chains = checkpointer.store(_jump_pointers, chains)
        prev_ended_count = ended_count
        ended_count, node_count = chains.agg(F.count_if("ended"), F.count("*")).first()
        # Every unresolved acyclic chain resolves a node per iteration, so no progress means cycles.
        if ended_count in (node_count, prev_ended_count):
            return chains.select(
                "node",
                F.when(F.col("ended"), F.col("next")).alias("last"),
                F.when(F.col("ended"), F.col("hops")).alias("hops"),
            )


def find_ancestors(parents: DataFrame) -> DataFrame:
    """Pair each `node`, which has one `parent`, with itself and every ancestor listed as a `node`.

    The result has one row per node and level. Cycles do not produce duplicate pairs.
    """
    nodes = parents.select(F.col("node").alias("parent"))
    valid_links = lookup_join(parents, nodes, ["parent"], "semi")
    pairs = materialize(
        parents.select(
            "node", F.col("node").alias("ancestor"), F.lit(0).alias("steps")
        ).union(valid_links.select("node", "parent", F.lit(1)).filter("node <> parent"))
    )
    checkpointer = IterationCheckpointer(pairs.sparkSession)
    depth = 1
    while not (frontier := pairs.filter(F.col("steps") == depth)).isEmpty():
        pairs = checkpointer.store(_expand_ancestors, pairs, frontier)
        depth = depth * 2
    return pairs.drop("steps")


def is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that is the larger (`high`) endpoint of an edge has degree 1."""
    ends = links.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))
    nodes = ends.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return nodes.filter("is_high = 1 AND links > 1").isEmpty()


def _jump_pointers(chains: DataFrame) -> DataFrame:
    """Advance each unresolved node's pointer to its successor's current target."""
    successors = chains.toDF("next", "beyond", "more_hops", "ends_there")
    advanced = lookup_join(
        chains.filter("NOT ended"), successors, ["next"], "left"
    ).select(
        "node",
        F.coalesce("beyond", "next").alias("next"),
        (F.col("hops") + F.zeroifnull("more_hops")).alias("hops"),
        F.coalesce("ends_there", F.lit(True)).alias("ended"),
    )
    return advanced.union(chains.filter("ended"))


def _expand_ancestors(pairs: DataFrame, frontier: DataFrame) -> DataFrame:
    """Extend each node's ancestors with those of its most distant known ancestor."""
    ancestors = pairs.toDF("ancestor", "higher", "more_steps")
    new_pairs = lookup_join(frontier, ancestors, ["ancestor"]).select(
        "node", "higher", F.col("steps") + F.col("more_steps")
    )
    return (
        pairs.union(new_pairs)
        .groupBy("node", "ancestor")
        .agg(F.min("steps").alias("steps"))
    )


def _merge_stars(links: DataFrame) -> DataFrame:
    return _small_star(materialize(_large_star(links)))


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("high", "low")
    joined = lookup_join(links, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(links, _min_neighbours(links), ["high"])
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()
