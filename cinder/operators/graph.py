"""Graph operators over adjacency lines: degrees, edges, breadth-first search and connected components.

The graph arrives as adjacency rows (node_id, neighbors) where a node may head several lines. Degree-style summaries
are aggregates with map-side partial steps, so a hub listed by most nodes costs one partial row per task. The
iterative operators keep their per-round state in a :class:`~cinder.sources.rounds.RoundStore`: each round is read
back from storage, which bounds the lineage and lets a stopped run resume.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.operators.ratings import ranked
from cinder.session import materialise
from cinder.sources.rounds import RoundStore


def node_degrees(adjacency: DataFrame) -> DataFrame:
    """(node_id, degree): neighbour entries over all lines a node heads; repeats and self-references count.

    ``adjacency`` holds either ``n_neighbors`` (neighbour tokens per line, parseable or not) or ``neighbors``.
    """
    per_line = F.col("n_neighbors") if "n_neighbors" in adjacency.columns else F.size("neighbors")
    return adjacency.groupBy("node_id").agg(F.sum(per_line).cast("bigint").alias("degree"))


def merge_adjacency(adjacency: DataFrame) -> DataFrame:
    """(node_id, neighbors): all neighbour entries of a node's lines in one ascending list, repeats and NULLs kept."""
    merged = adjacency.groupBy("node_id").agg(F.flatten(F.collect_list("neighbors")).alias("neighbors"))
    return merged.select("node_id", F.sort_array("neighbors").alias("neighbors"))


def degree_distribution(adjacency: DataFrame) -> DataFrame:
    """(degree, n_nodes): how many heading nodes have each degree, 0 included."""
    return node_degrees(adjacency).groupBy("degree").agg(F.count(F.lit(1)).alias("n_nodes"))


def edge_list(adjacency: DataFrame) -> DataFrame:
    """(src, dst, n_listed): distinct directed edges and how often each is listed."""
    exploded = adjacency.select(F.col("node_id").alias("src"), F.explode("neighbors").alias("dst"))
    return exploded.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_listed"))


def top_connected(adjacency: DataFrame, names: DataFrame, k: int) -> DataFrame:
    """(rank_no, node_id, name, degree): the k nodes with most neighbour entries; a tie goes to the larger id."""
    top = ranked(node_degrees(adjacency), [F.desc("degree"), F.desc("node_id")], k)
    small_names = names.join(F.broadcast(top.select("node_id")), "node_id", "left_semi")
    return top.join(small_names, "node_id", "left").select("rank_no", "node_id", "name", "degree")


def expand_frontier(frontier: DataFrame, adjacency: DataFrame) -> DataFrame:
    """(node_id, distance): one row per listed out-edge of each frontier node, one hop further; not deduplicated.

    ``adjacency`` holds one row per line (node_id, neighbors). Whole lines meet the frontier; only matches are exploded.
    """
    step = adjacency.select("node_id", "neighbors").join(frontier, "node_id")
    return step.select(F.explode("neighbors").alias("node_id"), (F.col("distance") + 1).cast("int").alias("distance"))


@dataclass
class SearchResult:
    distances: DataFrame       # (node_id, distance) of every reached node
    progress: DataFrame        # (round_no, frontier_size, edges_followed, target_hits) per round run
    reached_target: bool


def breadth_first(spark: SparkSession, edge_counts: DataFrame, source: int, store: RoundStore,
                  target: int | None = None, max_depth: int | None = None) -> SearchResult:
    """Level-synchronous search from ``source`` along directed edges (src, dst, n_listed).

    Round r expands the nodes first reached at distance r-1: it follows their edges, drops nodes already reached, and
    writes the new frontier to round r of ``store``. The search ends when a round reaches ``target``, when a round
    adds no node, or at ``max_depth``. Rerunning with the same store resumes after the last complete round. Per round
    only two numbers (frontier size, target reached) travel to the Spark driver.
    """
    edges = edge_counts.select("src", "dst", "n_listed")
    if store.last() is None:
        store.write(0, {"frontier": spark.createDataFrame([(int(source), 0)], "node_id BIGINT, distance INT")})
    while not store.is_done():
        r = store.last()
        frontier = store.read(r, "frontier")
        is_target = (F.col("node_id") == F.lit(target)) if target is not None else F.lit(False)
        summary = frontier.agg(F.count(F.lit(1)).alias("size"),
                               F.coalesce(F.max(is_target.cast("int")), F.lit(0)).alias("hit")).first()
        reached = r > 0 and summary["hit"] == 1
        same_ends = target is not None and r == 0 and int(source) == int(target)
        if reached or same_ends or summary["size"] == 0 or (max_depth is not None and r >= max_depth):
            store.mark_done()
            break
        visited = store.read_rounds("frontier", list(range(r + 1))).select("node_id")
        step = frontier.select("node_id").join(edges, F.col("node_id") == F.col("src"))
        nxt = (step.select(F.col("dst").alias("node_id")).distinct()
               .join(visited, "node_id", "left_anti")
               .select("node_id", F.lit(r + 1).cast("int").alias("distance")))
        store.write(r + 1, {"frontier": nxt})
    rounds = store.completed()
    distances = store.read_rounds("frontier", rounds)
    return SearchResult(distances, search_progress(distances, edges, rounds[-1], target, source),
                        target is not None and distances.where(F.col("node_id") == target).limit(1).count() > 0)


def search_progress(distances: DataFrame, edges: DataFrame, last_round: int, target: int | None,
                    source: int) -> DataFrame:
    """(round_no, frontier_size, edges_followed, target_hits) of the rounds a search ran.

    Round r expanded the nodes at distance r - 1, so the rounds run are 1..last_round unless the search stopped at
    once because source and target are the same.
    """
    if target is not None and int(source) == int(target):
        last_round = 0
    expanded = distances.where(F.col("distance") < last_round)
    sizes = expanded.groupBy("distance").agg(F.count(F.lit(1)).alias("frontier_size"))
    hits = F.col("dst") == F.lit(target) if target is not None else F.lit(False)
    work = expanded.join(edges, F.col("node_id") == F.col("src")).groupBy("distance").agg(
        F.sum("n_listed").alias("edges_followed"), F.sum(F.when(hits, F.col("n_listed"))).alias("target_hits"))
    joined = sizes.join(work, "distance", "left")
    return joined.select((F.col("distance") + 1).cast("int").alias("round_no"),
                         F.col("frontier_size").cast("bigint").alias("frontier_size"),
                         F.coalesce("edges_followed", F.lit(0)).cast("bigint").alias("edges_followed"),
                         F.coalesce("target_hits", F.lit(0)).cast("bigint").alias("target_hits"))


def shortest_path(edges: DataFrame, distances: DataFrame, target: int) -> DataFrame:
    """(hop, node_id) along a shortest path from the source of ``distances`` to ``target``; no row if it isn't reached.

    Of equally short paths, the one with the smaller node id where they first differ. Steps back level by level from the
    target: each node of a level keeps the least of the paths that its out-edges open, so a level is one join and one
    aggregate, and only nodes that lead to the target are carried on.
    """
    end = distances.where(F.col("node_id") == target)
    found = end.first()
    paths = end.select("node_id", F.array("node_id").alias("path"))
    for level in range(found["distance"] - 1 if found else -1, -1, -1):
        here = distances.where(F.col("distance") == level).select(F.col("node_id").alias("src"))
        ahead = edges.join(paths.withColumnRenamed("node_id", "dst"), "dst").join(here, "src", "left_semi")
        paths = materialise(ahead.groupBy("src").agg(F.min("path").alias("path")).select(
            F.col("src").alias("node_id"), F.concat(F.array("src"), "path").alias("path")))
    return paths.select(F.posexplode("path").alias("hop", "node_id"))


def undirected_edges(edge_counts: DataFrame) -> DataFrame:
    """(u, v): each listed edge in both directions, self-loops dropped, distinct."""
    e = edge_counts.where(F.col("src") != F.col("dst")).select(F.col("src").alias("u"), F.col("dst").alias("v"))
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _symmetric(pairs: DataFrame, distinct: bool = True) -> DataFrame:
    p = pairs.where(F.col("u") != F.col("v"))
    both = p.unionByName(p.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.distinct() if distinct else both


def large_star(e: DataFrame, distinct: bool = True) -> DataFrame:
    """Link every larger neighbour of u to the smallest node of u's closed neighbourhood.

    With ``distinct=False`` repeated edges are kept; a following small-star step only takes minima and removes them.
    """
    m = e.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m"))
    out = e.where(F.col("v") > F.col("u")).join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _symmetric(out, distinct)


def small_star(e: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    smaller = e.where(F.col("v") < F.col("u"))
    m = smaller.groupBy("u").agg(F.min("v").alias("m"))
    spokes = smaller.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = m.select("u", F.col("m").alias("v"))
    return _symmetric(spokes.unionByName(centre))


def edge_digest(edges: DataFrame) -> tuple:
    """Row count and order-free hashes of distinct edges (u, v); equal edge sets have equal digests."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")),
                           F.bit_xor(F.xxhash64(F.lit(1), "u", "v"))).first())


def connected_components(spark: SparkSession, edge_counts: DataFrame, nodes: DataFrame,
                         store: RoundStore) -> DataFrame:
    """(node_id, component): the smallest node id of each node's component, edge direction ignored.

    Each stored round runs one large-star and one small-star step (a few joins and aggregates) over the undirected
    edge set; when a round leaves the edge set unchanged, every component is a star around its smallest node. This
    takes O(log^2 n) rounds, independent of the graph's diameter. Rounds are stored, so a stopped run resumes from
    the last complete one, and reading each round back keeps the lineage to one iteration.
    """
    if store.last() is None:
        store.write(0, {"edges": undirected_edges(edge_counts)})
    while not store.is_done():
        r = store.last()
        before = store.read(r, "edges")
        store.write(r + 1, {"edges": small_star(large_star(before, distinct=False))})
        if edge_digest(store.read(r + 1, "edges")) == edge_digest(before):
            store.mark_done()
    final = store.read(store.last(), "edges")
    labels = final.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("node_id"), F.least("m", "u").alias("component"))
    all_nodes = nodes.select("node_id").distinct()
    return (all_nodes.join(labels, "node_id", "left")
            .select("node_id", F.coalesce("component", "node_id").alias("component")))
