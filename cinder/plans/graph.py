"""Graph jobs over the adjacency lines and node names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.operators import graph as ops
from cinder.operators import influence
from cinder.sources import lines, publish
from cinder.sources.rounds import RoundStore, input_fingerprint
from cinder.sources.tables import read_table, spread, table_path
from cinder.session import job_dir

_TOKENS = r"regexp_extract_all(line, '[^ \t]+')"

GRAPH_LINES_SQL = f"""
    SELECT line_no, CAST(tk[1] AS BIGINT) AS node_id, list_transform(tk[2:], lambda x: CAST(x AS BIGINT)) AS neighbors
    FROM (SELECT line_no, {_TOKENS} AS tk FROM graph_lines) WHERE len(tk) > 0
"""

NODE_DEGREES_SQL = f"""
    SELECT node_id, CAST(sum(len(neighbors)) AS BIGINT) AS degree FROM ({GRAPH_LINES_SQL}) GROUP BY node_id
"""

MERGE_ADJACENCY_SQL = f"""
    SELECT node_id, list_sort(flatten(list(neighbors))) AS neighbors FROM ({GRAPH_LINES_SQL}) GROUP BY node_id
"""

DEGREE_DISTRIBUTION_SQL = f"""
    SELECT degree, count(*) AS n_nodes FROM ({NODE_DEGREES_SQL}) GROUP BY degree
"""

EDGE_LIST_SQL = f"""
    SELECT node_id AS src, dst, count(*) AS n_listed
    FROM (SELECT node_id, unnest(neighbors) AS dst FROM ({GRAPH_LINES_SQL})) GROUP BY src, dst
"""

NODE_NAMES_SQL = r"""
    SELECT node_id, arg_min(name, line_no) AS name FROM (
        SELECT line_no,
               TRY_CAST(NULLIF(regexp_extract(substr(line, 1, strpos(line, '"') - 1),
                               '^[ \t\n\r\f]*([+-]?[0-9]+)[ \t\n\r\f]*$', 1), '') AS BIGINT) AS node_id,
               split_part(substr(line, strpos(line, '"') + 1), '"', 1) AS name
        FROM name_lines WHERE strpos(line, '"') > 0)
    WHERE node_id IS NOT NULL GROUP BY node_id
"""

LOOKUP_NODE_NAME_SQL = f"SELECT node_id, name FROM ({NODE_NAMES_SQL}) WHERE node_id = 5306"

TOP_CONNECTED_NODES_SQL = f"""
    WITH d AS ({NODE_DEGREES_SQL}), n AS ({NODE_NAMES_SQL}),
    t AS (SELECT CAST(row_number() OVER (ORDER BY degree DESC, node_id DESC) AS INT) AS rank_no, node_id, degree
          FROM d ORDER BY degree DESC, node_id DESC LIMIT 10)
    SELECT t.rank_no, t.node_id, n.name, t.degree FROM t LEFT JOIN n USING (node_id) ORDER BY rank_no
"""

MOST_CONNECTED_SQL = f"""
    SELECT node_id, name, degree FROM ({TOP_CONNECTED_NODES_SQL}) WHERE rank_no = 1
"""

EXPAND_FRONTIER_SQL = f"""
    SELECT dst AS node_id, CAST(1 AS INTEGER) AS distance
    FROM (SELECT node_id, unnest(neighbors) AS dst FROM ({GRAPH_LINES_SQL})) WHERE node_id = 5306
"""


# Breadth-first levels from node 5306: each round adds the unseen targets of the previous round's nodes.
_BFS_CTE = f"""
    WITH RECURSIVE e AS ({EDGE_LIST_SQL}),
    bfs(node_id, distance) USING KEY (node_id) AS (
        SELECT CAST(5306 AS BIGINT), 0
        UNION
        SELECT e.dst, min(b.distance + 1) FROM bfs b JOIN e ON e.src = b.node_id
        WHERE e.dst NOT IN (SELECT node_id FROM recurring.bfs) GROUP BY e.dst
    )
"""

BFS_DISTANCES_SQL = f"{_BFS_CTE} SELECT node_id, CAST(distance AS INTEGER) AS distance FROM bfs"

DEGREES_OF_SEPARATION_SQL = f"""{_BFS_CTE}
    SELECT CAST(5306 AS BIGINT) AS source, CAST(14 AS BIGINT) AS target,
           (SELECT CAST(distance AS INTEGER) FROM bfs WHERE node_id = 14) AS distance
"""

BFS_PROGRESS_SQL = f"""{_BFS_CTE},
    stop AS (SELECT coalesce((SELECT distance FROM bfs WHERE node_id = 14), (SELECT max(distance) + 1 FROM bfs))
                    AS last_round)
    SELECT CAST(b.distance + 1 AS INTEGER) AS round_no, count(DISTINCT b.node_id) AS frontier_size,
           CAST(coalesce(sum(e.n_listed), 0) AS BIGINT) AS edges_followed,
           CAST(coalesce(sum(CASE WHEN e.dst = 14 THEN e.n_listed END), 0) AS BIGINT) AS target_hits
    FROM bfs b LEFT JOIN e ON e.src = b.node_id, stop
    WHERE b.distance < stop.last_round
    GROUP BY b.distance ORDER BY round_no
"""

# Label propagation: every node starts as its own label and takes the smallest label among its neighbours until
# nothing changes.
CONNECTED_COMPONENTS_SQL = f"""
    WITH RECURSIVE e AS ({EDGE_LIST_SQL}),
    und AS (SELECT src AS u, dst AS v FROM e WHERE src <> dst UNION SELECT dst, src FROM e WHERE src <> dst),
    nodes AS (SELECT src AS node_id FROM e UNION SELECT dst FROM e UNION SELECT node_id FROM ({GRAPH_LINES_SQL})),
    cc(node_id, component) USING KEY (node_id) AS (
        SELECT node_id, node_id FROM nodes
        UNION
        SELECT n.v, n.c
        FROM (SELECT und.v, min(c.component) AS c FROM cc c JOIN und ON und.u = c.node_id GROUP BY und.v) n
        JOIN recurring.cc r ON r.node_id = n.v WHERE n.c < r.component
    )
    SELECT node_id, component FROM cc
"""


def adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.adjacency(spread(read_table(spark, tables_dir, "graph_lines")))


def heads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.heading_lines(spread(read_table(spark, tables_dir, "graph_lines")))


def names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines.node_names(read_table(spark, tables_dir, "name_lines"))


def node_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighbour entries per heading node over all its lines."""
    return ops.node_degrees(heads(spark, tables_dir))


def merge_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each heading node's neighbour entries from all its lines, in one sorted list; an unreadable entry is NULL."""
    return ops.merge_adjacency(heads(spark, tables_dir))


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many nodes have each degree."""
    return ops.degree_distribution(heads(spark, tables_dir))


def most_connected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The node with most neighbour entries (larger id on a tie) and its name."""
    top = ops.top_connected(heads(spark, tables_dir), names(spark, tables_dir), 1)
    return top.select("node_id", "name", "degree")


def top_connected_nodes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most connected nodes with their names."""
    return ops.top_connected(heads(spark, tables_dir), names(spark, tables_dir), k).orderBy("rank_no")


def lookup_node_name(spark: SparkSession, tables_dir: str, node_id: int = 5306) -> DataFrame:
    """The node's name, or no row."""
    return names(spark, tables_dir).where(F.col("node_id") == node_id)


def _fingerprint(spark: SparkSession, tables_dir: str) -> str:
    return input_fingerprint(spark, table_path(tables_dir, "graph_lines"))


def edge_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(src, dst, n_listed) for the graph searches, written once per input version and reused."""
    folder = job_dir(spark, "tables", "edge_list", _fingerprint(spark, tables_dir))
    if publish.current_path(spark, folder) is None:
        publish.publish(ops.edge_list(adjacency(spark, tables_dir)), folder)
    return publish.read_current(spark, folder)


def edge_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct directed edges with how often each is listed; the stored edge table of the searches."""
    return edge_table(spark, tables_dir)


def expand_frontier(spark: SparkSession, tables_dir: str, frontier: list[tuple[int, int]] | None = None) -> DataFrame:
    """One search step from the frontier (default: node 5306 at distance 0), one row per listed out-edge."""
    frontier = frontier or [(5306, 0)]
    start = spark.createDataFrame(frontier, "node_id BIGINT, distance INT")
    return ops.expand_frontier(F.broadcast(start), adjacency(spark, tables_dir))


def _search(spark: SparkSession, tables_dir: str, source: int, target: int | None,
            max_depth: int | None = None) -> ops.SearchResult:
    store = RoundStore.for_job(spark, "bfs", _fingerprint(spark, tables_dir),
                               {"source": source, "target": target, "max_depth": max_depth})
    return ops.breadth_first(spark, edge_table(spark, tables_dir), source, store, target, max_depth)


def bfs_distances(spark: SparkSession, tables_dir: str, source: int = 5306) -> DataFrame:
    """Least hop count from the source to every reachable node."""
    return _search(spark, tables_dir, source, None).distances


def degrees_of_separation(spark: SparkSession, tables_dir: str, source: int = 5306, target: int = 14) -> DataFrame:
    """(source, target, distance): hops between two nodes; NULL when the target cannot be reached."""
    result = _search(spark, tables_dir, source, target)
    ends = spark.createDataFrame([(int(source), int(target))], "source BIGINT, target BIGINT")
    found = result.distances.where(F.col("node_id") == target).select(
        F.col("node_id").alias("target"), "distance")
    return ends.join(found, "target", "left").select("source", "target", "distance")


def connection_path(spark: SparkSession, tables_dir: str, source: int = 5306, target: int = 14) -> DataFrame:
    """(hop, node_id, name): the chain of named nodes along the shortest path between two nodes."""
    path = ops.shortest_path(edge_table(spark, tables_dir), _search(spark, tables_dir, source, target).distances, target)
    # A path has one row per hop.
    named = names(spark, tables_dir).join(F.broadcast(path.select("node_id")), "node_id", "left_semi")
    return path.join(named, "node_id", "left").select("hop", "node_id", "name").orderBy("hop")


def bfs_progress(spark: SparkSession, tables_dir: str, source: int = 5306, target: int = 14) -> DataFrame:
    """Per search round: frontier size, edges followed and edges that hit the target."""
    if source == target:
        return spark.createDataFrame([], "round_no INT, frontier_size BIGINT, edges_followed BIGINT, "
                                         "target_hits BIGINT")
    return _search(spark, tables_dir, source, target).progress.orderBy("round_no")


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node with the smallest id of its undirected connected component."""
    edges = edge_table(spark, tables_dir)
    store = RoundStore.for_job(spark, "components", _fingerprint(spark, tables_dir), {})
    nodes = (adjacency(spark, tables_dir).select("node_id")
             .unionByName(edges.select(F.col("dst").alias("node_id"))))
    return ops.connected_components(spark, edges, nodes, store)


def node_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node's influence: being listed by influential nodes counts for more. The values sum to 1."""
    store = RoundStore.for_job(spark, "influence", _fingerprint(spark, tables_dir), {})
    return influence.node_influence(spark, edge_table(spark, tables_dir), adjacency(spark, tables_dir), store)
