"""Graph jobs against DuckDB SQL, and the searches against brute-force Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from cinder.operators import graph as gops
from cinder.plans import graph as jobs
from cinder.sources.rounds import RoundStore
from tests.compare import assert_rows_equal
from tests.conftest import duck

CASES = [
    (jobs.node_degrees, jobs.NODE_DEGREES_SQL, False, False),
    (jobs.merge_adjacency, jobs.MERGE_ADJACENCY_SQL, False, False),
    (jobs.degree_distribution, jobs.DEGREE_DISTRIBUTION_SQL, False, False),
    (jobs.edge_list, jobs.EDGE_LIST_SQL, False, False),
    (jobs.top_connected_nodes, jobs.TOP_CONNECTED_NODES_SQL, True, False),
    (jobs.most_connected, jobs.MOST_CONNECTED_SQL, False, False),
    (jobs.lookup_node_name, jobs.LOOKUP_NODE_NAME_SQL, False, False),
    (jobs.expand_frontier, jobs.EXPAND_FRONTIER_SQL, False, False),
    (jobs.bfs_distances, jobs.BFS_DISTANCES_SQL, False, False),
    (jobs.degrees_of_separation, jobs.DEGREES_OF_SEPARATION_SQL, False, False),
    (jobs.bfs_progress, jobs.BFS_PROGRESS_SQL, True, False),
    (jobs.connected_components, jobs.CONNECTED_COMPONENTS_SQL, False, False),
]


@pytest.mark.parametrize("job,sql,ordered,arrays", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql, ordered, arrays):
    tables = request.getfixturevalue(which)
    actual = [tuple(r) for r in job(spark, tables).collect()]
    expected = duck(tables).execute(sql).fetchall()
    assert_rows_equal(actual, expected, ordered=ordered)


def _graph(tables):
    rows = duck(tables).execute(jobs.GRAPH_LINES_SQL).fetchall()
    out = defaultdict(list)
    nodes = set()
    for _, node, nbrs in rows:
        out[node].extend(nbrs)
        nodes.add(node)
        nodes.update(nbrs)
    return out, nodes


def _bfs(adj, source, target=None):
    dist = {source: 0}
    frontier = [source]
    progress = []
    r = 0
    while frontier:
        if target is not None and source == target:
            break
        r += 1
        followed = sum(len(adj.get(u, [])) for u in frontier)
        hits = sum(1 for u in frontier for v in adj.get(u, []) if v == target)
        progress.append((r, len(frontier), followed, hits))
        nxt = []
        for u in frontier:
            for v in adj.get(u, []):
                if v not in dist:
                    dist[v] = r
                    nxt.append(v)
        if target is not None and hits > 0:
            break
        frontier = nxt
    return dist, progress


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_searches_match_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    adj, _ = _graph(tables)
    dist, _ = _bfs(adj, 5306)
    got = {r.node_id: r.distance for r in jobs.bfs_distances(spark, tables).collect()}
    assert got == dist
    tdist, progress = _bfs(adj, 5306, 14)
    sep = jobs.degrees_of_separation(spark, tables).collect()
    assert [tuple(r) for r in sep] == [(5306, 14, tdist.get(14))]
    assert [tuple(r) for r in jobs.bfs_progress(spark, tables).collect()] == progress


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_connection_path_matches_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    back = defaultdict(list)
    for u, vs in _graph(tables)[0].items():
        for v in vs:
            back[v].append(u)
    left, _ = _bfs(back, 14)  # hops still to go from each node
    adj, path = _graph(tables)[0], [5306] if 5306 in left else []
    while path and path[-1] != 14:
        path.append(min(v for v in adj[path[-1]] if left.get(v) == left[path[-1]] - 1))
    got = jobs.connection_path(spark, tables).collect()
    assert [(r.hop, r.node_id) for r in got] == list(enumerate(path))
    names = dict(duck(tables).execute(jobs.NODE_NAMES_SQL).fetchall())
    assert [r.name for r in got] == [names.get(n) for n in path]
    assert [r.node_id for r in jobs.connection_path(spark, tables, 14, 14).collect()] == [14]


def test_shortest_path_takes_smaller_ids_and_may_be_empty(spark):
    # Two equally short ways from 1 to 9; the second hop of the first is the larger one.
    edges = spark.createDataFrame([(1, 2), (1, 3), (2, 8), (3, 4), (8, 9), (4, 9)], "src long, dst long")
    reached = spark.createDataFrame([(1, 0), (2, 1), (3, 1), (4, 2), (8, 2), (9, 3)], "node_id long, distance int")
    assert [r.node_id for r in gops.shortest_path(edges, reached, 9).orderBy("hop").collect()] == [1, 2, 8, 9]
    assert gops.shortest_path(edges, reached, 77).count() == 0


def test_components_match_union_find(spark, sf01):
    adj, nodes = _graph(sf01)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, vs in adj.items():
        for v in vs:
            a, b = find(u), find(v)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    expected = {n: min(ms) for ms in members.values() for n in ms}
    got = {r.node_id: r.component for r in jobs.connected_components(spark, sf01).collect()}
    assert got == expected


def test_components_on_chain_and_isolated(spark, tmp_path):
    # A long chain, a separate pair, a self-loop and an isolated node.
    chain = [(i, i + 1, 1) for i in range(1, 40)]
    edges = spark.createDataFrame(chain + [(100, 101, 1), (7, 7, 1), (200, 200, 1)], "src long, dst long, n_listed long")
    nodes = spark.createDataFrame([(n,) for n in [1, 100, 200, 300]], "node_id long").unionByName(
        edges.selectExpr("dst AS node_id"))
    store = RoundStore(spark, str(tmp_path / "cc"))
    got = {r.node_id: r.component for r in gops.connected_components(spark, edges, nodes, store).collect()}
    assert all(got[i] == 1 for i in range(1, 41))
    assert got[101] == 100 and got[200] == 200 and got[300] == 300


def test_search_resumes_after_stop(spark, tmp_path):
    # A made-up four-node cycle.
    edges = spark.createDataFrame([(1, 2, 1), (2, 3, 1), (3, 4, 2), (4, 1, 1)], "src long, dst long, n_listed long")
    store = RoundStore(spark, str(tmp_path / "bfs"))
    gops.breadth_first(spark, edges, 1, store, max_depth=2)
    assert store.is_done()
    resumed = RoundStore(spark, str(tmp_path / "bfs"))
    again = gops.breadth_first(spark, edges, 1, resumed, max_depth=2)
    assert sorted(tuple(r) for r in again.distances.collect()) == [(1, 0), (2, 1), (3, 2)]


def _stopped_copy(src, dst, rounds):
    # Copy the first complete round folders only: what a run that stopped after them leaves behind.
    import os
    import shutil
    os.makedirs(dst)
    for r in range(rounds):
        shutil.copytree(os.path.join(src, f"round-{r:06d}"), os.path.join(dst, f"round-{r:06d}"))


def test_search_and_components_resume_mid_run(spark, sf01, tmp_path):
    edges = jobs.edge_table(spark, sf01)
    full = RoundStore(spark, str(tmp_path / "bfs_full"))
    whole = sorted(tuple(r) for r in gops.breadth_first(spark, edges, 5306, full).distances.collect())
    assert len(full.completed()) > 3
    _stopped_copy(str(tmp_path / "bfs_full"), str(tmp_path / "bfs_cut"), 3)
    resumed = gops.breadth_first(spark, edges, 5306, RoundStore(spark, str(tmp_path / "bfs_cut")))
    assert sorted(tuple(r) for r in resumed.distances.collect()) == whole

    nodes = jobs.adjacency(spark, sf01).select("node_id")
    cc_full = RoundStore(spark, str(tmp_path / "cc_full"))
    labels = sorted(tuple(r) for r in gops.connected_components(spark, edges, nodes, cc_full).collect())
    _stopped_copy(str(tmp_path / "cc_full"), str(tmp_path / "cc_cut"), 2)
    again = gops.connected_components(spark, edges, nodes, RoundStore(spark, str(tmp_path / "cc_cut")))
    assert sorted(tuple(r) for r in again.collect()) == labels


def test_merged_lists_are_as_long_as_degrees(spark, tmp_path):
    # Made-up lines with tokens that are no numbers.
    rows = [(1, "5 3 x 1"), (2, "5 2"), (3, "oops 4"), (4, "6"), (5, " \t")]
    spark.createDataFrame(rows, "line_no long, line string").write.parquet(f"{tmp_path}/graph_lines.parquet")
    merged = {r.node_id: r.neighbors for r in jobs.merge_adjacency(spark, str(tmp_path)).collect()}
    assert merged == {5: [None, 1, 2, 3], 6: []}
    degrees = {r.node_id: r.degree for r in jobs.node_degrees(spark, str(tmp_path)).collect()}
    assert degrees == {n: len(found) for n, found in merged.items()}
