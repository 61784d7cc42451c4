"""Small hand-worked inputs that pin ties, bounds, repeats, self-loops and unreachable targets."""

from __future__ import annotations

from cinder.operators import graph as gops
from cinder.operators import tables as tops
from cinder.operators import text as xops
from cinder.sources import lines
from cinder.sources.rounds import RoundStore

# Every row in this module is made up for the tests.
GRAPH = ["1 2 3", "2 4\t4", "3 4 1 ", "1  3", "4 5 4 2", "6", "   ", ""]


def _graph(spark):
    return spark.createDataFrame(list(enumerate(GRAPH, start=1)), "line_no long, line string")


def test_degrees_and_merge(spark):
    adj = lines.adjacency(_graph(spark))
    assert {tuple(r) for r in gops.node_degrees(adj).collect()} == {(1, 3), (2, 2), (3, 2), (4, 3), (6, 0)}
    merged = {r.node_id: r.neighbors for r in gops.merge_adjacency(adj).collect()}
    assert merged[1] == [2, 3, 3] and merged[6] == [] and 5 not in merged


def test_expand_and_search(spark, tmp_path):
    adj = lines.adjacency(_graph(spark))
    frontier = spark.createDataFrame([(1, 0)], "node_id long, distance int")
    step = sorted(tuple(r) for r in gops.expand_frontier(frontier, lines.adjacency(_graph(spark))).collect())
    assert step == [(2, 1), (3, 1), (3, 1)]
    edges = gops.edge_list(adj)
    run = gops.breadth_first(spark, edges, 1, RoundStore(spark, str(tmp_path / "a")))
    assert sorted(tuple(r) for r in run.distances.collect()) == [(1, 0), (2, 1), (3, 1), (4, 2), (5, 3)]
    to4 = gops.breadth_first(spark, edges, 1, RoundStore(spark, str(tmp_path / "b")), target=4)
    assert sorted(tuple(r) for r in to4.progress.collect()) == [(1, 1, 3, 0), (2, 2, 4, 3)]
    unreachable = gops.breadth_first(spark, edges, 5, RoundStore(spark, str(tmp_path / "c")), target=1)
    assert not unreachable.reached_target


def test_most_connected_tie_goes_to_larger_id(spark):
    adj = lines.adjacency(_graph(spark))
    names = lines.node_names(spark.createDataFrame([(1, '1 "ONE"'), (2, '4 "FOUR, THE/IV"'), (3, 'x "BAD"'),
                                                    (4, '4 "LATER"')], "line_no long, line string"))
    top = gops.top_connected(adj, names, 1).first()
    assert (top.node_id, top.name, top.degree) == (4, "FOUR, THE/IV", 3)


def test_people_spending_weather(spark):
    people = spark.createDataFrame([(0, "Ada", 12, 10), (1, "Bo", 13, 1), (2, "Cy", 13, 2), (3, "Di-Di", 19, 7),
                                    (4, "Ed", 20, 0), (5, None, None, 4)], "id long, name string, age int, num_friends long")
    assert sorted(r.id for r in tops.people_in_age_range(people).collect()) == [1, 2, 3]
    assert [tuple(r) for r in tops.count_by_age(people).collect()] == [(None, 1), (12, 1), (13, 2), (19, 1), (20, 1)]
    assert [r.avg_friends for r in tops.avg_friends_by_age(people).collect()] == [4.0, 10.0, 1.5, 7.0, 0.0]
    buys = spark.createDataFrame([(7, 1, 10.10), (8, 1, 5.00), (7, 2, 0.20), (9, 3, 5.00)],
                                 "customer_id long, product_id long, amount double")
    assert [(r.customer_id, str(r.total)) for r in tops.customer_totals(buys).collect()] == [
        (8, "5.00"), (9, "5.00"), (7, "10.30")]
    weather = spark.createDataFrame(
        [("ST1", "20200101", "TMIN", -100), ("ST1", "20200102", "TMIN", 25), ("ST1", "20200103", "TMAX", -300),
         ("ST2", "20200101", "XTMIN", 0), ("ST3", "20200101", "PRCP", 4), ("ST4", "20200101", "tmin", 5)],
        "station_id string, obs_date string, obs_type string, value int")
    assert sorted(tuple(r) for r in tops.min_temperature(weather).collect()) == [("ST1", 14.0), ("ST2", 32.0)]


def test_words_fixture(spark):
    book = spark.createDataFrame([(1, "Café, caf! Don't stop."), (2, "CAFÉ a_b 42 日本")], "line_no long, value string")
    assert xops.tokenize(book).count() == 9
    counts = {r.word: r.n for r in xops.word_counts(book).collect()}
    assert counts == {"café": 2, "42": 1, "a_b": 1, "caf": 1, "don": 1, "stop": 1, "t": 1, "日本": 1}
    report = xops.ascii_word_report(xops.word_counts(book)).collect()
    assert len(report) == 7 and sorted(r.n for r in report if r.label == "caf") == [1, 2]


def test_degree_counts_unreadable_neighbour_tokens(spark):
    # Made-up lines: node 1 lists a token that is not an integer; it still counts towards the degree.
    raw = spark.createDataFrame([(1, "1 2 x3"), (2, "1 4"), (3, "y 5")], "line_no long, line string")
    assert {tuple(r) for r in gops.node_degrees(lines.heading_lines(raw)).collect()} == {(1, 3)}
    assert [r.line_no for r in lines.adjacency(raw).collect()] == [2]
