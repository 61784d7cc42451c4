"""Rating counts, rankings and title lookups against the same queries in DuckDB."""

from __future__ import annotations

import pytest

from cinder.plans import ratings as jobs
from tests.compare import assert_rows_equal
from tests.conftest import duck

CASES = [
    (jobs.rating_histogram, jobs.RATING_HISTOGRAM_SQL, True),
    (jobs.item_counts, jobs.ITEM_COUNTS_SQL, False),
    (jobs.user_counts, jobs.USER_COUNTS_SQL, False),
    (jobs.top_items, jobs.TOP_ITEMS_SQL, True),
    (jobs.top_items_named, jobs.TOP_ITEMS_NAMED_SQL, True),
    (jobs.item_popularity, jobs.ITEM_POPULARITY_SQL, True),
    (jobs.item_average_rating, jobs.ITEM_AVERAGE_RATING_SQL, False),
    (jobs.rated_items_without_title, jobs.RATED_ITEMS_WITHOUT_TITLE_SQL, False),
    (jobs.genre_trends, jobs.GENRE_TRENDS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql, ordered):
    tables = request.getfixturevalue(which)
    actual = [tuple(r) for r in job(spark, tables).collect()]
    expected = duck(tables).execute(sql).fetchall()
    assert_rows_equal(actual, expected, ordered=ordered)


def test_counts_sum_to_rows(spark, sf01):
    total = jobs.ratings_table(spark, sf01).count()
    assert jobs.item_counts(spark, sf01).agg({"n": "sum"}).first()[0] == total
    assert jobs.rating_histogram(spark, sf01).agg({"n": "sum"}).first()[0] == total


def test_top_items_plan_has_no_full_sort(spark, sf01):
    plan = jobs.top_items(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
