"""Folds, holdouts, their files and the baseline against SQL, plus fixture checks of the split rules."""

from __future__ import annotations

import pytest

from cinder.operators import splits as ops
from cinder.plans import splits as jobs
from tests.compare import assert_rows_equal
from tests.conftest import duck

CASES = [
    (jobs.assign_folds, jobs.ASSIGN_FOLDS_SQL, 1e-12),
    (jobs.kfold_sets, jobs.KFOLD_SETS_SQL, 1e-12),
    (jobs.holdout_split, jobs.HOLDOUT_SPLIT_SQL, 1e-12),
    (jobs.write_fold_files, jobs.WRITE_FOLD_FILES_SQL, 1e-12),
    (jobs.write_holdout_sets, jobs.WRITE_HOLDOUT_SETS_SQL, 1e-12),
    (jobs.fold_item_mean_rmse, jobs.FOLD_ITEM_MEAN_RMSE_SQL, 1e-9),
]


@pytest.mark.parametrize("job,sql,rel", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql, rel):
    tables = request.getfixturevalue(which)
    actual = [tuple(r) for r in job(spark, tables).collect()]
    expected = duck(tables).execute(sql).fetchall()
    assert_rows_equal(actual, expected, rel=rel)


def _log(spark):
    # A made-up ten-row log.
    rows = [(1, 10, 5.0), (2, 10, 3.0), (1, 20, 4.0), (2, 20, 3.0), (1, 30, 1.0), (3, 10, 1.0), (3, 30, 5.0),
            (3, 40, 2.0), (4, 20, 5.0), (4, 10, 5.0)]
    return spark.createDataFrame([(u, i, r, 100 + n, n + 1) for n, (u, i, r) in enumerate(rows)],
                                 "user_id long, item_id long, rating double, ts long, seq long")


def test_fold_rule(spark):
    log = _log(spark).repartition(7)
    by_seq = lambda df: [r.fold for r in df.orderBy("seq").collect()]
    assert by_seq(ops.assign_folds(log, 5)) == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    assert by_seq(ops.assign_folds(log, 3)) == [1, 1, 1, 1, 2, 2, 2, 3, 3, 3]


def test_holdout_rule(spark):
    log = _log(spark)
    test_seqs = lambda df: sorted(r.seq for r in df.where("split = 'test'").collect())
    assert test_seqs(ops.holdout_split(log, 2, 3)) == [3, 4, 5, 7, 8, 10]
    assert test_seqs(ops.holdout_split(log, 2, 3, max_test=4)) == [3, 4, 5, 7]


def test_copies_of_one_position_spread(spark):
    # One log position replayed many times: each copy still gets its own position.
    copies = [(1, 10, 4.0, 100, 5)] * 50 + [(2, 20, 3.0, 101, 6)] * 3
    df = spark.createDataFrame(copies, "user_id long, item_id long, rating double, ts long, seq long")
    folds = [r.fold for r in ops.assign_folds(df, 5).orderBy("seq", "fold").collect()]
    assert sorted(folds) == folds and [folds.count(f) for f in range(1, 6)] == [11, 11, 10, 11, 10]


@pytest.mark.parametrize("job,n", [(jobs.write_fold_files, 10), (jobs.write_holdout_sets, 4)])
def test_files_are_sorted_and_rows_moved_once(spark, sf001, tmp_path, job, n):
    job(spark, sf001, out_dir=str(tmp_path))
    folders = [f for f in tmp_path.glob("version-*/*/*") if f.is_dir()]
    assert len(folders) == n
    for folder in folders:
        lines = [line.split("\t") for part in sorted(folder.glob("part-*")) for line in part.read_text().splitlines()]
        keys = [(int(f[0]), int(f[1])) for f in lines]
        assert keys and keys == sorted(keys) and {len(f) for f in lines} == {4}


def test_rows_are_sorted_before_they_are_repeated(spark):
    plan = ops.kfold_sets(_log(spark), 5, ["user_id"])._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Sort")
