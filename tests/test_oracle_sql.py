"""Each job against the SQL statement of what it returns, on the sf0.01
tables and on the small table copy with nulls, repeats and repeated keys."""

import pytest

from tessera.plans import profiling, profiling_sql, runs, runs_sql
from comparison import duck, rows_of

CASES = [
    (profiling.class_balance, profiling_sql.CLASS_BALANCE_SQL, ["staff"]),
    (profiling.dataset_metadata, profiling_sql.DATASET_METADATA_SQL, ["staff"]),
    (profiling.missing_profile, profiling_sql.MISSING_PROFILE_SQL, ["passengers"]),
    (profiling.value_counts, profiling_sql.VALUE_COUNTS_SQL, ["homes"]),
    (profiling.crosstab, profiling_sql.CROSSTAB_SQL, ["staff"]),
    (profiling.histogram_bins, profiling_sql.HISTOGRAM_BINS_SQL, ["homes"]),
    (profiling.null_pattern_counts, profiling_sql.NULL_PATTERN_COUNTS_SQL, ["homes"]),
    (profiling.ols_trendline, profiling_sql.OLS_TRENDLINE_SQL, ["shoppers"]),
    (profiling.box_stats_by, profiling_sql.BOX_STATS_BY_SQL, ["homes"]),
    (runs.cv_summary, runs_sql.CV_SUMMARY_SQL, ["run_log"]),
    (runs.stability_rank, runs_sql.STABILITY_RANK_SQL, ["run_log"]),
    (runs.select_best_model, runs_sql.SELECT_BEST_MODEL_SQL, ["run_log"]),
    (runs.run_comparison, runs_sql.RUN_COMPARISON_SQL, ["run_log"]),
    (runs.vote_members, runs_sql.VOTE_MEMBERS_SQL, ["run_log"]),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, folder, job, sql, tables):
    data_dir = request.getfixturevalue(folder)
    got = job(spark, data_dir)
    names, expected = duck(data_dir, sql, tables)
    assert got.columns == names
    assert rows_of(got.collect()) == rows_of(expected)
