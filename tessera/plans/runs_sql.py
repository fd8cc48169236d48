"""DuckDB SQL stating what the run-log jobs return (views named after the
tables); the tests compare each job with its statement."""

# successful fold-level scores summarised per experiment, algorithm and metric
CV_SUMMARY_SQL = """
SELECT experiment, algorithm, metric, count(*)::BIGINT AS folds, avg(score) AS mean,
       stddev_pop(score) AS std, min(score) AS min, max(score) AS max
FROM run_log
WHERE status = 'ok' AND fold_no IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
GROUP BY experiment, algorithm, metric
"""

_STABILITY = f"""
WITH s AS ({CV_SUMMARY_SQL}),
t AS (SELECT *, CASE WHEN metric IN ('rmse', 'mae', 'davies_bouldin') THEN -(mean + 0.10 * std)
                     ELSE mean - 0.10 * std END AS stability FROM s)
SELECT experiment, algorithm, metric, mean, std, stability,
       row_number() OVER (PARTITION BY experiment, metric ORDER BY stability DESC, algorithm)::INTEGER AS rank
FROM t
"""

# mean - 0.1 * std (or its negative for error metrics), ranked within experiment and metric
STABILITY_RANK_SQL = _STABILITY

# best algorithm per experiment and metric with the gap to the second best
SELECT_BEST_MODEL_SQL = f"""
WITH s AS ({CV_SUMMARY_SQL}),
r AS (SELECT *, row_number() OVER (
        PARTITION BY experiment, metric
        ORDER BY CASE WHEN metric IN ('rmse', 'mae', 'davies_bouldin') THEN mean ELSE -mean END
                 ASC NULLS LAST, algorithm) AS r
      FROM s)
SELECT a.experiment, a.metric, a.algorithm, a.mean, abs(a.mean - b.mean) AS runner_up_gap
FROM r a LEFT JOIN r b ON a.experiment = b.experiment AND a.metric = b.metric AND b.r = 2
WHERE a.r = 1
"""

# latest saved clustering run per name, ranked by silhouette
RUN_COMPARISON_SQL = """
WITH c AS (SELECT * FROM run_log WHERE task = 'clustering' AND metric = 'silhouette'),
l AS (SELECT *, row_number() OVER (PARTITION BY run_name ORDER BY saved_at DESC, run_id DESC) AS r
      FROM c)
SELECT run_name, algorithm, CASE WHEN isnan(score) THEN NULL ELSE score END AS score, status,
       saved_at,
       row_number() OVER (ORDER BY CASE WHEN isnan(score) THEN NULL ELSE score END DESC NULLS LAST,
                          run_name)::INTEGER AS rank
FROM l WHERE r = 1
"""

# up to three most stable algorithms per experiment and metric, with voting weights
VOTE_MEMBERS_SQL = f"""
WITH k AS ({_STABILITY}),
c AS (SELECT * FROM k WHERE rank <= 3),
w AS (SELECT *, CASE WHEN metric IN ('rmse', 'mae', 'davies_bouldin') THEN 1.0 / greatest(mean, 1e-9)
                     ELSE mean - min(mean) OVER (PARTITION BY experiment, metric) + 0.02 END AS weight
      FROM c)
SELECT experiment, metric, algorithm, rank, weight,
       weight / sum(weight) OVER (PARTITION BY experiment, metric) AS share
FROM w
"""
