-- Naive Bayes sums outside every fold of five ten-fold runs: totals less those of the fold.
WITH valid AS (
    SELECT DISTINCT ON (match_id) * FROM matches
    WHERE win IN (1, -1) AND cluster_id IS NOT NULL AND greatest(*COLUMNS('hero.*')) <= 1 AND least(*COLUMNS('hero.*')) >= -1
),
folds AS (
    SELECT match_id, run, ('0x' || substr(md5('fold:' || (42 + run) || ':' || match_id), 1, 8))::bigint % 10 AS fold
    FROM valid, range(5) r(run)
),
picks AS (UNPIVOT (SELECT match_id, win, COLUMNS('hero.*') FROM valid) ON COLUMNS('hero.*') INTO NAME hero VALUE pick),
feat AS (
    SELECT match_id, win, 'cluster_id' AS feature, cluster_id::bigint AS x FROM valid
    UNION ALL SELECT match_id, win, 'game_mode', game_mode FROM valid
    UNION ALL SELECT match_id, win, 'game_type', game_type FROM valid
    UNION ALL SELECT match_id, win, hero || '_first', (pick = 1)::bigint FROM picks
    UNION ALL SELECT match_id, win, hero || '_second', (pick = -1)::bigint FROM picks
),
per_fold AS (
    SELECT run, fold, win, feature, count(*) AS n, sum(x) AS s FROM feat JOIN folds USING (match_id) GROUP BY ALL
),
total AS (SELECT run, win, feature, sum(n) AS n, sum(s) AS s FROM per_fold GROUP BY ALL)
SELECT t.run::int AS run, f.fold::int AS fold, t.win::int AS win, t.feature,
       (t.n - coalesce(p.n, 0))::bigint AS n_matches, (t.s - coalesce(p.s, 0))::bigint AS feature_sum
FROM total t CROSS JOIN range(10) f(fold) LEFT JOIN per_fold p ON p.run = t.run AND p.fold = f.fold AND p.win = t.win AND p.feature = t.feature
WHERE t.n > coalesce(p.n, 0)
