-- Accuracy of the held-out predictions per server cluster.
WITH valid AS (
    SELECT DISTINCT ON (match_id) *
    FROM matches
    WHERE CASE
        WHEN win IS NULL THEN 'missing_win'
        WHEN win NOT IN (1, -1) THEN 'unknown_win'
        WHEN cluster_id IS NULL THEN 'missing_cluster'
        WHEN hero1 NOT IN (-1, 0, 1) OR hero2 NOT IN (-1, 0, 1) OR hero3 NOT IN (-1, 0, 1) OR hero4 NOT IN (-1, 0, 1) OR hero5 NOT IN (-1, 0, 1) OR hero6 NOT IN (-1, 0, 1) OR hero7 NOT IN (-1, 0, 1) OR hero8 NOT IN (-1, 0, 1) OR hero9 NOT IN (-1, 0, 1) OR hero10 NOT IN (-1, 0, 1) OR hero11 NOT IN (-1, 0, 1) OR hero12 NOT IN (-1, 0, 1) OR hero13 NOT IN (-1, 0, 1) OR hero14 NOT IN (-1, 0, 1) OR hero15 NOT IN (-1, 0, 1) OR hero16 NOT IN (-1, 0, 1) OR hero17 NOT IN (-1, 0, 1) OR hero18 NOT IN (-1, 0, 1) OR hero19 NOT IN (-1, 0, 1) OR hero20 NOT IN (-1, 0, 1) OR hero21 NOT IN (-1, 0, 1) OR hero22 NOT IN (-1, 0, 1) OR hero23 NOT IN (-1, 0, 1) OR hero24 NOT IN (-1, 0, 1) OR hero25 NOT IN (-1, 0, 1) OR hero26 NOT IN (-1, 0, 1) OR hero27 NOT IN (-1, 0, 1) OR hero28 NOT IN (-1, 0, 1) OR hero29 NOT IN (-1, 0, 1) OR hero30 NOT IN (-1, 0, 1) OR hero31 NOT IN (-1, 0, 1) OR hero32 NOT IN (-1, 0, 1) OR hero33 NOT IN (-1, 0, 1) OR hero34 NOT IN (-1, 0, 1) OR hero35 NOT IN (-1, 0, 1) OR hero36 NOT IN (-1, 0, 1) OR hero37 NOT IN (-1, 0, 1) OR hero38 NOT IN (-1, 0, 1) OR hero39 NOT IN (-1, 0, 1) OR hero40 NOT IN (-1, 0, 1) OR hero41 NOT IN (-1, 0, 1) OR hero42 NOT IN (-1, 0, 1) OR hero43 NOT IN (-1, 0, 1) OR hero44 NOT IN (-1, 0, 1) OR hero45 NOT IN (-1, 0, 1) OR hero46 NOT IN (-1, 0, 1) OR hero47 NOT IN (-1, 0, 1) OR hero48 NOT IN (-1, 0, 1) OR hero49 NOT IN (-1, 0, 1) OR hero50 NOT IN (-1, 0, 1) OR hero51 NOT IN (-1, 0, 1) OR hero52 NOT IN (-1, 0, 1) OR hero53 NOT IN (-1, 0, 1) OR hero54 NOT IN (-1, 0, 1) OR hero55 NOT IN (-1, 0, 1) OR hero56 NOT IN (-1, 0, 1) OR hero57 NOT IN (-1, 0, 1) OR hero58 NOT IN (-1, 0, 1) OR hero59 NOT IN (-1, 0, 1) OR hero60 NOT IN (-1, 0, 1) OR hero61 NOT IN (-1, 0, 1) OR hero62 NOT IN (-1, 0, 1) OR hero63 NOT IN (-1, 0, 1) OR hero64 NOT IN (-1, 0, 1) OR hero65 NOT IN (-1, 0, 1) OR hero66 NOT IN (-1, 0, 1) OR hero67 NOT IN (-1, 0, 1) OR hero68 NOT IN (-1, 0, 1) OR hero69 NOT IN (-1, 0, 1) OR hero70 NOT IN (-1, 0, 1) OR hero71 NOT IN (-1, 0, 1) OR hero72 NOT IN (-1, 0, 1) OR hero73 NOT IN (-1, 0, 1) OR hero74 NOT IN (-1, 0, 1) OR hero75 NOT IN (-1, 0, 1) OR hero76 NOT IN (-1, 0, 1) OR hero77 NOT IN (-1, 0, 1) OR hero78 NOT IN (-1, 0, 1) OR hero79 NOT IN (-1, 0, 1) OR hero80 NOT IN (-1, 0, 1) OR hero81 NOT IN (-1, 0, 1) OR hero82 NOT IN (-1, 0, 1) OR hero83 NOT IN (-1, 0, 1) OR hero84 NOT IN (-1, 0, 1) OR hero85 NOT IN (-1, 0, 1) OR hero86 NOT IN (-1, 0, 1) OR hero87 NOT IN (-1, 0, 1) OR hero88 NOT IN (-1, 0, 1) OR hero89 NOT IN (-1, 0, 1) OR hero90 NOT IN (-1, 0, 1) OR hero91 NOT IN (-1, 0, 1) OR hero92 NOT IN (-1, 0, 1) OR hero93 NOT IN (-1, 0, 1) OR hero94 NOT IN (-1, 0, 1) OR hero95 NOT IN (-1, 0, 1) OR hero96 NOT IN (-1, 0, 1) OR hero97 NOT IN (-1, 0, 1) OR hero98 NOT IN (-1, 0, 1) OR hero99 NOT IN (-1, 0, 1) OR hero100 NOT IN (-1, 0, 1) OR hero101 NOT IN (-1, 0, 1) OR hero102 NOT IN (-1, 0, 1) OR hero103 NOT IN (-1, 0, 1) OR hero104 NOT IN (-1, 0, 1) OR hero105 NOT IN (-1, 0, 1) OR hero106 NOT IN (-1, 0, 1) OR hero107 NOT IN (-1, 0, 1) OR hero108 NOT IN (-1, 0, 1) OR hero109 NOT IN (-1, 0, 1) OR hero110 NOT IN (-1, 0, 1) OR hero111 NOT IN (-1, 0, 1) OR hero112 NOT IN (-1, 0, 1) OR hero113 NOT IN (-1, 0, 1) THEN 'bad_pick'
        ELSE 'valid'
    END = 'valid'
),
dict AS (
    SELECT win::varchar AS value, (row_number() OVER (ORDER BY count(*) DESC, win::varchar) - 1)::double AS label,
           count(*)::bigint AS n
    FROM valid GROUP BY win::varchar
),
data AS (
    SELECT v.match_id AS k, d.label, ('0x' || substr(md5('split:' || 42 || ':' || v.match_id::varchar), 1, 8))::bigint % 100 < 90 AS is_train,
           v.cluster_id, v.game_mode, v.game_type, v.hero1, v.hero2, v.hero3, v.hero4, v.hero5, v.hero6, v.hero7, v.hero8, v.hero9, v.hero10, v.hero11, v.hero12, v.hero13, v.hero14, v.hero15, v.hero16, v.hero17, v.hero18, v.hero19, v.hero20, v.hero21, v.hero22, v.hero23, v.hero24, v.hero25, v.hero26, v.hero27, v.hero28, v.hero29, v.hero30, v.hero31, v.hero32, v.hero33, v.hero34, v.hero35, v.hero36, v.hero37, v.hero38, v.hero39, v.hero40, v.hero41, v.hero42, v.hero43, v.hero44, v.hero45, v.hero46, v.hero47, v.hero48, v.hero49, v.hero50, v.hero51, v.hero52, v.hero53, v.hero54, v.hero55, v.hero56, v.hero57, v.hero58, v.hero59, v.hero60, v.hero61, v.hero62, v.hero63, v.hero64, v.hero65, v.hero66, v.hero67, v.hero68, v.hero69, v.hero70, v.hero71, v.hero72, v.hero73, v.hero74, v.hero75, v.hero76, v.hero77, v.hero78, v.hero79, v.hero80, v.hero81, v.hero82, v.hero83, v.hero84, v.hero85, v.hero86, v.hero87, v.hero88, v.hero89, v.hero90, v.hero91, v.hero92, v.hero93, v.hero94, v.hero95, v.hero96, v.hero97, v.hero98, v.hero99, v.hero100, v.hero101, v.hero102, v.hero103, v.hero104, v.hero105, v.hero106, v.hero107, v.hero108, v.hero109, v.hero110, v.hero111, v.hero112, v.hero113
    FROM valid v JOIN dict d ON v.win::varchar = d.value
),
picks AS (
    UNPIVOT (SELECT k, label, is_train, hero1, hero2, hero3, hero4, hero5, hero6, hero7, hero8, hero9, hero10, hero11, hero12, hero13, hero14, hero15, hero16, hero17, hero18, hero19, hero20, hero21, hero22, hero23, hero24, hero25, hero26, hero27, hero28, hero29, hero30, hero31, hero32, hero33, hero34, hero35, hero36, hero37, hero38, hero39, hero40, hero41, hero42, hero43, hero44, hero45, hero46, hero47, hero48, hero49, hero50, hero51, hero52, hero53, hero54, hero55, hero56, hero57, hero58, hero59, hero60, hero61, hero62, hero63, hero64, hero65, hero66, hero67, hero68, hero69, hero70, hero71, hero72, hero73, hero74, hero75, hero76, hero77, hero78, hero79, hero80, hero81, hero82, hero83, hero84, hero85, hero86, hero87, hero88, hero89, hero90, hero91, hero92, hero93, hero94, hero95, hero96, hero97, hero98, hero99, hero100, hero101, hero102, hero103, hero104, hero105, hero106, hero107, hero108, hero109, hero110, hero111, hero112, hero113 FROM data) ON hero1, hero2, hero3, hero4, hero5, hero6, hero7, hero8, hero9, hero10, hero11, hero12, hero13, hero14, hero15, hero16, hero17, hero18, hero19, hero20, hero21, hero22, hero23, hero24, hero25, hero26, hero27, hero28, hero29, hero30, hero31, hero32, hero33, hero34, hero35, hero36, hero37, hero38, hero39, hero40, hero41, hero42, hero43, hero44, hero45, hero46, hero47, hero48, hero49, hero50, hero51, hero52, hero53, hero54, hero55, hero56, hero57, hero58, hero59, hero60, hero61, hero62, hero63, hero64, hero65, hero66, hero67, hero68, hero69, hero70, hero71, hero72, hero73, hero74, hero75, hero76, hero77, hero78, hero79, hero80, hero81, hero82, hero83, hero84, hero85, hero86, hero87, hero88, hero89, hero90, hero91, hero92, hero93, hero94, hero95, hero96, hero97, hero98, hero99, hero100, hero101, hero102, hero103, hero104, hero105, hero106, hero107, hero108, hero109, hero110, hero111, hero112, hero113 INTO NAME hero VALUE pick
),
feat AS (
    SELECT k, label, is_train, 'cluster_id' AS feature, cluster_id::double AS x FROM data
    UNION ALL SELECT k, label, is_train, 'game_mode', game_mode::double FROM data
    UNION ALL SELECT k, label, is_train, 'game_type', game_type::double FROM data
    UNION ALL SELECT k, label, is_train, hero || '_first', CASE WHEN pick = 1 THEN 1.0 ELSE 0.0 END FROM picks
    UNION ALL SELECT k, label, is_train, hero || '_second', CASE WHEN pick = -1 THEN 1.0 ELSE 0.0 END FROM picks
),
counts AS (SELECT label, count(*) AS n FROM data WHERE is_train GROUP BY label),
sums AS (SELECT label, feature, sum(x) AS s FROM feat WHERE is_train GROUP BY label, feature),
totals AS (SELECT label, sum(s) AS st FROM sums GROUP BY label),
prior AS (SELECT label, ln((n + 1.0) / (sum(n) OVER () + count(*) OVER ())) AS pi FROM counts),
theta AS (SELECT s.label, s.feature, ln((s.s + 1.0) / (t.st + 229.0)) AS th FROM sums s JOIN totals t USING (label)),
scored AS (
    SELECT f.k, f.label, t.label AS cls, p.pi + sum(f.x * t.th) AS score
    FROM feat f JOIN theta t ON t.feature = f.feature JOIN prior p ON p.label = t.label
    WHERE NOT f.is_train
    GROUP BY f.k, f.label, t.label, p.pi
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY score DESC, cls) AS rk,
           max(score) OVER (PARTITION BY k) AS best
    FROM scored
),
pred AS (
    SELECT k, any_value(label) AS label, any_value(CASE WHEN rk = 1 THEN cls END) AS prediction,
           1.0 / sum(exp(score - best)) AS probability
    FROM ranked GROUP BY k
)
SELECT v.cluster_id, count(*)::bigint AS n_test, avg(CASE WHEN p.label = p.prediction THEN 1.0 ELSE 0.0 END) AS accuracy
FROM pred p JOIN valid v ON v.match_id = p.k GROUP BY v.cluster_id
