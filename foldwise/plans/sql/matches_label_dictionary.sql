-- Class index of the outcomes: count descending, then text ascending.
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
)
SELECT value, label, n FROM dict
