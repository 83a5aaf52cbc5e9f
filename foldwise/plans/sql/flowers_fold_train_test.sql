-- For each fold 0..9, every valid flower marked test (in the fold) or train.
WITH valid AS (
    SELECT DISTINCT ON (flower_id)
        flower_id, sepallength, sepalwidth, petallength, petalwidth,
        upper(substr(lower(trim(variety)), 1, 1)) || substr(lower(trim(variety)), 2) AS variety
    FROM flowers
    WHERE CASE
        WHEN sepallength IS NULL OR sepalwidth IS NULL OR petallength IS NULL OR petalwidth IS NULL THEN 'null_measurement'
        WHEN isnan(sepallength) OR isnan(sepalwidth) OR isnan(petallength) OR isnan(petalwidth) THEN 'nan_measurement'
        WHEN sepallength < 0 OR sepalwidth < 0 OR petallength < 0 OR petalwidth < 0 THEN 'negative_measurement'
        WHEN variety IS NULL THEN 'missing_variety'
        WHEN lower(trim(variety)) NOT IN ('setosa', 'versicolor', 'virginica') THEN 'unknown_variety'
        ELSE 'valid'
    END = 'valid'
),
folded AS (SELECT flower_id, (('0x' || substr(md5('fold:' || 42 || ':' || flower_id::varchar), 1, 8))::bigint % 10)::int AS fold FROM valid)
SELECT i::int AS fold, flower_id, CASE WHEN fold = i THEN 'test' ELSE 'train' END AS side
FROM folded CROSS JOIN range(10) t(i)
