-- flower rows and distinct flowers per first failing rule, or valid.
WITH r AS (SELECT flower_id, CASE
        WHEN sepallength IS NULL OR sepalwidth IS NULL OR petallength IS NULL OR petalwidth IS NULL THEN 'null_measurement'
        WHEN isnan(sepallength) OR isnan(sepalwidth) OR isnan(petallength) OR isnan(petalwidth) THEN 'nan_measurement'
        WHEN sepallength < 0 OR sepalwidth < 0 OR petallength < 0 OR petalwidth < 0 THEN 'negative_measurement'
        WHEN variety IS NULL THEN 'missing_variety'
        WHEN lower(trim(variety)) NOT IN ('setosa', 'versicolor', 'virginica') THEN 'unknown_variety'
        ELSE 'valid'
    END AS reason FROM flowers)
SELECT reason, count(*)::bigint AS n_rows, count(DISTINCT flower_id)::bigint AS n_ids
FROM r GROUP BY reason
