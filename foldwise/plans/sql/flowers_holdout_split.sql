-- 80/20 side of every distinct flower id by key hash (seed 42).
WITH ids AS (SELECT DISTINCT flower_id, ('0x' || substr(md5('split:' || 42 || ':' || flower_id::varchar), 1, 8))::bigint AS h FROM flowers)
SELECT flower_id, h, CASE WHEN h % 100 < 80 THEN 'train' ELSE 'test' END AS split FROM ids
