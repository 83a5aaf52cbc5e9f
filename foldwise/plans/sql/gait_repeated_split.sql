-- Five 80/20 sides (seeds 0..4) of every distinct reading.
WITH ids AS (SELECT DISTINCT reading_id FROM gait_angles)
SELECT reading_id, r::int AS run,
       CASE WHEN ('0x' || substr(md5('split:' || r || ':' || reading_id::varchar), 1, 8))::bigint % 100 < 80 THEN 'train' ELSE 'test' END AS split
FROM ids CROSS JOIN range(5) t(r)
