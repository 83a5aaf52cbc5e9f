-- Fold 0..9 of every distinct biopsy id (seed 42).
SELECT DISTINCT biopsy_id, (('0x' || substr(md5('fold:' || 42 || ':' || biopsy_id::varchar), 1, 8))::bigint % 10)::int AS fold FROM biopsies
