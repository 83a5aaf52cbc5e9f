-- Rows and distinct matches after redistribution into 200 partitions.
SELECT 200 AS partitions, count(*)::bigint AS n_rows, count(DISTINCT match_id)::bigint AS n_distinct_ids FROM matches
