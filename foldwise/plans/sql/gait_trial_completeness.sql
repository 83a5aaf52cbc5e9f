-- Rows, readings, missing and repeated readings and null angles per trial.
SELECT subject, condition, replication,
       count(*)::bigint AS n_rows,
       count(DISTINCT reading_id)::bigint AS n_readings,
       (606 - count(DISTINCT (leg, joint, time)))::bigint AS n_missing,
       (count(*) - count(DISTINCT reading_id))::bigint AS n_repeated,
       count(DISTINCT reading_id) FILTER (WHERE angle IS NULL)::bigint AS n_null_angle
FROM gait_angles GROUP BY subject, condition, replication
