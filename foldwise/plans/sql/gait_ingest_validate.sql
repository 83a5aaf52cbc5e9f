-- One row per valid reading (angle present and finite).
SELECT DISTINCT ON (reading_id) reading_id, subject, condition, replication, leg, joint, time, angle
FROM gait_angles WHERE angle IS NOT NULL AND isfinite(angle)
