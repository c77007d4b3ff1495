-- Stored predictions computed within 6 hours before 2026-07-01.
SELECT game_id, score, signal, reason, features, computed_at FROM prediction_cache
WHERE computed_at > TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 6 HOUR
