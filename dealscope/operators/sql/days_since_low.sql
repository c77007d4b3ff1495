-- Whole days from the latest row at the all-time low to 2026-07-01, at least 0.
WITH p AS (SELECT * FROM price_history WHERE coalesce(shop_id = 61, false) OR coalesce(contains(lower(shop_name), 'steam'), false)), low AS (SELECT game_id, min(price_usd) AS lo FROM p GROUP BY game_id)
SELECT p.game_id, l.lo AS all_time_low, max(p.ts) AS low_ts,
       CAST(greatest(floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(max(p.ts))) / 86400000000.0), 0) AS INTEGER) AS days_since_low
FROM p JOIN low l ON l.game_id = p.game_id AND p.price_usd = l.lo
GROUP BY p.game_id, l.lo
