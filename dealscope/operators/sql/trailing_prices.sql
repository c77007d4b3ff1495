-- Primary rows of the trailing 90 days before 2026-07-01.
WITH p AS (SELECT * FROM price_history WHERE coalesce(shop_id = 61, false) OR coalesce(contains(lower(shop_name), 'steam'), false))
SELECT id, game_id, ts, price_usd, regular_usd, cut_pct, shop_id, shop_name FROM p
WHERE ts >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 90 DAY
