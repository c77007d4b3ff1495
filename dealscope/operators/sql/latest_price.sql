-- Newest primary row per game: ts, then shop id (NULL as -1), then id.
WITH p AS (SELECT * FROM price_history WHERE coalesce(shop_id = 61, false) OR coalesce(contains(lower(shop_name), 'steam'), false))
SELECT game_id, id, ts, price_usd, regular_usd, cut_pct, shop_id, shop_name FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ts DESC, coalesce(shop_id, -1) DESC, id DESC) AS rn FROM p)
WHERE rn = 1
