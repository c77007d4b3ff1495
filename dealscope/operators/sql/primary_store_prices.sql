-- Primary-store price rows: shop 61, or a name containing "steam" (NULL tests are false).
SELECT id, game_id, appid, ts, price_usd, regular_usd, cut_pct, shop_id, shop_name
FROM price_history
WHERE coalesce(shop_id = 61, false) OR coalesce(contains(lower(shop_name), 'steam'), false)
