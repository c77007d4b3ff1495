-- Price rows below every price that arrived before, for each player who wished for the game by then.
WITH r AS (SELECT *, min(price_usd) OVER w AS previous_low, max(ts) OVER w AS latest FROM price_history
           WHERE price_usd > 0 AND (coalesce(shop_id = 61, false) OR coalesce(contains(lower(shop_name), 'steam'), false))
           WINDOW w AS (PARTITION BY game_id ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT w.steam_id, w.appid, r.game_id, r.id AS price_id, r.ts, r.price_usd, r.previous_low
FROM r JOIN game_catalog g ON g.id = r.game_id JOIN player_wishlist w ON w.appid = g.appid
WHERE r.price_usd < r.previous_low AND r.latest <= r.ts AND (w.added_at IS NULL OR w.added_at <= r.ts)
