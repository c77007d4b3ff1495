-- Each catalog game's primary series (no bounds), numbered in series order.
WITH p AS (SELECT * FROM price_history WHERE coalesce(shop_id = 61, false) OR coalesce(contains(lower(shop_name), 'steam'), false))
SELECT p.game_id,
       CAST(row_number() OVER (PARTITION BY p.game_id ORDER BY p.ts, coalesce(p.shop_id, -1), p.id) AS INTEGER) AS seq,
       p.ts, p.price_usd, p.regular_usd, p.cut_pct, p.shop_id, p.shop_name, g.title, g.appid,
       count(*) OVER (PARTITION BY p.game_id) AS n_points
FROM p JOIN game_catalog g ON g.id = p.game_id
