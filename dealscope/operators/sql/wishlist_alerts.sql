-- At most one alert per wished app.
WITH p AS (SELECT * FROM price_history WHERE coalesce(shop_id = 61, false) OR coalesce(contains(lower(shop_name), 'steam'), false)), s AS (SELECT game_id, CAST(min(price_usd) AS DOUBLE) AS min_price, CAST(sum(price_usd) AS DOUBLE) / count(*) AS avg_price,
              CAST(coalesce(max(cut_pct), 0) AS INTEGER) AS max_discount, count(*) AS total_records FROM p GROUP BY game_id), l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ts DESC, coalesce(shop_id, -1) DESC, id DESC) AS rn FROM p) WHERE rn = 1),
ww AS (SELECT w.steam_id, w.appid, w.game_title, w.added_at, g.id AS game_id,
              coalesce(CAST(l.price_usd AS DOUBLE), 0.0) AS current_price, CAST(coalesce(l.cut_pct, 0) AS INTEGER) AS discount_pct,
              coalesce(s.min_price, 0.0) AS all_time_low, coalesce(s.avg_price, 0.0) AS avg_price,
              CAST(pc.score AS DOUBLE) AS score, pc.signal
       FROM player_wishlist w LEFT JOIN game_catalog g ON g.appid = w.appid LEFT JOIN l ON l.game_id = g.id
       LEFT JOIN s ON s.game_id = g.id LEFT JOIN prediction_cache pc ON pc.game_id = g.id),
wp AS (SELECT *, CAST(row_number() OVER (PARTITION BY steam_id ORDER BY coalesce(score, 0) DESC, discount_pct DESC, appid ASC, game_id ASC NULLS FIRST) AS INTEGER) AS pos FROM ww),
a AS (SELECT *, CASE WHEN current_price > 0 AND all_time_low > 0 AND current_price <= all_time_low * 1.05 THEN 'all_time_low'
                     WHEN coalesce(signal = 'BUY', false) AND discount_pct >= 50 THEN 'buy_signal'
                     WHEN discount_pct >= 50 THEN 'big_sale' END AS alert_type FROM wp),
f AS (SELECT *, row_number() OVER (PARTITION BY steam_id, appid ORDER BY pos) AS k FROM a WHERE alert_type IS NOT NULL)
SELECT steam_id, appid, alert_type, current_price, discount_pct, all_time_low, signal FROM f WHERE k = 1
