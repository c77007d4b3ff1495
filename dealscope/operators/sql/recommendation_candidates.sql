-- Brute force: every player against every listed BUY game, known apps removed, first 100.
WITH p AS (SELECT * FROM price_history WHERE coalesce(shop_id = 61, false) OR coalesce(contains(lower(shop_name), 'steam'), false)),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ts DESC, coalesce(shop_id, -1) DESC, id DESC) AS rn FROM p) WHERE rn = 1),
st AS (SELECT game_id, CAST(min(price_usd) AS DOUBLE) AS min_price, round_even(CAST(sum(price_usd) AS DOUBLE) / count(*) * 10000, 0) / 10000 AS avg_price FROM p GROUP BY game_id),
buy AS (SELECT pc.game_id, g.title, g.appid, pc.score, pc.reason FROM prediction_cache pc JOIN game_catalog g ON g.id = pc.game_id
        WHERE pc.signal = 'BUY' AND g.appid IS NOT NULL AND g.title IS NOT NULL AND g.title <> g.id),
known AS (SELECT DISTINCT steam_id, appid FROM (SELECT steam_id, appid FROM player_games UNION ALL SELECT steam_id, appid FROM player_wishlist)),
c AS (SELECT pl.steam_id, b.* FROM players pl CROSS JOIN buy b
      WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.steam_id = pl.steam_id AND k.appid = b.appid)),
cr AS (SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY steam_id ORDER BY score DESC NULLS LAST, game_id) AS INTEGER) AS cand_rank FROM c) WHERE cand_rank <= 100),
cands AS (SELECT cr.steam_id, cr.cand_rank, cr.game_id, cr.title, cr.appid, CAST(cr.score AS DOUBLE) AS ml_score, cr.reason,
                 coalesce(CAST(l.price_usd AS DOUBLE), 0.0) AS current_price, CAST(coalesce(l.cut_pct, 0) AS INTEGER) AS discount_pct,
                 coalesce(st.min_price, 0.0) AS min_price, coalesce(st.avg_price, 0.0) AS avg_price
          FROM cr LEFT JOIN l ON l.game_id = cr.game_id LEFT JOIN st ON st.game_id = cr.game_id)
SELECT * FROM cands
