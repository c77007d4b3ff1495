-- Brute-force candidates re-ranked by score, genre affinity and price fit; first 24 per player.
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
          FROM cr LEFT JOIN l ON l.game_id = cr.game_id LEFT JOIN st ON st.game_id = cr.game_id),
t AS (SELECT DISTINCT genre_rank, genre, keyword FROM genre_keywords WHERE taxonomy = 'library'),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY steam_id ORDER BY playtime_mins DESC, appid) AS rn
                       FROM player_games WHERE playtime_mins > 0) WHERE rn <= 200),
tg AS (SELECT DISTINCT top.steam_id, top.appid, t.genre, top.playtime_mins FROM top JOIN t ON contains(lower(top.game_title), t.keyword)),
gm AS (SELECT steam_id, genre, sum(playtime_mins) AS mins FROM tg GROUP BY 1, 2),
gw AS (SELECT steam_id, genre, round_even(CAST(mins AS DOUBLE) / max(mins) OVER (PARTITION BY steam_id) * 1000, 0) / 1000 AS w FROM gm),
prof AS (SELECT DISTINCT steam_id FROM gw),
r AS (SELECT cg.steam_id, CAST(sum(cg.regular_usd) AS DOUBLE) / count(*) AS v
      FROM (SELECT pg.steam_id, p.regular_usd FROM player_games pg JOIN game_catalog g ON g.appid = pg.appid JOIN p ON p.game_id = g.id WHERE p.regular_usd > 0) cg
      GROUP BY cg.steam_id),
played AS (SELECT DISTINCT steam_id FROM player_games WHERE playtime_mins > 0),
sens AS (SELECT pl.steam_id, CASE WHEN played.steam_id IS NOT NULL AND r.v IS NOT NULL THEN r.v ELSE 20.0 END AS s
         FROM players pl LEFT JOIN played ON played.steam_id = pl.steam_id LEFT JOIN r ON r.steam_id = pl.steam_id),
ct AS (SELECT DISTINCT c.steam_id, c.cand_rank, t.genre_rank, t.genre FROM cands c JOIN t ON contains(lower(c.title), t.keyword)),
mt AS (SELECT ct.steam_id, ct.cand_rank, list(ct.genre ORDER BY ct.genre_rank) AS mg, least(sum(gw.w), 2.0) AS aff
       FROM ct JOIN gw ON gw.steam_id = ct.steam_id AND gw.genre = ct.genre WHERE gw.w > 0 GROUP BY 1, 2),
x AS (SELECT c.*, coalesce(mt.mg, CAST([] AS VARCHAR[])) AS matched_genres, coalesce(mt.aff, 0.0) AS aff,
             prof.steam_id IS NOT NULL AS personalized, sens.s * 1.5 AS threshold
      FROM cands c LEFT JOIN mt ON mt.steam_id = c.steam_id AND mt.cand_rank = c.cand_rank
      LEFT JOIN prof ON prof.steam_id = c.steam_id LEFT JOIN sens ON sens.steam_id = c.steam_id),
y AS (SELECT *, CASE WHEN personalized AND current_price > 0 AND current_price > threshold THEN greatest(0.3, threshold / current_price) ELSE 1.0 END AS price_fit FROM x),
z AS (SELECT *, round_even(CASE WHEN personalized THEN coalesce(ml_score, 0.0) * 0.6 + aff * 4.5 + price_fit * 10 ELSE coalesce(ml_score, 0.0) END * 10, 0) / 10 AS final_score FROM y),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY steam_id ORDER BY final_score DESC, cand_rank ASC) AS INTEGER) AS rank FROM z),
recs AS (SELECT steam_id, rank, game_id, title, ml_score, final_score, round_even(aff * 1000, 0) / 1000 AS affinity, price_fit,
                matched_genres, personalized,
                CASE WHEN len(matched_genres) > 0 THEN 'Fits your taste in ' || array_to_string(matched_genres[1:2], ' and ') || '. ' || coalesce(reason, '')
                     ELSE coalesce(reason, '') END AS reason
         FROM rk WHERE rank <= 24)
SELECT * FROM recs
