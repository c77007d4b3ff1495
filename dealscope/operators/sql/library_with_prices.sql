-- Every owned game with its catalog games and primary price summary, most played first.
WITH p AS (SELECT * FROM price_history WHERE coalesce(shop_id = 61, false) OR coalesce(contains(lower(shop_name), 'steam'), false)), s AS (SELECT game_id, CAST(min(price_usd) AS DOUBLE) AS min_price, CAST(sum(price_usd) AS DOUBLE) / count(*) AS avg_price,
              CAST(coalesce(max(cut_pct), 0) AS INTEGER) AS max_discount, count(*) AS total_records FROM p GROUP BY game_id), lw AS (SELECT pg.steam_id, pg.appid, pg.game_title, pg.playtime_mins, pg.last_played, g.id AS game_id,
               coalesce(s.min_price, 0.0) AS min_price, coalesce(s.avg_price, 0.0) AS avg_price,
               CAST(coalesce(s.max_discount, 0) AS INTEGER) AS max_discount, CAST(coalesce(s.total_records, 0) AS BIGINT) AS total_records
        FROM player_games pg LEFT JOIN game_catalog g ON g.appid = pg.appid LEFT JOIN s ON s.game_id = g.id)
SELECT steam_id, CAST(row_number() OVER (PARTITION BY steam_id ORDER BY playtime_mins DESC, appid ASC, game_id ASC NULLS FIRST) AS INTEGER) AS pos,
       appid, game_title, playtime_mins, last_played, game_id, min_price, avg_price, max_discount, total_records
FROM lw
