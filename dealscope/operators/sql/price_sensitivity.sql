-- Mean positive regular price over owned games' primary rows; 20.0 without play or rows.
WITH p AS (SELECT * FROM price_history WHERE coalesce(shop_id = 61, false) OR coalesce(contains(lower(shop_name), 'steam'), false)),
r AS (SELECT pg.steam_id, p.regular_usd FROM player_games pg JOIN game_catalog g ON g.appid = pg.appid
      JOIN p ON p.game_id = g.id WHERE p.regular_usd > 0),
m AS (SELECT steam_id, CAST(sum(regular_usd) AS DOUBLE) / count(*) AS v FROM r GROUP BY steam_id),
played AS (SELECT DISTINCT steam_id FROM player_games WHERE playtime_mins > 0)
SELECT pl.steam_id, CASE WHEN played.steam_id IS NOT NULL AND m.v IS NOT NULL THEN m.v ELSE 20.0 END AS sensitivity
FROM players pl LEFT JOIN played ON played.steam_id = pl.steam_id LEFT JOIN m ON m.steam_id = pl.steam_id
