-- Library rows, hours and catalog matches per player.
WITH r AS (SELECT pg.steam_id, pg.playtime_mins, g.id AS game_id FROM player_games pg LEFT JOIN game_catalog g ON g.appid = pg.appid)
SELECT pl.steam_id, CAST(count(r.steam_id) AS BIGINT) AS total_games,
       round_even(CAST(coalesce(sum(r.playtime_mins), 0) AS DOUBLE) / 60 * 10, 0) / 10 AS total_hours,
       CAST(count(r.game_id) AS BIGINT) AS tracked_games
FROM players pl LEFT JOIN r ON r.steam_id = pl.steam_id GROUP BY pl.steam_id
