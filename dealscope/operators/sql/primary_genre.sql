-- First insight-taxonomy genre matching each owned game's title, else Other.
WITH t AS (SELECT genre_rank, genre, keyword FROM genre_keywords WHERE taxonomy = 'insight'),
m AS (SELECT pg.steam_id, pg.appid, min(t.genre_rank) AS r FROM player_games pg JOIN t ON contains(lower(pg.game_title), t.keyword) GROUP BY 1, 2),
n AS (SELECT m.steam_id, m.appid, t.genre FROM m JOIN (SELECT DISTINCT genre_rank, genre FROM t) t ON t.genre_rank = m.r)
SELECT pg.steam_id, pg.appid, pg.game_title, coalesce(n.genre, 'Other') AS genre
FROM player_games pg LEFT JOIN n ON n.steam_id = pg.steam_id AND n.appid = pg.appid
