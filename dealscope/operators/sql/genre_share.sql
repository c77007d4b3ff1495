-- Top five primary genres per player by played minutes.
WITH t AS (SELECT genre_rank, genre, keyword FROM genre_keywords WHERE taxonomy = 'insight'),
pl AS (SELECT * FROM player_games WHERE playtime_mins > 0),
m AS (SELECT pl.steam_id, pl.appid, min(t.genre_rank) AS r FROM pl JOIN t ON contains(lower(pl.game_title), t.keyword) GROUP BY 1, 2),
n AS (SELECT m.steam_id, m.appid, t.genre FROM m JOIN (SELECT DISTINCT genre_rank, genre FROM t) t ON t.genre_rank = m.r),
g AS (SELECT pl.steam_id, coalesce(n.genre, 'Other') AS genre, pl.playtime_mins FROM pl LEFT JOIN n ON n.steam_id = pl.steam_id AND n.appid = pl.appid),
a AS (SELECT steam_id, genre, sum(playtime_mins) AS mins FROM g GROUP BY 1, 2),
r AS (SELECT *, sum(mins) OVER (PARTITION BY steam_id) AS total,
             row_number() OVER (PARTITION BY steam_id ORDER BY mins DESC, genre ASC) AS rank FROM a)
SELECT steam_id, CAST(rank AS INTEGER) AS rank, genre, CAST(floor(mins / 60 + 0.5) AS BIGINT) AS hours,
       CAST(floor(CAST(mins AS DOUBLE) / total * 100 + 0.5) AS INTEGER) AS pct
FROM r WHERE rank <= 5
