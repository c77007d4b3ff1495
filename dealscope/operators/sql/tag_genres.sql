-- Every library-taxonomy genre whose keyword occurs in the lower-cased title, in rank order.
WITH t AS (SELECT genre_rank, genre, keyword FROM genre_keywords WHERE taxonomy = 'library'),
m AS (SELECT DISTINCT g.id, t.genre_rank, t.genre FROM game_catalog g JOIN t ON contains(lower(g.title), t.keyword)),
a AS (SELECT id, list(genre ORDER BY genre_rank) AS genres FROM m GROUP BY id)
SELECT g.id, g.title, coalesce(a.genres, CAST([] AS VARCHAR[])) AS genres FROM game_catalog g LEFT JOIN a ON a.id = g.id
