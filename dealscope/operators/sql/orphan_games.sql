-- Games needing repair with the smallest appid from their history.
SELECT g.id AS game_id, g.title, g.appid,
       (SELECT min(h.appid) FROM price_history h WHERE h.game_id = g.id) AS recovered_appid
FROM game_catalog g WHERE g.title = g.id OR g.appid IS NULL
