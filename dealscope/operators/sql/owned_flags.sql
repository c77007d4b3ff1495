-- Ownership of each distinct wished pair.
SELECT DISTINCT w.steam_id, w.appid,
       EXISTS (SELECT 1 FROM player_games g WHERE g.steam_id = w.steam_id AND g.appid = w.appid) AS owned
FROM player_wishlist w
