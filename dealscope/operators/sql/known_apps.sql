-- Owned then wished apps per player, duplicates kept.
SELECT steam_id, appid, 'owned' AS source FROM player_games
UNION ALL
SELECT steam_id, appid, 'wished' AS source FROM player_wishlist
