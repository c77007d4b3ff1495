-- Three most played games per player.
SELECT steam_id, rank, appid, game_title, playtime_mins FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY steam_id ORDER BY playtime_mins DESC, appid ASC) AS INTEGER) AS rank
  FROM player_games WHERE playtime_mins > 0)
WHERE rank <= 3
