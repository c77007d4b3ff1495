-- Apps that players own or wish for without a primary-store price of the last 30 days.
WITH p AS (SELECT game_id, max(ts) AS ts FROM price_history
           WHERE coalesce(shop_id = 61, false) OR coalesce(contains(lower(shop_name), 'steam'), false) GROUP BY game_id),
w AS (SELECT appid, count(DISTINCT steam_id) AS players
      FROM (SELECT steam_id, appid FROM player_games UNION ALL SELECT steam_id, appid FROM player_wishlist) GROUP BY appid),
a AS (SELECT w.appid, players, count(g.id) AS games, max(p.ts) AS last_seen
      FROM w LEFT JOIN game_catalog g ON g.appid = w.appid LEFT JOIN p ON p.game_id = g.id GROUP BY w.appid, players)
SELECT appid, CASE WHEN games = 0 THEN 'untracked' WHEN last_seen IS NULL THEN 'no_prices' ELSE 'stale' END AS status,
       players, last_seen
FROM a WHERE last_seen IS NULL OR last_seen < TIMESTAMP '2026-06-01'
