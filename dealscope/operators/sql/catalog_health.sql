-- Catalog health counts.
SELECT count(*) AS total_games,
       count(*) FILTER (WHERE appid IS NULL) AS no_appid,
       count(*) FILTER (WHERE title = id) AS placeholder_title,
       count(*) FILTER (WHERE appid IS NULL AND id IN (SELECT game_id FROM price_history WHERE appid IS NOT NULL)) AS recoverable
FROM game_catalog
