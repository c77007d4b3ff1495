-- Headline counts.
SELECT (SELECT count(*) FROM game_catalog) AS total_games,
       (SELECT count(*) FROM price_history) AS total_price_records,
       (SELECT count(DISTINCT game_id) FROM prediction_cache WHERE signal = 'BUY') AS buy_games,
       (SELECT count(DISTINCT game_id) FROM prediction_cache WHERE signal = 'WAIT') AS wait_games
