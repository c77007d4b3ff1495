-- Primary observations whose price fell from the previous observation of the game.
WITH p AS (SELECT * FROM price_history WHERE coalesce(shop_id = 61, false) OR coalesce(contains(lower(shop_name), 'steam'), false)),
r AS (SELECT game_id, ts, price_usd,
             CAST(row_number() OVER (PARTITION BY game_id ORDER BY ts, coalesce(shop_id, -1), id) - 1 AS INTEGER) AS idx,
             lag(ts) OVER (PARTITION BY game_id ORDER BY ts, coalesce(shop_id, -1), id) AS prev_ts,
             lag(price_usd) OVER (PARTITION BY game_id ORDER BY ts, coalesce(shop_id, -1), id) AS prev_price
      FROM p)
SELECT game_id, idx, ts, prev_ts, prev_price, price_usd, prev_price - price_usd AS drop_usd,
       round_even(CAST(prev_price - price_usd AS DOUBLE) / CAST(prev_price AS DOUBLE) * 100 * 100, 0) / 100 AS drop_pct
FROM r WHERE price_usd < prev_price
