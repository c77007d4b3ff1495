-- Per game and calendar month over primary sale rows.
WITH p AS (SELECT * FROM price_history WHERE coalesce(shop_id = 61, false) OR coalesce(contains(lower(shop_name), 'steam'), false))
SELECT game_id, CAST(month(ts) AS INTEGER) AS month, avg(cut_pct) AS avg_discount,
       count(*) AS sample_size, min(price_usd) AS min_price
FROM p WHERE cut_pct > 0 GROUP BY game_id, month(ts)
