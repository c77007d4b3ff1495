-- Per game and day over all shops: cheapest and dearest price, distinct shops, rows, spread.
SELECT game_id, CAST(ts AS DATE) AS day, min(price_usd) AS min_price, max(price_usd) AS max_price,
       count(DISTINCT coalesce(shop_id, -1)) AS shops, count(*) AS observations,
       max(price_usd) - min(price_usd) AS spread
FROM price_history GROUP BY game_id, CAST(ts AS DATE)
