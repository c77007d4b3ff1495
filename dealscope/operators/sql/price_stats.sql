-- Per-game primary price statistics, doubles rounded half to even at 4 decimals.
WITH p AS (SELECT * FROM price_history WHERE coalesce(shop_id = 61, false) OR coalesce(contains(lower(shop_name), 'steam'), false))
SELECT game_id,
       CAST(min(price_usd) AS DOUBLE) AS min_price,
       CAST(max(price_usd) AS DOUBLE) AS max_price,
       round_even(CAST(sum(price_usd) AS DOUBLE) / count(*) * 10000, 0) / 10000 AS avg_price,
       CAST(coalesce(max(cut_pct), 0) AS INTEGER) AS max_discount,
       coalesce(round_even(avg(CASE WHEN cut_pct > 0 THEN cut_pct END) * 10000, 0) / 10000, 0.0) AS avg_discount_when_on_sale,
       count(*) AS total_records,
       min(ts) AS first_seen, max(ts) AS last_seen,
       coalesce(round_even(avg(CASE WHEN cut_pct > 0 AND month(ts) IN (10, 11, 12) THEN cut_pct END) * 10000, 0) / 10000, 0.0) AS avg_cut_q4,
       coalesce(round_even(avg(CASE WHEN cut_pct > 0 AND month(ts) IN (6, 7, 8) THEN cut_pct END) * 10000, 0) / 10000, 0.0) AS avg_cut_summer
FROM p GROUP BY game_id
