-- The ten buy-timing features and context prices as of 2026-07-01 (games with 3+ primary rows).
WITH p AS (SELECT * FROM price_history WHERE coalesce(shop_id = 61, false) OR coalesce(contains(lower(shop_name), 'steam'), false)),
st AS (SELECT game_id, count(*) AS n, count(*) FILTER (WHERE cut_pct > 0) AS sales,
              round_even(CAST(sum(price_usd) AS DOUBLE) / count(*) * 10000, 0) / 10000 AS avg_price,
              CAST(min(price_usd) AS DOUBLE) AS min_price, CAST(max(price_usd) AS DOUBLE) AS max_price,
              CAST(coalesce(max(cut_pct), 0) AS DOUBLE) AS max_discount,
              coalesce(round_even(avg(CASE WHEN cut_pct > 0 AND month(ts) IN (10, 11, 12) THEN cut_pct END) * 10000, 0) / 10000, 0.0) AS q4,
              coalesce(round_even(avg(CASE WHEN cut_pct > 0 AND month(ts) IN (6, 7, 8) THEN cut_pct END) * 10000, 0) / 10000, 0.0) AS summer,
              max(ts) FILTER (WHERE cut_pct > 0) AS last_sale
       FROM p GROUP BY game_id HAVING count(*) >= 3),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ts DESC, coalesce(shop_id, -1) DESC, id DESC) AS rn FROM p) WHERE rn = 1),
lo AS (SELECT p.game_id, max(p.ts) AS low_ts FROM p JOIN (SELECT game_id, min(price_usd) AS m FROM p GROUP BY game_id) x
       ON x.game_id = p.game_id AND p.price_usd = x.m GROUP BY p.game_id),
r AS (SELECT game_id, row_number() OVER (PARTITION BY game_id ORDER BY ts, coalesce(shop_id, -1), id) - 1 AS i,
             CAST(price_usd * 100 AS DECIMAL(12,0)) AS c FROM p WHERE price_usd > 0),
tr AS (SELECT game_id, CAST(count(*) AS DOUBLE) AS nd, CAST(sum(c) AS DOUBLE) AS sp,
              CAST(sum(CAST(i AS DECIMAL(20,0)) * c) AS DOUBLE) AS sip FROM r GROUP BY game_id),
d AS (SELECT st.*, l.price_usd AS last_price, CAST(coalesce(l.cut_pct, 0) AS INTEGER) AS cut,
             greatest(floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(lo.low_ts)) / 86400000000.0), 0) AS dlow,
             CASE WHEN tr.nd >= 5 THEN round_even((tr.nd * tr.sip - tr.nd * (tr.nd - 1) / 2 * tr.sp) / (tr.nd * tr.nd * (tr.nd * tr.nd - 1) / 12) / 100 * 1000000, 0) / 1000000 ELSE 0.0 END AS slope
      FROM st JOIN l ON l.game_id = st.game_id JOIN lo ON lo.game_id = st.game_id LEFT JOIN tr ON tr.game_id = st.game_id),
f AS (SELECT game_id, cut AS current_discount_pct,
             CAST(least(CASE WHEN dlow = 0 THEN 365 ELSE dlow END, 730) AS INTEGER) AS days_since_min_price,
             CASE WHEN avg_price = 0 THEN 1.0 ELSE round_even(CAST(last_price AS DOUBLE) / avg_price * 10000, 0) / 10000 END AS price_vs_avg_ratio,
             max_discount AS max_historical_discount, q4 AS avg_discount_q4, summer AS avg_discount_summer,
             7 AS current_month,
             CAST(CASE WHEN last_sale IS NULL THEN 730 ELSE least(floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(last_sale)) / 86400000000.0), 730) END AS INTEGER) AS days_since_last_sale,
             round_even(CAST(sales AS DOUBLE) / n * 10000, 0) / 10000 AS sale_frequency,
             slope AS price_trend_slope,
             CAST(last_price AS DOUBLE) AS current_price, min_price, max_price, avg_price
      FROM d)
SELECT * FROM f
