-- Brute force: features of every prefix (n, n-2, ..., n-8, at least 3 rows) of eligible games.
WITH p AS (SELECT * FROM price_history WHERE coalesce(shop_id = 61, false) OR coalesce(contains(lower(shop_name), 'steam'), false)),
e AS (SELECT game_id FROM price_history GROUP BY game_id HAVING count(*) >= 10),
s AS (SELECT * FROM p WHERE game_id IN (SELECT game_id FROM e)),
r AS (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ts, coalesce(shop_id, -1), id) - 1 AS pos,
             count(*) OVER (PARTITION BY game_id) AS n FROM s),
rp AS (SELECT r.*, CASE WHEN price_usd > 0 THEN row_number() OVER (PARTITION BY game_id, price_usd > 0 ORDER BY ts, coalesce(shop_id, -1), id) - 1 END AS ppos FROM r),
k AS (SELECT DISTINCT r.game_id, CAST(r.n - 2 * t.range AS BIGINT) AS L FROM r CROSS JOIN range(0, 5) t WHERE r.n - 2 * t.range >= 3),
pr AS (SELECT k.L, rp.* FROM k JOIN rp ON rp.game_id = k.game_id AND rp.pos < k.L),
agg AS (SELECT game_id, L, count(*) AS nrows,
               count(*) FILTER (WHERE coalesce(cut_pct, 0) > 0) AS sales,
               max(ts) FILTER (WHERE coalesce(cut_pct, 0) > 0) AS last_sale,
               count(ppos) AS m,
               CAST(coalesce(sum(CAST(price_usd * 100 AS DECIMAL(12,0))) FILTER (WHERE ppos IS NOT NULL), 0) AS DOUBLE) AS sp,
               CAST(coalesce(sum(CAST(ppos AS DECIMAL(20,0)) * CAST(price_usd * 100 AS DECIMAL(12,0))) FILTER (WHERE ppos IS NOT NULL), 0) AS DOUBLE) AS sip,
               arg_max(coalesce(cut_pct, 0), pos) AS last_cut, arg_max(price_usd, pos) AS last_price
        FROM pr GROUP BY game_id, L),
st AS (SELECT game_id, round_even(CAST(sum(price_usd) AS DOUBLE) / count(*) * 10000, 0) / 10000 AS avg_price,
              CAST(coalesce(max(cut_pct), 0) AS DOUBLE) AS max_discount,
              coalesce(round_even(avg(CASE WHEN cut_pct > 0 AND month(ts) IN (10, 11, 12) THEN cut_pct END) * 10000, 0) / 10000, 0.0) AS q4,
              coalesce(round_even(avg(CASE WHEN cut_pct > 0 AND month(ts) IN (6, 7, 8) THEN cut_pct END) * 10000, 0) / 10000, 0.0) AS summer
       FROM s GROUP BY game_id),
lo AS (SELECT s.game_id, max(s.ts) AS low_ts FROM s JOIN (SELECT game_id, min(price_usd) AS mn FROM s GROUP BY game_id) x
       ON x.game_id = s.game_id AND s.price_usd = x.mn GROUP BY s.game_id),
d AS (SELECT a.*, st.avg_price, st.max_discount, st.q4, st.summer,
             greatest(floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(lo.low_ts)) / 86400000000.0), 0) AS dlow,
             CAST(a.m AS DOUBLE) AS md
      FROM agg a JOIN st ON st.game_id = a.game_id JOIN lo ON lo.game_id = a.game_id)
SELECT game_id, CAST(L AS INTEGER) AS prefix_len, CAST(last_cut AS INTEGER) AS current_discount_pct,
       CAST(least(CASE WHEN dlow = 0 THEN 365 ELSE dlow END, 730) AS INTEGER) AS days_since_min_price,
       CASE WHEN avg_price = 0 THEN 1.0 ELSE round_even(CAST(last_price AS DOUBLE) / avg_price * 10000, 0) / 10000 END AS price_vs_avg_ratio,
       max_discount AS max_historical_discount, q4 AS avg_discount_q4, summer AS avg_discount_summer, 7 AS current_month,
       CAST(CASE WHEN last_sale IS NULL THEN 730 ELSE least(floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(last_sale)) / 86400000000.0), 730) END AS INTEGER) AS days_since_last_sale,
       round_even(CAST(sales AS DOUBLE) / nrows * 10000, 0) / 10000 AS sale_frequency,
       CASE WHEN m >= 5 THEN round_even((md * sip - md * (md - 1) / 2 * sp) / (md * md * (md * md - 1) / 12) / 100 * 1000000, 0) / 1000000 ELSE 0.0 END AS price_trend_slope,
       max_discount AS label
FROM d
