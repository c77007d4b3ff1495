-- Mean gap between primary sale rows and days until the next one, as of 2026-07-01.
WITH p AS (SELECT * FROM price_history WHERE coalesce(shop_id = 61, false) OR coalesce(contains(lower(shop_name), 'steam'), false)), s AS (SELECT game_id, count(*) AS n, min(ts) AS f, max(ts) AS l FROM p WHERE cut_pct > 0 GROUP BY game_id HAVING count(*) >= 2),
x AS (SELECT game_id, n, ((epoch_us(l) - epoch_us(f)) / 86400000000.0) / (n - 1) AS gap,
             (epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(l)) / 86400000000.0 AS since FROM s),
y AS (SELECT *, CAST(greatest(floor(gap - since + 0.5), 0) AS BIGINT) AS days_until FROM x)
SELECT game_id, n AS sale_rows, CAST(floor(gap + 0.5) AS BIGINT) AS avg_gap_days,
       CAST(floor(since + 0.5) AS BIGINT) AS days_since_last, days_until,
       CASE WHEN days_until <= 7 THEN 'high' WHEN days_until <= 30 THEN 'medium' ELSE 'low' END AS urgency
FROM y
