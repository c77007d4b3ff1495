-- Sale statistics over each game's downsampled chart points (300 points, all days).
WITH p AS (SELECT * FROM price_history WHERE coalesce(shop_id = 61, false) OR coalesce(contains(lower(shop_name), 'steam'), false)), r AS (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ts, coalesce(shop_id, -1), id) - 1 AS idx,
                 count(*) OVER (PARTITION BY game_id) AS n FROM p),
d AS (SELECT * FROM r WHERE idx % (CASE WHEN n <= 300 THEN 1 ELSE CAST(ceil(n / 300.0) AS BIGINT) END) = 0)
SELECT game_id, count(*) AS points, count(*) FILTER (WHERE cut_pct > 0) AS sale_points,
       CAST(coalesce(floor(avg(CASE WHEN cut_pct > 0 THEN cut_pct END) + 0.5), 0) AS INTEGER) AS avg_cut,
       CAST(coalesce(max(CASE WHEN cut_pct > 0 THEN cut_pct END), 0) AS INTEGER) AS best_cut
FROM d GROUP BY game_id
