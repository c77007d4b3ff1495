-- Twelve-month sale calendar per game with sales.
WITH p AS (SELECT * FROM price_history WHERE coalesce(shop_id = 61, false) OR coalesce(contains(lower(shop_name), 'steam'), false)), s AS (SELECT game_id, CAST(month(ts) AS INTEGER) AS month, avg(cut_pct) AS avg_discount, count(*) AS sample_size
          FROM p WHERE cut_pct > 0 GROUP BY game_id, month(ts)),
g AS (SELECT DISTINCT game_id FROM s),
m AS (SELECT g.game_id, CAST(r.range AS INTEGER) AS month FROM g CROSS JOIN range(1, 13) r),
f AS (SELECT m.game_id, m.month, coalesce(s.avg_discount, 0.0) AS avg_discount, CAST(coalesce(s.sample_size, 0) AS BIGINT) AS sample_size
      FROM m LEFT JOIN s ON s.game_id = m.game_id AND s.month = m.month)
SELECT game_id, month, avg_discount, sample_size,
       avg_discount / max(avg_discount) OVER (PARTITION BY game_id) AS intensity,
       month IN (6, 7, 11, 12) AS is_peak
FROM f
