-- Current deals segmented by discount tier, score band, closeness to the low and age.
WITH p AS (SELECT * FROM price_history WHERE coalesce(shop_id = 61, false) OR coalesce(contains(lower(shop_name), 'steam'), false)), l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ts DESC, coalesce(shop_id, -1) DESC, id DESC) AS rn FROM p) WHERE rn = 1),
lo AS (SELECT game_id, min(price_usd) AS min_price FROM p GROUP BY game_id),
c AS (SELECT g.id, l.cut_pct AS discount_pct, CAST(l.price_usd AS DOUBLE) AS current_price, CAST(lo.min_price AS DOUBLE) AS min_price,
             CAST(pc.score AS DOUBLE) AS score,
             CAST(floor((epoch_us(TIMESTAMP '2026-07-01 00:00:00') - epoch_us(l.ts)) / 86400000000.0) AS BIGINT) AS d
      FROM game_catalog g JOIN l ON l.game_id = g.id JOIN lo ON lo.game_id = g.id
      LEFT JOIN prediction_cache pc ON pc.game_id = g.id
      WHERE g.appid IS NOT NULL AND g.title IS NOT NULL AND length(g.title) > 0 AND g.title <> g.id AND l.cut_pct > 0)
SELECT id, discount_pct, current_price, min_price, score,
       CAST(CASE WHEN discount_pct >= 75 THEN 75 WHEN discount_pct >= 50 THEN 50 WHEN discount_pct >= 25 THEN 25 ELSE 0 END AS INTEGER) AS discount_tier,
       CASE WHEN score >= 70 THEN 'high' WHEN score >= 50 THEN 'mid' WHEN score IS NOT NULL THEN 'low' END AS score_band,
       current_price <= min_price * 1.05 AS near_low,
       CASE WHEN d = 0 THEN 'today' WHEN d = 1 THEN 'yesterday' WHEN d < 30 THEN CAST(d AS VARCHAR) || 'd ago'
            WHEN floor(d / 30) < 12 THEN CAST(CAST(floor(d / 30) AS BIGINT) AS VARCHAR) || 'mo ago'
            ELSE CAST(CAST(floor(floor(d / 30) / 12) AS BIGINT) AS VARCHAR) || 'y ago' END AS age_label
FROM c
