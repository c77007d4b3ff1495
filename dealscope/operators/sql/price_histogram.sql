-- Ten equal-width bins of primary prices >= 0 per game, empty bins included.
WITH p AS (SELECT * FROM price_history WHERE coalesce(shop_id = 61, false) OR coalesce(contains(lower(shop_name), 'steam'), false)), v AS (SELECT game_id, CAST(price_usd AS DOUBLE) AS x FROM p WHERE price_usd >= 0),
r AS (SELECT game_id, min(x) AS lo, max(x) AS hi, count(*) AS n, (max(x) - min(x)) / 10.0 AS w
      FROM v GROUP BY game_id HAVING min(x) <> max(x)),
b AS (SELECT v.game_id, CAST(least(floor((v.x - r.lo) / r.w), 9) AS INTEGER) AS bin, count(*) AS c
      FROM v JOIN r ON r.game_id = v.game_id GROUP BY 1, 2),
g AS (SELECT r.*, CAST(k.range AS INTEGER) AS bin FROM r CROSS JOIN range(0, 10) k)
SELECT g.game_id, g.bin, g.lo + g.bin * g.w AS bin_start, g.lo + (g.bin + 1) * g.w AS bin_end,
       ((g.lo + g.bin * g.w) + (g.lo + (g.bin + 1) * g.w)) / 2 AS midpoint,
       CAST(coalesce(b.c, 0) AS BIGINT) AS bin_count,
       CAST(floor(CAST(coalesce(b.c, 0) AS DOUBLE) / g.n * 100 + 0.5) AS INTEGER) AS pct,
       g.lo + (g.bin + 1) * g.w <= g.lo * 1.2 AS is_low
FROM g LEFT JOIN b ON b.game_id = g.game_id AND b.bin = g.bin
