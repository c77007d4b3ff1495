-- Least-squares slope of price on index over primary prices > 0, from exact sums in cents.
WITH p AS (SELECT * FROM price_history WHERE coalesce(shop_id = 61, false) OR coalesce(contains(lower(shop_name), 'steam'), false)), r AS (SELECT game_id, row_number() OVER (PARTITION BY game_id ORDER BY ts, coalesce(shop_id, -1), id) - 1 AS i,
                 CAST(price_usd * 100 AS DECIMAL(12,0)) AS c FROM p WHERE price_usd > 0),
s AS (SELECT game_id, count(*) AS n, sum(c) AS sp, sum(CAST(i AS DECIMAL(20,0)) * c) AS sip FROM r GROUP BY game_id),
t AS (SELECT game_id, n, CAST(n AS DOUBLE) AS nd, CAST(sp AS DOUBLE) AS spd, CAST(sip AS DOUBLE) AS sipd FROM s)
SELECT g.game_id, CAST(coalesce(t.n, 0) AS BIGINT) AS n,
       CASE WHEN t.n >= 5 THEN round_even((t.nd * t.sipd - t.nd * (t.nd - 1) / 2 * t.spd) / (t.nd * t.nd * (t.nd * t.nd - 1) / 12) / 100 * 1000000, 0) / 1000000
            ELSE 0.0 END AS slope
FROM (SELECT DISTINCT game_id FROM p) g LEFT JOIN t ON t.game_id = g.game_id
