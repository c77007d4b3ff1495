-- First page (20 rows) of each game's primary price table, newest first.
WITH p AS (SELECT * FROM price_history WHERE coalesce(shop_id = 61, false) OR coalesce(contains(lower(shop_name), 'steam'), false)), r AS (SELECT *, CAST(row_number() OVER (PARTITION BY game_id ORDER BY ts DESC, coalesce(shop_id, -1) ASC, id ASC) - 1 AS INTEGER) AS pos,
                 count(*) OVER (PARTITION BY game_id) AS n FROM p)
SELECT game_id, pos, ts, price_usd, regular_usd, cut_pct, shop_name, CAST(ceil(n / 20.0) AS BIGINT) AS pages
FROM r WHERE pos < 20
