-- Every k-th point of each game's primary series, k = ceil(n / 300) when n > 300.
WITH p AS (SELECT * FROM price_history WHERE coalesce(shop_id = 61, false) OR coalesce(contains(lower(shop_name), 'steam'), false)), r AS (SELECT *, CAST(row_number() OVER (PARTITION BY game_id ORDER BY ts, coalesce(shop_id, -1), id) - 1 AS INTEGER) AS idx,
                 count(*) OVER (PARTITION BY game_id) AS n FROM p)
SELECT game_id, idx, ts, price_usd, cut_pct, shop_id FROM r
WHERE idx % (CASE WHEN n <= 300 THEN 1 ELSE CAST(ceil(n / 300.0) AS BIGINT) END) = 0
