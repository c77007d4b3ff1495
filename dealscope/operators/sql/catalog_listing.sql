-- First page (50) of listable games by primary history size.
WITH p AS (SELECT * FROM price_history WHERE coalesce(shop_id = 61, false) OR coalesce(contains(lower(shop_name), 'steam'), false)), a AS (SELECT game_id, count(*) AS n, min(price_usd) AS lo, max(cut_pct) AS cut FROM p GROUP BY game_id),
c AS (SELECT g.id, g.title, g.appid, g.slug, coalesce(a.n, 0) AS total_records,
             coalesce(a.lo, CAST(0 AS DECIMAL(10,2))) AS min_price, CAST(coalesce(a.cut, 0) AS INTEGER) AS max_discount
      FROM game_catalog g LEFT JOIN a ON a.game_id = g.id
      WHERE g.appid IS NOT NULL AND g.title IS NOT NULL AND length(g.title) > 0 AND g.title <> g.id)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY total_records DESC, id ASC) AS rank, id, title, appid, slug,
         total_records, min_price, max_discount FROM c)
WHERE rank > 0 AND rank <= 50
