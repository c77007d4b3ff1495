-- Stored rows per (shop_name, shop_id), largest 20.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, shop_name ASC NULLS FIRST, shop_id ASC NULLS FIRST) AS INTEGER) AS rank,
         shop_name, shop_id, count(*) AS row_count
  FROM price_history GROUP BY shop_name, shop_id)
WHERE rank <= 20
