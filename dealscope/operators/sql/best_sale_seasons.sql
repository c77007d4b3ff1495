-- Top three named sale seasons per game with two or more sale rows, as of July.
WITH p AS (SELECT * FROM price_history WHERE coalesce(shop_id = 61, false) OR coalesce(contains(lower(shop_name), 'steam'), false)), e AS (SELECT game_id FROM p WHERE cut_pct > 0 GROUP BY game_id HAVING count(*) >= 2),
s AS (SELECT game_id, month(ts) AS month, avg(cut_pct) AS a FROM p WHERE cut_pct > 0 GROUP BY game_id, month(ts)),
seasons(ord, season, m1, m2) AS (VALUES (0, 'Winter', 11, 12), (1, 'Summer', 6, 7), (2, 'Lunar New Year', 2, NULL),
                                       (3, 'Autumn', 10, 11), (4, 'Spring', 5, 6)),
v AS (SELECT e.game_id, se.ord, se.season,
             CAST(floor(CASE WHEN se.m2 IS NULL THEN coalesce(s1.a, 0.0)
                             ELSE (coalesce(s1.a, 0.0) + coalesce(s2.a, 0.0)) / 2 END + 0.5) AS INTEGER) AS avg_discount,
             CAST(CASE WHEN se.m2 IS NULL THEN ((se.m1 - 7) % 12 + 12) % 12
                       ELSE least(((se.m1 - 7) % 12 + 12) % 12, ((se.m2 - 7) % 12 + 12) % 12) END AS INTEGER) AS months_until
      FROM e CROSS JOIN seasons se
      LEFT JOIN s s1 ON s1.game_id = e.game_id AND s1.month = se.m1
      LEFT JOIN s s2 ON s2.game_id = e.game_id AND s2.month = se.m2)
SELECT game_id, rank, season, avg_discount, months_until FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY game_id ORDER BY avg_discount DESC, ord ASC) AS INTEGER) AS rank
  FROM v WHERE avg_discount > 0)
WHERE rank <= 3
