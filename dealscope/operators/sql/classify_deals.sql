-- Current primary price against the all-time low and (rounded) average.
WITH p AS (SELECT * FROM price_history WHERE coalesce(shop_id = 61, false) OR coalesce(contains(lower(shop_name), 'steam'), false)), l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY ts DESC, coalesce(shop_id, -1) DESC, id DESC) AS rn FROM p) WHERE rn = 1),
st AS (SELECT game_id, CAST(min(price_usd) AS DOUBLE) AS lo,
              round_even(CAST(sum(price_usd) AS DOUBLE) / count(*) * 10000, 0) / 10000 AS av FROM p GROUP BY game_id),
c AS (SELECT l.game_id, CAST(l.price_usd AS DOUBLE) AS cur, CAST(coalesce(l.cut_pct, 0) AS INTEGER) AS cut, st.lo, st.av
      FROM l JOIN st ON st.game_id = l.game_id)
SELECT game_id, cur AS current_price, cut AS discount_pct, lo AS all_time_low, av AS avg_price,
       CASE WHEN cur <= lo * 1.02 THEN 'all_time_low' WHEN cut >= 75 THEN 'big_deal'
            WHEN cur <= lo * 1.10 THEN 'near_low' END AS deal_class,
       cur < av * 0.7 AS below_avg, av - cur AS vs_avg, cur - lo AS vs_low
FROM c
