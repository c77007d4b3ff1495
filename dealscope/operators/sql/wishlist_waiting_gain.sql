-- Each wished game's price when it was wished for, the lowest since, and the price now.
WITH p AS (SELECT game_id, ts, price_usd, {'ts': ts, 'shop': coalesce(shop_id, -1), 'id': id, 'price': price_usd} AS place
           FROM price_history WHERE price_usd > 0
             AND (coalesce(shop_id = 61, false) OR coalesce(contains(lower(shop_name), 'steam'), false))),
w AS (SELECT w.steam_id, w.appid, g.id AS game_id, w.added_at
      FROM player_wishlist w JOIN game_catalog g ON g.appid = w.appid WHERE w.added_at IS NOT NULL),
f AS (SELECT w.steam_id, w.appid, w.game_id, w.added_at, max(place) FILTER (p.ts <= added_at) AS before,
             max(place) AS newest, min({'price': price_usd, 'ts': p.ts}) FILTER (p.ts > added_at) AS low
      FROM w LEFT JOIN p ON p.game_id = w.game_id GROUP BY ALL)
SELECT steam_id, appid, game_id, added_at, before.price AS price_then, newest.price AS price_now,
       low.price AS lowest_since, low.ts AS lowest_ts, CAST(before.price - low.price AS DOUBLE) AS gain
FROM f
