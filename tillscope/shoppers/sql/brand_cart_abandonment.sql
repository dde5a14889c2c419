WITH items AS (
    SELECT min(brand) FILTER (event_type = 'cart') AS brand,
           max(exact_price) FILTER (event_type = 'cart') AS value,
           CASE WHEN bool_or(is_purchase) THEN 'bought'
                WHEN bool_or(contains(event_type, 'remove_from_cart')) THEN 'removed'
                ELSE 'abandoned' END AS fate
    FROM typed_actions
    WHERE user_session IS NOT NULL AND product_id IS NOT NULL
    GROUP BY user_session, product_id
    HAVING bool_or(event_type = 'cart')
)
SELECT brand,
       count(*) AS items,
       count(*) FILTER (fate = 'bought') AS bought,
       count(*) FILTER (fate = 'removed') AS removed,
       count(*) FILTER (fate = 'abandoned') AS abandoned,
       coalesce(round(sum(value) FILTER (fate = 'abandoned'), 2), 0)::DOUBLE AS abandoned_value
FROM items
GROUP BY brand
