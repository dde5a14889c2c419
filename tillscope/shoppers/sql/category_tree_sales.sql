WITH placed AS (
    SELECT *, string_split(category_code, '.') AS path, unnest(generate_series(1, coalesce(len(path), 1))) AS depth
    FROM typed_actions
)
SELECT array_to_string(path[:depth], '.') AS category,
       depth::INTEGER AS depth,
       count(*) FILTER (event_type = 'view') AS views,
       count(*) FILTER (event_type = 'cart') AS carts,
       count(*) FILTER (is_purchase) AS purchases,
       coalesce(round(sum(exact_price) FILTER (is_purchase), 2), 0)::DOUBLE AS revenue
FROM placed
GROUP BY ALL
