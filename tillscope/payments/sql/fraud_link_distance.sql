WITH addresses AS (
    SELECT DISTINCT customer_id, unnest(['ip ' || ip_address, 'shipping ' || shipping_address]) AS address
    FROM typed_payments
    WHERE customer_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other FROM addresses AS a JOIN addresses AS b USING (address)
),
reached (customer_id, hops, nearest_source) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, 0, customer_id FROM typed_payments WHERE is_fraud AND customer_id IS NOT NULL
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_source)
    FROM reached JOIN links ON one = customer_id
    WHERE other NOT IN (SELECT customer_id FROM recurring.reached)
    GROUP BY other
)
SELECT customer_id, hops, nearest_source
FROM (SELECT DISTINCT customer_id FROM addresses)
LEFT JOIN reached USING (customer_id)
