WITH addresses AS (
    SELECT DISTINCT customer_id, unnest(['ip ' || ip_address, 'shipping ' || shipping_address]) AS address
    FROM typed_payments
    WHERE customer_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other FROM addresses AS a JOIN addresses AS b USING (address)
),
reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM addresses
    WHERE customer_id NOT IN (SELECT one FROM links WHERE other < one)
    UNION
    SELECT other, origin FROM reached JOIN links ON one = customer_id WHERE other > origin
),
members AS (
    SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY customer_id
)
SELECT customer_id, group_id, group_size, group_payments, group_frauds
FROM members
JOIN (
    SELECT group_id,
           count(DISTINCT customer_id) AS group_size,
           count(*) AS group_payments,
           count(*) FILTER (is_fraud) AS group_frauds
    FROM members JOIN typed_payments USING (customer_id)
    GROUP BY group_id
) USING (group_id)
