SELECT id_column, left(md5(id), 8) AS mask, count(DISTINCT id) AS distinct_ids, count(*) AS row_count
FROM (
    SELECT 'transaction_id' AS id_column, transaction_id AS id FROM typed_payments
    UNION ALL
    SELECT 'customer_id', customer_id FROM typed_payments
)
GROUP BY ALL
HAVING count(DISTINCT id) > 1
