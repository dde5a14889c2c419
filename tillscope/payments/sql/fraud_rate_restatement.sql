WITH sides AS (
    SELECT false AS is_after, * FROM typed_payments
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY line_no DESC) = 1
    UNION ALL BY NAME
    SELECT true AS is_after, * FROM payments_and_updates
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY is_update DESC, line_no DESC) = 1
)
SELECT date_trunc('month', payment_day)::DATE AS month_start, account_band,
       count(*) FILTER (NOT is_after) AS payments_before,
       count(*) FILTER (NOT is_after AND is_fraud) AS frauds_before,
       frauds_before / nullif(payments_before, 0) AS rate_before,
       count(*) FILTER (is_after) AS payments_after,
       count(*) FILTER (is_after AND is_fraud) AS frauds_after,
       frauds_after / nullif(payments_after, 0) AS rate_after
FROM sides
WHERE transaction_id IS NOT NULL
GROUP BY month_start, account_band
