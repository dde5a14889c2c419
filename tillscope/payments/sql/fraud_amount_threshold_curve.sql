SELECT DISTINCT transaction_amount AS threshold,
       count(*) OVER at_least AS flagged,
       count(*) FILTER (is_fraud) OVER at_least AS caught,
       caught / flagged AS hit_rate,
       caught / nullif(count(*) FILTER (is_fraud) OVER (), 0) AS catch_rate
FROM typed_payments
WHERE transaction_amount IS NOT NULL AND is_fraudulent IN (0, 1)
WINDOW at_least AS (ORDER BY transaction_amount DESC)
