WITH histories AS (
    SELECT p.line_no, earlier.exact_amount, date_diff('second', earlier.transaction_date, p.transaction_date) AS age
    FROM typed_payments AS p
    LEFT JOIN typed_payments AS earlier
      ON earlier.customer_id = p.customer_id AND earlier.transaction_date < p.transaction_date
    WHERE p.customer_id IS NOT NULL AND p.transaction_date IS NOT NULL
)
SELECT line_no,
       count(*) FILTER (age <= 86400) AS payments_24h,
       coalesce(round(sum(exact_amount) FILTER (age <= 86400), 3), 0)::DOUBLE AS amount_24h,
       min(age) AS seconds_since_last
FROM histories
GROUP BY line_no
