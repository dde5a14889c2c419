SELECT payment_method, line_no, transaction_amount,
       (row_number() OVER (PARTITION BY payment_method ORDER BY transaction_amount DESC NULLS LAST, line_no))::INTEGER
           AS amount_rank
FROM typed_payments
QUALIFY amount_rank <= 5
