SELECT product_category, avg(transaction_amount) AS mean_amount FROM typed_payments GROUP BY ALL
