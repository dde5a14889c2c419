WITH counts (table_name, column_name, row_count, given, readable) AS (
    SELECT 'actions', unnest(['event_time', 'price']), count(*),
           unnest([count(event_time), count(price)]),
           unnest((SELECT [count(event_day), count(price)] FROM typed_actions))
    FROM action_text
    UNION ALL
    SELECT 'payments',
           unnest(['transaction_amount', 'transaction_date', 'quantity', 'customer_age', 'is_fraudulent',
                   'account_age_days', 'transaction_hour']),
           count(*),
           unnest([count(transaction_amount), count(transaction_date), count(quantity), count(customer_age),
                   count(is_fraudulent), count(account_age_days), count(transaction_hour)]),
           unnest((SELECT [count(transaction_amount), count(transaction_date), count(quantity), count(customer_age),
                           count(is_fraudulent), count(account_age_days), count(transaction_hour)]
                   FROM typed_payments))
    FROM payment_text
    WHERE NOT is_update
    UNION ALL
    SELECT 'order_lines', unnest(['sale_qtty', 'after_prefr_unit_price']), count(*),
           unnest([count(sale_qtty), count(after_prefr_unit_price)]),
           unnest((SELECT [count(units), count(unit_price)] FROM typed_order_lines))
    FROM order_line_text
)
SELECT table_name, column_name, row_count, row_count - given AS missing, given - readable AS unreadable, readable
FROM counts
