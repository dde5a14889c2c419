SELECT min(line_no) AS first_line_no, count(*) AS row_count
FROM typed_payments
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(*) > 1
