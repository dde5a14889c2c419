-- The raw exports with their text interpreted. Money also comes as an exact decimal, for sums that are rounded.
WITH RECURSIVE
action_text AS (
    SELECT load_date, nullif(COLUMNS(* EXCLUDE (load_date)), '') FROM actions
),
typed_actions AS (
    SELECT * EXCLUDE (price, number),
           price AS price_text,
           CASE WHEN isfinite(number) THEN number END AS price,
           try_cast(number::VARCHAR AS DECIMAL(28, 8)) AS exact_price,
           contains(event_type, 'purchase') IS TRUE AS is_purchase
    FROM (
        SELECT *,
               try_cast(regexp_extract(price, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) AS number,
               try_cast(regexp_extract(event_time, '^(\d{4}-\d\d?-\d\d?)([ T]|$)', 1) AS DATE) AS event_day,
               try_cast(regexp_extract(event_time, '^\d{4}-\d\d?-\d\d?([ T]([01]\d|2[0-3])(:[0-5]\d){2}|$)') AS TIMESTAMP)
                   AS event_ts
        FROM action_text
    )
),
payment_text AS (
    SELECT false AS is_update, line_no, nullif(COLUMNS(* EXCLUDE (line_no)), '') FROM payments
    UNION ALL BY NAME
    SELECT true AS is_update, line_no, nullif(COLUMNS(* EXCLUDE (line_no)), '') FROM payment_updates
),
payments_and_updates AS (
    SELECT * EXCLUDE (number),
           CASE WHEN isfinite(number) THEN number END AS transaction_amount,
           try_cast(number::VARCHAR AS DECIMAL(28, 8)) AS exact_amount,
           is_fraudulent IS NOT DISTINCT FROM 1 AS is_fraud,
           CASE WHEN account_age_days <= 100 THEN '0-100' WHEN account_age_days <= 300 THEN '101-300' ELSE '301+' END
               AS account_band,
           CASE WHEN transaction_amount <= 100 THEN '0-100' WHEN transaction_amount <= 500 THEN '101-500'
                WHEN transaction_amount <= 1000 THEN '501-1000' ELSE '1000up' END AS amount_band,
           CASE WHEN customer_age BETWEEN 0 AND 18 THEN '0-18' WHEN customer_age BETWEEN 19 AND 35 THEN '19-35'
                WHEN customer_age BETWEEN 36 AND 51 THEN '36-51' WHEN customer_age BETWEEN 52 AND 100 THEN '52-100' END
               AS age_band,
           CASE WHEN transaction_hour >= 23 OR transaction_hour <= 5 THEN '23-5' WHEN transaction_hour <= 10 THEN '6-10'
                WHEN transaction_hour <= 17 THEN '11-17' ELSE '18-22' END AS time_slot
    FROM (
        SELECT is_update, line_no, transaction_id, customer_id, payment_method, product_category, ip_address,
               shipping_address,
               try_cast(regexp_extract(
                   COLUMNS(['quantity', 'customer_age', 'is_fraudulent', 'account_age_days', 'transaction_hour']),
                   '^([+-]?\d+)(\.\d*)?$', 1) AS INTEGER),
               try_cast(regexp_extract(transaction_amount, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)
                   AS number,
               try_cast(regexp_extract(transaction_date, '^(\d{4}-\d\d?-\d\d?)([ T]|$)', 1) AS DATE) AS payment_day,
               try_cast(regexp_extract(transaction_date, '^\d{4}-\d\d?-\d\d?([ T]([01]\d|2[0-3])(:[0-5]\d){2}|$)')
                   AS TIMESTAMP) AS transaction_date
        FROM payment_text
    )
),
typed_payments AS (
    SELECT * FROM payments_and_updates WHERE NOT is_update
),
order_line_text AS (
    SELECT line_no, nullif(COLUMNS(* EXCLUDE (line_no)), '') FROM order_lines
),
typed_order_lines AS (
    SELECT * EXCLUDE (quantity, list_price, unit_price),
           CASE WHEN isfinite(COLUMNS(['quantity', 'list_price', 'unit_price']))
                THEN COLUMNS(['quantity', 'list_price', 'unit_price']) END,
           units * try_cast(unit_price::VARCHAR AS DECIMAL(28, 8)) AS exact_revenue
    FROM (
        SELECT *,
               try_cast(regexp_extract(sale_ord_tm, '^(\d{4}-\d\d?-\d\d?)([ T]|$)', 1) AS DATE) AS order_day,
               try_cast(regexp_extract(sale_qtty, '^([+-]?\d+)(\.\d*)?$', 1) AS INTEGER) AS units,
               [try_cast(regexp_extract(text, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)
                FOR text IN [sale_qtty, before_prefr_unit_price, after_prefr_unit_price]] AS numbers,
               numbers[1] AS quantity,
               numbers[2] AS list_price,
               numbers[3] AS unit_price,
               min(line_no) OVER () = min(line_no) OVER (
                   PARTITION BY sale_ord_id, sale_ord_tm, item_sku_id, item_name, brandname, sale_qtty,
                       before_prefr_unit_price, after_prefr_unit_price, user_site_city_id, user_site_province_id
               ) AS is_first_row_copy
        FROM order_line_text
    )
),
typed_cities AS (
    SELECT *,
           min(line_no) OVER () = min(line_no) OVER (
               PARTITION BY dim_city_id, dim_city_name, dim_province_id, dim_province_name, city_level
           ) AS is_first_row_copy
    FROM (SELECT line_no, nullif(COLUMNS(* EXCLUDE (line_no)), '') FROM cities)
),
first_city_rows AS (
    SELECT DISTINCT ON (dim_city_id) * FROM typed_cities ORDER BY line_no
),
province_names AS (
    SELECT DISTINCT ON (dim_province_id) dim_province_id AS user_site_province_id, dim_province_name AS province
    FROM typed_cities
    WHERE dim_province_name IS NOT NULL
    ORDER BY line_no
),
buyer_scores AS (
    SELECT user_id,
           (DATE '2019-12-01' - max(event_day))::INTEGER AS R,
           count(*) FILTER (is_purchase) AS F,
           round(sum(exact_price) FILTER (is_purchase), 2) AS M,
           100 - R + F + M AS t,
           CASE WHEN t > 300 THEN 7 WHEN t > 220 THEN 6 WHEN t > 190 THEN 5 WHEN t > 160 THEN 4
                WHEN t > 130 THEN 3 WHEN t > 100 THEN 2 WHEN t > 1 THEN 1 ELSE 0 END AS tier,
           ['一般用户', '一般挽留用户', '一般发展用户', '一般价值用户', '重要挽留用户', '重要发展用户', '重要价值用户'][tier]
               AS tier_label
    FROM typed_actions
    WHERE user_id IS NOT NULL
    GROUP BY user_id
    HAVING F > 0
)
