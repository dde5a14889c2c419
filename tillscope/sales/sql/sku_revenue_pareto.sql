WITH articles AS (
    SELECT item_sku_id, round(sum(exact_revenue), 2) AS total
    FROM typed_order_lines
    WHERE item_sku_id IS NOT NULL
    GROUP BY item_sku_id
    HAVING total > 0
)
SELECT item_sku_id,
       total::DOUBLE AS revenue,
       row_number() OVER best_first AS revenue_rank,
       total::DOUBLE / (sum(total) OVER ())::DOUBLE AS share,
       (sum(total) OVER best_first)::DOUBLE / (sum(total) OVER ())::DOUBLE AS cumulative_share
FROM articles
WINDOW best_first AS (ORDER BY total DESC, item_sku_id)
