WITH tier_brands AS (
    SELECT tier, brand, count(*) AS purchases, count(DISTINCT user_id) AS buyers
    FROM typed_actions
    JOIN buyer_scores USING (user_id)
    WHERE is_purchase AND brand IS NOT NULL
    GROUP BY tier, brand
)
SELECT tier,
       (row_number() OVER (PARTITION BY tier ORDER BY purchases DESC, brand))::INTEGER AS brand_rank,
       brand, purchases, buyers,
       purchases / sum(purchases) OVER (PARTITION BY tier) AS share
FROM tier_brands
QUALIFY brand_rank <= 5
