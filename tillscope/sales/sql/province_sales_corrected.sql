WITH provinces AS (
    SELECT province,
           count(*) AS line_count,
           coalesce(sum(units), 0)::BIGINT AS units,
           coalesce(round(sum(exact_revenue), 2), 0)::DOUBLE AS revenue
    FROM typed_order_lines
    LEFT JOIN province_names USING (user_site_province_id)
    GROUP BY province
)
SELECT *,
       units / nullif(sum(units) OVER (), 0) AS unit_share,
       CASE WHEN province IS NOT NULL THEN (
           SELECT 1 + count(*) FROM provinces AS better WHERE better.province IS NOT NULL AND better.units > provinces.units
       ) END::INTEGER AS province_rank
FROM provinces
