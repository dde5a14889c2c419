WITH sold AS (
    SELECT province, brandname, sum(units)::BIGINT AS units
    FROM typed_order_lines
    JOIN province_names USING (user_site_province_id)
    WHERE brandname IS NOT NULL AND units IS NOT NULL
    GROUP BY province, brandname
)
SELECT province,
       (row_number() OVER (PARTITION BY province ORDER BY units DESC, brandname))::INTEGER AS brand_rank,
       brandname, units,
       units / nullif(sum(units) OVER (PARTITION BY province), 0) AS local_share,
       sum(units) OVER (PARTITION BY brandname) / nullif(sum(units) OVER (), 0) AS national_share
FROM sold
QUALIFY brand_rank <= 5
