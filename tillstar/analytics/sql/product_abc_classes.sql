WITH earners AS (
    SELECT product_id, round(sum(sale_total_price) * 100)::BIGINT AS cents
    FROM fact_sales JOIN dim_product USING (product_id)
    GROUP BY product_id
    HAVING cents > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(cents) OVER best_first AS so_far, sum(cents) OVER () AS overall
    FROM earners
    WINDOW best_first AS (ORDER BY cents DESC, product_id)
)
SELECT product_id, cents / 100 AS total_revenue, place, so_far / overall AS cumulative_share,
       CASE WHEN (so_far - cents) * 100 < overall * 80 THEN 'A'
            WHEN (so_far - cents) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
