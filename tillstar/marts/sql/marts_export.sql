WITH groups AS (
    SELECT count(DISTINCT (year(sale_date), month(sale_date))) AS months,
           count(DISTINCT row(year(sale_date))) AS years,
           count(DISTINCT row(product_id)) AS products,
           count(DISTINCT row(product_category)) AS categories,
           count(DISTINCT row(customer_id)) AS customers,
           count(DISTINCT row(customer_country)) AS customer_countries,
           count(DISTINCT row(store_id)) AS stores,
           count(DISTINCT (store_country, store_city)) AS cities,
           count(DISTINCT row(supplier_id)) AS suppliers,
           count(DISTINCT row(supplier_country)) AS supplier_countries
    FROM fact_sales
    LEFT JOIN dim_product USING (product_id)
    LEFT JOIN dim_customer USING (customer_id)
    LEFT JOIN dim_store USING (store_id)
    LEFT JOIN dim_supplier USING (supplier_id)
), sizes AS (
    SELECT months AS time_monthly, years AS time_yearly, months AS time_revenue_comp, months AS time_avg_order,
           least(products, 10) AS products_top10, categories AS revenue_by_category,
           (SELECT count(*) FROM dim_product) AS product_rating_stats,
           least(products, 10) AS products_best, least(products, 10) AS products_worst,
           least(products, 20) AS products_most_reviewed, 1::BIGINT AS rating_sales_corr,
           least(customers, 10) AS customers_top10, customer_countries AS customers_by_country,
           customers AS customer_avg_check,
           least(stores, 5) AS stores_top5, cities AS stores_geo, stores AS stores_avg_check,
           least(suppliers, 5) AS suppliers_top5, suppliers AS suppliers_avg_price,
           supplier_countries AS suppliers_by_country
    FROM groups
)
SELECT mart, row_count FROM sizes UNPIVOT (row_count FOR mart IN (COLUMNS(*)))
