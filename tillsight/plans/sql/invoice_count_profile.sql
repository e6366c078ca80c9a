SELECT maincat_clean AS category, customer_tag, count(DISTINCT sales_main_key) AS invoices
FROM window_sales GROUP BY maincat_clean, customer_tag
UNION ALL
SELECT NULL, customer_tag, count(DISTINCT sales_main_key) FROM window_sales GROUP BY customer_tag
