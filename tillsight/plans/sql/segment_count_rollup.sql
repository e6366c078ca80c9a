SELECT persona_code, false AS is_total, count(*) AS lines, count(DISTINCT vip_main_no) AS customers
FROM labelled_sales_full GROUP BY persona_code
UNION ALL
SELECT NULL, true, count(*), count(DISTINCT vip_main_no) FROM labelled_sales_full
