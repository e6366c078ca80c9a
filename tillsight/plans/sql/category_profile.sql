SELECT level, category, customer_tag, CAST(sum(net_amt_hkd) AS DECIMAL(20,0)) AS amount,
       CAST(sum(sold_qty) AS BIGINT) AS qty, count(DISTINCT vip_main_no) AS customers
FROM (
  SELECT *, 'main' AS level, CASE WHEN maincat_clean IS NULL OR maincat_clean = 'N/A' THEN 'Unknown' ELSE maincat_clean END AS category FROM window_sales
  UNION ALL
  SELECT *, 'sub', CASE WHEN subcat_clean IS NULL OR subcat_clean = 'N/A' THEN 'Unknown' ELSE subcat_clean END FROM window_sales
  UNION ALL
  SELECT *, 'main_sub', CASE WHEN main_sub IS NULL OR main_sub = 'N/A' THEN 'Unknown' ELSE main_sub END FROM window_sales)
GROUP BY level, category, customer_tag
