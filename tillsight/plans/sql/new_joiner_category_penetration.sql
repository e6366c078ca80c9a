SELECT level, category, customer_tag, count(DISTINCT vip_main_no) AS customers FROM (
  SELECT 'main' AS level, CASE WHEN maincat_clean IS NULL OR maincat_clean = 'N/A' THEN 'Unknown' ELSE maincat_clean END AS category, customer_tag, vip_main_no FROM nj_sales
  UNION ALL
  SELECT 'main_sub', CASE WHEN main_sub IS NULL OR main_sub = 'N/A' THEN 'Unknown' ELSE main_sub END, customer_tag, vip_main_no FROM nj_sales
  UNION ALL
  SELECT 'item', CASE WHEN item_desc IS NULL OR item_desc = 'N/A' THEN 'Unknown' ELSE item_desc END, customer_tag, vip_main_no FROM nj_sales)
GROUP BY level, category, customer_tag
