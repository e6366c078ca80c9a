, places AS (
  SELECT DISTINCT year(order_date) * 12 + month(order_date) - 1 AS m, customer_tag, vip_main_no,
         unnest(['all', 'main', 'store']) AS level,
         unnest(['All', CASE WHEN maincat_clean = 'N/A' THEN 'Unknown' ELSE coalesce(maincat_clean, 'Unknown') END,
                 CASE WHEN shop_desc = 'N/A' THEN 'Unknown' ELSE coalesce(shop_desc, 'Unknown') END]) AS category
  FROM window_sales
),
active AS (
  SELECT DISTINCT w, level, category, customer_tag, vip_main_no
  FROM places JOIN range(2022 * 12 - 1, 2024 * 12 + 12) t(w) ON m BETWEEN w - 11 AND w
),
compared AS (
  SELECT coalesce(a.w, b.w + 1) AS w, coalesce(a.level, b.level) AS level, coalesce(a.category, b.category) AS category,
         coalesce(a.customer_tag, b.customer_tag) AS customer_tag, a.w IS NOT NULL AS is_active, b.w IS NOT NULL AS was_active
  FROM active a FULL JOIN active b ON a.w = b.w + 1 AND a.level = b.level AND a.category = b.category
       AND a.customer_tag = b.customer_tag AND a.vip_main_no = b.vip_main_no
)
SELECT strftime(make_date(w // 12, w % 12 + 1, 1), '%Y%m') AS year_month, level, category, customer_tag,
       count(*) FILTER (is_active) AS customers, count(*) FILTER (is_active AND NOT was_active) AS gained,
       count(*) FILTER (was_active AND NOT is_active) AS lost
FROM compared WHERE w BETWEEN 2022 * 12 AND 2024 * 12 + 11 GROUP BY ALL
