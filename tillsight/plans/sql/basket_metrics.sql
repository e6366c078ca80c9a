SELECT m.category, m.customer_tag,
       CASE WHEN sum(m.amount) OVER (PARTITION BY m.customer_tag) <> 0
            THEN 100.0 * CAST(m.amount AS DOUBLE) / CAST(sum(m.amount) OVER (PARTITION BY m.customer_tag) AS DOUBLE) END AS share_pct,
       CASE WHEN m.qty <> 0 THEN CAST(m.amount AS DOUBLE) / m.qty END AS avg_item_value,
       CASE WHEN o.customers <> 0 THEN 100.0 * m.customers / o.customers END AS penetration_pct,
       CASE WHEN m.customers <> 0 THEN CAST(m.amount AS DOUBLE) / m.customers END AS spend_per_member
FROM main_category_measures m
LEFT JOIN (SELECT customer_tag, count(DISTINCT vip_main_no) AS customers FROM window_sales GROUP BY customer_tag) o
  ON o.customer_tag = m.customer_tag
