SELECT tag_set, coalesce(tag, 'Unknown') AS tag, customer_tag, CAST(sum(net_amt_hkd) AS DECIMAL(20,0)) AS amount,
       CAST(sum(sold_qty) AS BIGINT) AS qty, count(DISTINCT vip_main_no) AS customers
FROM (
  SELECT 'item' AS tag_set, w.customer_tag, w.vip_main_no, w.net_amt_hkd, w.sold_qty,
         unnest(CASE WHEN t.tags IS NULL OR len(t.tags) = 0 THEN [NULL] ELSE t.tags END) AS tag
  FROM window_sales w LEFT JOIN item_tags t ON w.item_desc = t.item_desc
  UNION ALL
  SELECT 'category', w.customer_tag, w.vip_main_no, w.net_amt_hkd, w.sold_qty,
         unnest(CASE WHEN t.tags IS NULL OR len(t.tags) = 0 THEN [NULL] ELSE t.tags END)
  FROM window_sales w LEFT JOIN category_tags t ON w.item_desc = t.item_desc)
GROUP BY tag_set, 2, customer_tag
