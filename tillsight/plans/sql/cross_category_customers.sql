SELECT a.customer_tag, a.cat AS cat_x, b.cat AS cat_y, count(DISTINCT a.vip_main_no) AS customers
FROM (SELECT DISTINCT customer_tag, vip_main_no, maincat_clean AS cat FROM cross_lines WHERE maincat_clean IS NOT NULL) a
JOIN (SELECT DISTINCT customer_tag, vip_main_no, maincat_clean AS cat FROM cross_lines WHERE maincat_clean IS NOT NULL) b
  ON a.customer_tag = b.customer_tag AND a.vip_main_no = b.vip_main_no
GROUP BY 1, 2, 3
UNION ALL
SELECT customer_tag, maincat_clean, 'All', count(DISTINCT vip_main_no) FROM cross_lines WHERE maincat_clean IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT customer_tag, 'All', maincat_clean, count(DISTINCT vip_main_no) FROM cross_lines WHERE maincat_clean IS NOT NULL GROUP BY 1, 3
UNION ALL
SELECT customer_tag, 'All', 'All', count(DISTINCT vip_main_no) FROM cross_lines WHERE maincat_clean IS NOT NULL GROUP BY 1
