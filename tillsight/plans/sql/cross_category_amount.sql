SELECT l1.customer_tag, l1.maincat_clean AS cat_x, l2.maincat_clean AS cat_y,
       CAST(sum(l1.net_amt_hkd + l2.net_amt_hkd) AS DECIMAL(30,0)) AS amount
FROM cross_lines l1 JOIN cross_lines l2 ON l1.customer_tag = l2.customer_tag AND l1.vip_main_no = l2.vip_main_no
WHERE l1.maincat_clean IS NOT NULL AND l2.maincat_clean IS NOT NULL
GROUP BY 1, 2, 3
UNION ALL
SELECT l1.customer_tag, l1.maincat_clean, 'All', CAST(sum(l1.net_amt_hkd + l2.net_amt_hkd) AS DECIMAL(30,0))
FROM cross_lines l1 JOIN cross_lines l2 ON l1.customer_tag = l2.customer_tag AND l1.vip_main_no = l2.vip_main_no
WHERE l1.maincat_clean IS NOT NULL AND l2.maincat_clean IS NOT NULL
GROUP BY 1, 2
UNION ALL
SELECT l1.customer_tag, 'All', l2.maincat_clean, CAST(sum(l1.net_amt_hkd + l2.net_amt_hkd) AS DECIMAL(30,0))
FROM cross_lines l1 JOIN cross_lines l2 ON l1.customer_tag = l2.customer_tag AND l1.vip_main_no = l2.vip_main_no
WHERE l1.maincat_clean IS NOT NULL AND l2.maincat_clean IS NOT NULL
GROUP BY 1, 3
UNION ALL
SELECT l1.customer_tag, 'All', 'All', CAST(sum(l1.net_amt_hkd + l2.net_amt_hkd) AS DECIMAL(30,0))
FROM cross_lines l1 JOIN cross_lines l2 ON l1.customer_tag = l2.customer_tag AND l1.vip_main_no = l2.vip_main_no
WHERE l1.maincat_clean IS NOT NULL AND l2.maincat_clean IS NOT NULL
GROUP BY 1
