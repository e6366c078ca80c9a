SELECT CASE WHEN maincat_clean IS NULL OR maincat_clean = 'N/A' THEN 'Unknown' ELSE maincat_clean END AS category,
       w.customer_tag, CAST(sum(net_amt_hkd) AS DECIMAL(20,0)) AS amount, CAST(sum(sold_qty) AS BIGINT) AS qty,
       count(DISTINCT w.vip_main_no) AS customers
FROM nj_window w
WHERE EXISTS (SELECT 1 FROM nj_visits v WHERE v.visits > 1 AND v.vip_main_no = w.vip_main_no
              AND v.customer_tag IS NOT DISTINCT FROM w.customer_tag)
GROUP BY 1, w.customer_tag
