SELECT CASE WHEN shop_desc IS NULL OR shop_desc = 'N/A' THEN 'Unknown' ELSE shop_desc END AS store,
       customer_tag, count(DISTINCT vip_main_no) AS customers, CAST(sum(net_amt_hkd) AS DECIMAL(20,0)) AS amount
FROM window_sales GROUP BY 1, customer_tag
