SELECT item_desc, customer_tag, CAST(sum(net_amt_hkd) AS DECIMAL(20,0)) AS amount,
       CAST(sum(sold_qty) AS BIGINT) AS qty, count(DISTINCT vip_main_no) AS customers
FROM labelled_sales_full
WHERE customer_tag IS NOT NULL
  AND item_desc IN (SELECT item_desc FROM latest_sku_version WHERE brand_code = '$brand')
GROUP BY item_desc, customer_tag
