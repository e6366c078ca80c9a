SELECT visits, customer_tag, count(*) AS customers FROM (
  SELECT vip_main_no, customer_tag, count(DISTINCT (order_date, shop_code)) AS visits
  FROM window_sales
  WHERE vip_main_no IS NOT NULL AND order_date IS NOT NULL AND shop_code IS NOT NULL
  GROUP BY vip_main_no, customer_tag)
GROUP BY visits, customer_tag
