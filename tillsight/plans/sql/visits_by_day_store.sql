SELECT order_date, shop_code, customer_tag, count(DISTINCT vip_main_no) AS visits
FROM window_sales
WHERE vip_main_no IS NOT NULL AND order_date IS NOT NULL AND shop_code IS NOT NULL
GROUP BY order_date, shop_code, customer_tag
