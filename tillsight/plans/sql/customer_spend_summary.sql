SELECT vip_main_no, customer_tag, count(DISTINCT sales_main_key) AS invoices,
       count(DISTINCT (order_date, shop_code)) FILTER (WHERE order_date IS NOT NULL AND shop_code IS NOT NULL) AS visits,
       CAST(sum(sold_qty) AS BIGINT) AS qty, CAST(sum(net_amt_hkd) AS DECIMAL(20,0)) AS amount,
       min(order_date) AS first_day, max(order_date) AS last_day
FROM labelled_sales_full WHERE order_date BETWEEN DATE '$start' AND DATE '$end'
GROUP BY vip_main_no, customer_tag
