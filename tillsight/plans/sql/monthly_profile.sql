SELECT strftime(order_date, '%Y%m') AS year_month, customer_tag,
       count(DISTINCT vip_main_no) AS customers, CAST(sum(net_amt_hkd) AS DECIMAL(20,0)) AS amount
FROM labelled_sales_full WHERE customer_tag IS NOT NULL GROUP BY 1, customer_tag
