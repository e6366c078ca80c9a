SELECT nationality, customer_tag, count(*) AS customers FROM (
  SELECT vip_main_no, customer_tag,
         min(CASE WHEN cust_nat_cat IN ('Hong Kong', 'Mainland China', 'Macau') THEN cust_nat_cat ELSE 'Others' END) AS nationality
  FROM window_sales GROUP BY vip_main_no, customer_tag)
GROUP BY nationality, customer_tag
