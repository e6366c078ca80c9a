SELECT vip_main_no, sales_main_key, shop_code, order_date, item_desc, sold_qty, net_amt_hkd,
       maincat_clean, main_sub, customer_tag
FROM nj_sales
