SELECT vip_main_no, prod_brand, item_desc, maincat_desc, item_subcat_desc, sold_qty, net_amt_hkd, order_date
FROM feature_sales_full
