SELECT vip_main_no, list_sort(list(maincat_desc)) AS categories FROM feature_sales_full GROUP BY vip_main_no
