SELECT coalesce(s.item_desc, 'Unknown') AS item_desc, s.customer_tag,
       count(DISTINCT s.vip_main_no) AS customers, CAST(sum(s.sold_qty) AS BIGINT) AS qty
FROM nj_sales s JOIN first_purchase f ON s.vip_main_no = f.vip_main_no AND s.order_date = f.first_pur_cm
GROUP BY 1, s.customer_tag
