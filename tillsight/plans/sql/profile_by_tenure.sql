SELECT tenure_bucket, customer_tag, count(*) AS customers FROM (
  SELECT c.vip_main_no, c.customer_tag,
         max(CASE WHEN t IS NULL THEN '8+' WHEN t <= 1 THEN '0-1' WHEN t <= 3 THEN '1-3' WHEN t <= 7 THEN '3-7' ELSE '8+' END) AS tenure_bucket
  FROM (SELECT DISTINCT vip_main_no, customer_tag FROM window_sales) c
  LEFT JOIN (SELECT vip_main_no, round(date_diff('day', first_pur_cm, DATE '$as_of') / 365.0, 0) AS t FROM first_purchase) f
    ON c.vip_main_no = f.vip_main_no
  GROUP BY c.vip_main_no, c.customer_tag)
GROUP BY tenure_bucket, customer_tag
