SELECT age_range, customer_tag, count(*) AS customers FROM (
  SELECT vip_main_no, customer_tag,
         max(CASE customer_age_group WHEN '01' THEN '< 25' WHEN '02' THEN '26 - 30' WHEN '03' THEN '31 - 35'
             WHEN '04' THEN '36 - 40' WHEN '05' THEN '41 - 50' WHEN '06' THEN '> 51' END) AS age_range
  FROM window_sales GROUP BY vip_main_no, customer_tag)
GROUP BY age_range, customer_tag
