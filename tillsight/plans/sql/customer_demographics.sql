SELECT vip_main_no, tenure_bucket,
       min(CASE WHEN customer_sex IS NULL OR customer_sex IN ('', 'C') THEN 'C' ELSE customer_sex END) AS sex,
       min(CASE WHEN cust_nat_cat IN ('Hong Kong', 'Mainland China', 'Macau') THEN cust_nat_cat ELSE 'Others' END) AS nationality,
       max(CASE customer_age_group WHEN '01' THEN '< 25' WHEN '02' THEN '26 - 30' WHEN '03' THEN '31 - 35'
           WHEN '04' THEN '36 - 40' WHEN '05' THEN '41 - 50' WHEN '06' THEN '> 51' END) AS age
FROM (
  SELECT f.*, CASE WHEN t IS NULL THEN '8+' WHEN t <= 1 THEN '0-1' WHEN t <= 3 THEN '1-3' WHEN t <= 7 THEN '3-7' ELSE '8+' END AS tenure_bucket
  FROM feature_sales_full f
  LEFT JOIN (SELECT vip_main_no, round(date_diff('day', first_pur_cm, DATE '$as_of') / 365.0, 0) AS t FROM first_purchase) fp
    ON f.vip_main_no = fp.vip_main_no)
GROUP BY vip_main_no, tenure_bucket
