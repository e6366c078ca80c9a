SELECT sex, customer_tag, count(*) AS customers FROM (
  SELECT vip_main_no, customer_tag,
         min(CASE WHEN customer_sex IS NULL OR customer_sex IN ('', 'C') THEN 'C' ELSE customer_sex END) AS sex
  FROM window_sales GROUP BY vip_main_no, customer_tag)
GROUP BY sex, customer_tag
