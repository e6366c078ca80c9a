SELECT visits, customer_tag, count(*) AS customers FROM nj_visits GROUP BY visits, customer_tag
