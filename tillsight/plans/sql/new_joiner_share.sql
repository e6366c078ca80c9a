SELECT f.new_joiner_flag, c.customer_tag, count(DISTINCT c.vip_main_no) AS customers
FROM (SELECT DISTINCT vip_main_no, customer_tag FROM labelled_no_staff
      WHERE order_date BETWEEN DATE '$start' AND DATE '$end' AND customer_tag IS NOT NULL) c
JOIN nj_flags f ON c.vip_main_no = f.vip_main_no
GROUP BY f.new_joiner_flag, c.customer_tag
