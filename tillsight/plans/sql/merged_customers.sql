SELECT * FROM (
  WITH RECURSIVE links AS (
    SELECT nullif(trim(vip_no), '') AS a, nullif(trim(vip_main_no), '') AS b FROM card_alias
  ),
  both_ways AS (SELECT a, b FROM links WHERE a <> b UNION SELECT b, a FROM links WHERE a <> b),
  names AS (
    SELECT a AS id FROM links WHERE a IS NOT NULL UNION SELECT b FROM links WHERE b IS NOT NULL
    UNION SELECT vip_no FROM clean_sales_lines WHERE vip_no <> ''
  ),
  reached AS (
    SELECT id, id AS other FROM names
    UNION SELECT r.id, l.b FROM reached r JOIN both_ways l ON l.a = r.other
  ),
  numbers AS (SELECT id, min(other) AS customer_no FROM reached GROUP BY id),
  cards AS (
    SELECT vip_no, count(*) AS n, sum(net_amt_hkd) AS amt, min(order_date) AS d FROM clean_sales_lines GROUP BY vip_no
  )
  SELECT customer_no, count(*) AS identifiers, CAST(coalesce(sum(n), 0) AS BIGINT) AS lines,
         CAST(sum(amt) AS DECIMAL(20,0)) AS amount, min(d) AS first_day
  FROM numbers LEFT JOIN cards ON vip_no = id GROUP BY customer_no)
