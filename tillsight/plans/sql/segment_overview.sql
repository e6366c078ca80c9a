SELECT l.customer_tag, coalesce(a.customers, 0) AS customers, coalesce(a.invoices, 0) AS invoices,
       a.qty, a.amount
FROM (VALUES ('Average Fashion Connoisseur'), ('Prime Connoisseur'), ('Menswear Specialist'),
             ('Outerwear Fashionista'), ('Bottoms and Dresses Diva')) l(customer_tag)
LEFT JOIN (
  SELECT customer_tag, count(DISTINCT vip_main_no) AS customers, count(DISTINCT invoice_no) AS invoices,
         CAST(sum(sold_qty) AS BIGINT) AS qty, CAST(sum(net_amt_hkd) AS DECIMAL(20,0)) AS amount
  FROM window_sales GROUP BY customer_tag) a ON a.customer_tag = l.customer_tag
