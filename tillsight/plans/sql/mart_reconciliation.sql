, numbered AS (
  SELECT c.*, row_number() OVER (PARTITION BY c) AS nth
  FROM (SELECT trim(region_key) AS region_key, trim(vip_no) AS vip_no, trim(shop_code) AS shop_code,
    trim(invoice_no) AS invoice_no, trim(item_code) AS item_code, try_cast(trim(sales_date) AS DATE) AS order_date,
    try_cast(trim(sold_qty) AS INTEGER) AS sold_qty, try_cast(trim(net_amt_hkd) AS DECIMAL(10,0)) AS net_amt_hkd,
    try_cast(trim(net_amt) AS DECIMAL(10,0)) AS net_amt, try_cast(trim(item_list_price) AS DECIMAL(10,0)) AS item_list_price,
    trim(shop_brand) AS shop_brand, trim(prod_brand) AS prod_brand, trim(sale_lady_id) AS sale_lady_id,
    trim(cashier_id) AS cashier_id, trim(customer_nat) AS customer_nat, trim(cust_nat_cat) AS cust_nat_cat,
    trim(customer_sex) AS customer_sex, trim(customer_age_group) AS customer_age_group, trim(void_flag) AS void_flag,
    trim(valid_tx_flag) AS valid_tx_flag, trim(sales_staff_flag) AS sales_staff_flag, trim(sales_type) AS sales_type,
    trim(shop_code) || '-' || trim(invoice_no) AS sales_main_key FROM pos_lines) c
),
judged AS (
  SELECT CASE WHEN nth > 1 THEN 'repeat' WHEN n.sales_main_key IS NULL THEN 'no_invoice'
    WHEN coalesce(t.total, 0) = 0 THEN 'net_zero'
    WHEN order_date IS NULL OR order_date NOT BETWEEN DATE '$start' AND DATE '$end' THEN 'out_of_window'
    WHEN shop_brand IS DISTINCT FROM '$brand' THEN 'other_brand'
    WHEN region_key IS DISTINCT FROM '$region' THEN 'other_region'
    WHEN valid_tx_flag IS DISTINCT FROM '1' THEN 'not_valid' WHEN void_flag IS NOT NULL THEN 'void'
    ELSE 'in_mart' END AS outcome, sold_qty, net_amt_hkd
  FROM numbered n LEFT JOIN full_invoice_totals t ON n.sales_main_key = t.sales_main_key
)
SELECT o.outcome, count(j.outcome) AS lines, coalesce(sum(j.sold_qty), 0) AS qty, coalesce(sum(j.net_amt_hkd), 0) AS amount
FROM unnest(['repeat', 'no_invoice', 'net_zero', 'out_of_window', 'other_brand', 'other_region', 'not_valid', 'void',
             'in_mart']) AS o(outcome)
LEFT JOIN judged j ON j.outcome = o.outcome GROUP BY o.outcome
