-- Reference definitions (DuckDB) of the data-mart chain, as named subqueries.
-- Parameters: $start, $end (inclusive dates), $brand, $region.
clean_sales_lines AS (
  SELECT DISTINCT
    trim(region_key) AS region_key, trim(vip_no) AS vip_no, trim(shop_code) AS shop_code,
    trim(invoice_no) AS invoice_no, trim(item_code) AS item_code,
    try_cast(trim(sales_date) AS DATE) AS order_date,
    try_cast(trim(sold_qty) AS INTEGER) AS sold_qty,
    try_cast(trim(net_amt_hkd) AS DECIMAL(10,0)) AS net_amt_hkd,
    try_cast(trim(net_amt) AS DECIMAL(10,0)) AS net_amt,
    try_cast(trim(item_list_price) AS DECIMAL(10,0)) AS item_list_price,
    trim(shop_brand) AS shop_brand, trim(prod_brand) AS prod_brand,
    trim(sale_lady_id) AS sale_lady_id, trim(cashier_id) AS cashier_id,
    trim(customer_nat) AS customer_nat, trim(cust_nat_cat) AS cust_nat_cat,
    trim(customer_sex) AS customer_sex, trim(customer_age_group) AS customer_age_group,
    trim(void_flag) AS void_flag, trim(valid_tx_flag) AS valid_tx_flag,
    trim(sales_staff_flag) AS sales_staff_flag, trim(sales_type) AS sales_type,
    trim(shop_code) || '-' || trim(invoice_no) AS sales_main_key
  FROM pos_lines
),
card_alias_pairs AS (
  SELECT DISTINCT trim(vip_no) AS vip_no, trim(vip_main_no) AS vip_main_no
  FROM card_alias WHERE vip_main_no IS NOT NULL
),
resolved_lines AS (
  SELECT DISTINCT c.*, coalesce(a.vip_main_no, c.vip_no) AS vip_main_no
  FROM clean_sales_lines c LEFT JOIN card_alias_pairs a ON c.vip_no = a.vip_no
),
resolve_customer_id AS (
  SELECT DISTINCT vip_no, vip_main_no, sales_main_key, item_code, order_date, sold_qty,
         net_amt_hkd, shop_brand, prod_brand, region_key
  FROM resolved_lines
),
invoice_totals AS (
  SELECT sales_main_key, sum(sold_qty) AS total
  FROM resolve_customer_id WHERE sales_main_key IS NOT NULL GROUP BY sales_main_key
),
net_zero_invoice_filter AS (
  SELECT r.* FROM resolve_customer_id r JOIN invoice_totals t USING (sales_main_key)
  WHERE t.total <> 0
),
sku_dated AS (
  SELECT DISTINCT item_code, item_desc, item_desc_c, item_cat, maincat_key, item_sub_cat,
         item_product_line, brand_code, retail_price_main, retail_price_alt,
         CAST(last_modified_date AS DATE) AS last_modified_date
  FROM sku_versions
),
sku_latest AS (
  SELECT * FROM (
    SELECT *, max(last_modified_date) OVER (PARTITION BY item_code) AS mx FROM sku_dated
    WHERE item_code IS NOT NULL AND last_modified_date IS NOT NULL)
  WHERE last_modified_date = mx
),
latest_sku_version AS (
  SELECT s.item_code, s.item_desc, s.item_desc_c, s.item_cat, s.maincat_key, s.item_sub_cat,
         s.item_product_line, s.brand_code, s.retail_price_main, s.retail_price_alt,
         s.last_modified_date, m.maincat_code, m.maincat_desc
  FROM sku_latest s
  LEFT JOIN (SELECT DISTINCT maincat_key, maincat_code, maincat_desc FROM main_categories) m
    ON s.maincat_key = m.maincat_key
),
latest_subcat_version AS (
  SELECT DISTINCT item_sub_cat, item_cat, item_brand_key, item_subcat_desc FROM (
    SELECT *, max(load_date) OVER (PARTITION BY item_brand_key, item_sub_cat) AS mx
    FROM subcat_versions
    WHERE item_brand_key IS NOT NULL AND item_sub_cat IS NOT NULL AND load_date IS NOT NULL)
  WHERE load_date = mx
),
latest_shop_version AS (
  SELECT DISTINCT shop_code, shop_desc, city_district FROM (
    SELECT *, CAST(modified_date AS DATE) AS d,
           max(CAST(modified_date AS DATE)) OVER (PARTITION BY shop_code) AS mx
    FROM shop_versions
    WHERE shop_brand = '$brand' AND shop_code IS NOT NULL AND modified_date IS NOT NULL)
  WHERE d = mx
),
full_invoice_totals AS (
  SELECT sales_main_key, sum(sold_qty) AS total
  FROM resolved_lines WHERE sales_main_key IS NOT NULL GROUP BY sales_main_key
),
kept_lines AS (
  SELECT l.* FROM resolved_lines l JOIN full_invoice_totals t USING (sales_main_key)
  WHERE t.total <> 0
),
sales_mart AS (
  SELECT DISTINCT l.vip_main_no, l.vip_no, l.sales_main_key, l.shop_code, l.invoice_no,
         l.item_code, l.order_date, l.sold_qty, l.net_amt_hkd, l.prod_brand, l.sales_staff_flag,
         k.item_desc, k.item_cat, k.item_sub_cat,
         replace(k.maincat_desc, '.', '_') AS maincat_desc,
         replace(sc.item_subcat_desc, '.', '_') AS item_subcat_desc,
         sh.shop_desc, l.customer_sex, l.cust_nat_cat, l.customer_age_group
  FROM kept_lines l
  LEFT JOIN latest_sku_version k ON k.item_code = l.item_code AND k.brand_code = l.prod_brand
  LEFT JOIN latest_subcat_version sc
    ON sc.item_brand_key = l.prod_brand AND sc.item_sub_cat = k.item_sub_cat AND sc.item_cat = k.item_cat
  LEFT JOIN latest_shop_version sh ON sh.shop_code = l.shop_code
  WHERE l.order_date BETWEEN DATE '$start' AND DATE '$end'
    AND l.shop_brand = '$brand' AND l.region_key = '$region'
    AND l.valid_tx_flag = '1' AND l.void_flag IS NULL
),
first_purchase AS (
  SELECT vip_main_no, min(order_date) AS first_pur_cm
  FROM resolved_lines WHERE shop_brand = '$brand' GROUP BY vip_main_no
),
segment_main AS (
  SELECT DISTINCT vip_main_no, persona AS m FROM persona_assign WHERE model_level = 'main'
),
segment_sub AS (
  SELECT DISTINCT vip_main_no, persona AS s FROM persona_assign WHERE model_level = 'sub'
),
segment_labels AS (
  SELECT vip_main_no, persona_code,
         CASE WHEN persona_code IN (0, 1, 2) THEN 'Average Fashion Connoisseur'
              WHEN persona_code = 3 THEN 'Prime Connoisseur'
              WHEN persona_code = 4 THEN 'Menswear Specialist'
              WHEN persona_code = 5 THEN 'Outerwear Fashionista'
              WHEN persona_code = 6 THEN 'Bottoms and Dresses Diva' END AS persona
  FROM (
    SELECT DISTINCT m.vip_main_no,
           CAST(CASE WHEN m.m = 2 AND s.s = 0 THEN 2 WHEN m.m = 2 AND s.s = 1 THEN 5
                     WHEN m.m = 2 AND s.s = 2 THEN 6 ELSE m.m END AS BIGINT) AS persona_code
    FROM segment_main m LEFT JOIN segment_sub s ON m.vip_main_no = s.vip_main_no)
),
labelled_all AS (
  SELECT * FROM (
    SELECT sm.*, 
           CASE WHEN maincat_desc = 'gift' THEN 'GIFT'
                WHEN maincat_desc IN ('ZZ', 'Dummy') THEN 'Unknown' ELSE maincat_desc END AS maincat_clean,
           CASE WHEN item_subcat_desc IN ('ZZZ', 'dummy', 'Dummy') THEN 'Unknown'
                WHEN item_subcat_desc = 'gift' THEN 'GIFT' ELSE item_subcat_desc END AS subcat_clean
    FROM sales_mart sm) x
  WHERE prod_brand = '$brand' AND maincat_clean IS NOT NULL AND maincat_clean NOT IN ('Unknown', 'GIFT')
),
labelled_sales_full AS (
  SELECT a.*, a.maincat_clean || ' - ' || a.subcat_clean AS main_sub,
         l.persona AS customer_tag, l.persona_code
  FROM labelled_all a JOIN segment_labels l ON a.vip_main_no = l.vip_main_no
),
labelled_sales AS (
  SELECT vip_main_no, sales_main_key, invoice_no, shop_code, shop_desc, order_date, item_desc,
         sold_qty, net_amt_hkd, maincat_clean, subcat_clean, main_sub, customer_tag
  FROM labelled_sales_full
),
window_sales AS (
  SELECT * FROM labelled_sales_full
  WHERE order_date BETWEEN DATE '$start' AND DATE '$end' AND customer_tag IS NOT NULL
),
main_category_measures AS (
  SELECT CASE WHEN maincat_clean IS NULL OR maincat_clean = 'N/A' THEN 'Unknown' ELSE maincat_clean END AS category,
         customer_tag, sum(net_amt_hkd) AS amount, sum(sold_qty) AS qty, count(DISTINCT vip_main_no) AS customers
  FROM window_sales GROUP BY 1, customer_tag
)
