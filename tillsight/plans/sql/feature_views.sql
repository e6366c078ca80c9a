-- Reference definitions (DuckDB) of tagging and feature tables, as named subqueries.
feature_sales_full AS (
  SELECT * FROM sales_mart
  WHERE vip_main_no IS NOT NULL AND vip_main_no <> ''
    AND prod_brand IS NOT NULL AND prod_brand NOT IN ('JBZZZ', 'ZZ')
    AND item_subcat_desc IS NOT NULL AND item_subcat_desc NOT IN ('ZZZ', 'Dummy', 'dummy', 'GIFT', 'gift')
    AND maincat_desc IS NOT NULL AND maincat_desc NOT IN ('ZZZ', 'Dummy', 'dummy', 'GIFT')
),
tag_dictionary AS (
  SELECT tag_set, tag, keyword, pos, min(pos) OVER (PARTITION BY tag_set, tag) AS tag_pos
  FROM (SELECT DISTINCT tag_set, tag, keyword, pos FROM tag_keywords)
),
mart_items AS (
  SELECT DISTINCT item_desc, maincat_desc, item_subcat_desc FROM sales_mart
),
item_style_tags AS (
  SELECT i.*, coalesce((
    SELECT list(upper(k.tag) ORDER BY k.tag_pos, k.tag, k.pos, k.keyword) FROM tag_dictionary k
    WHERE k.tag_set = 'style' AND contains(lower(coalesce(i.item_desc, '')), k.keyword)), []) AS style_tags
  FROM mart_items i
),
item_tags AS (
  SELECT s.item_desc, s.maincat_desc, s.item_subcat_desc,
         list_concat(s.style_tags, coalesce((
           SELECT list(t ORDER BY mp) FROM (
             SELECT upper(k.tag) AS t, min(k.tag_pos * 1000000 + k.pos) AS mp FROM tag_dictionary k
             WHERE k.tag_set = 'category' AND contains(lower(coalesce(s.maincat_desc, '')), k.keyword)
             GROUP BY upper(k.tag))
           WHERE NOT list_contains(s.style_tags, t)), [])) AS tags
  FROM item_style_tags s
),
category_tags AS (
  SELECT i.*, coalesce((
    SELECT list(upper(k.tag) ORDER BY k.tag_pos, k.tag, k.pos, k.keyword) FROM tag_dictionary k
    WHERE k.tag_set = 'category' AND contains(lower(coalesce(i.maincat_desc, '')), k.keyword)), []) AS tags
  FROM mart_items i
),
category_qty_features AS (
  SELECT vip_main_no, family, family || '_' || value || '_qty' AS feature, CAST(sum(sold_qty) AS BIGINT) AS qty
  FROM (
    SELECT vip_main_no, sold_qty, 'subcat' AS family, item_subcat_desc AS value FROM feature_sales_full
    UNION ALL SELECT vip_main_no, sold_qty, 'maincat', maincat_desc FROM feature_sales_full
    UNION ALL SELECT vip_main_no, sold_qty, 'brand', prod_brand FROM feature_sales_full)
  WHERE value IS NOT NULL AND trim(value) <> ''
  GROUP BY vip_main_no, family, value
),
tag_qty_features AS (
  SELECT vip_main_no, 'tag' AS family, 'tag_' || tag || '_qty' AS feature, CAST(sum(sold_qty) AS BIGINT) AS qty
  FROM (SELECT f.vip_main_no, f.sold_qty, unnest(t.tags) AS tag
        FROM feature_sales_full f JOIN item_tags t ON f.item_desc = t.item_desc)
  GROUP BY vip_main_no, tag
),
all_features AS (
  SELECT * FROM category_qty_features UNION ALL SELECT * FROM tag_qty_features
),
matrix_customers AS (
  SELECT vip_main_no FROM category_qty_features WHERE family IN ('subcat', 'maincat', 'brand')
  GROUP BY vip_main_no HAVING count(DISTINCT family) = 3
),
feature_matrix AS (
  SELECT c.vip_main_no, n.feature, coalesce(f.qty, 0) AS qty
  FROM matrix_customers c
  CROSS JOIN (SELECT DISTINCT feature FROM all_features) n
  LEFT JOIN all_features f ON f.vip_main_no = c.vip_main_no AND f.feature = n.feature
),
sparse_feature_filter AS (
  SELECT feature, zero_share, zero_share < 0.85 AS kept FROM (
    SELECT feature, 1.0 - count(*) FILTER (WHERE qty <> 0) / (SELECT count(*) FROM matrix_customers) AS zero_share
    FROM feature_matrix GROUP BY feature)
),
kept_matrix AS (
  SELECT m.* FROM feature_matrix m JOIN sparse_feature_filter s USING (feature) WHERE s.kept
),
feature_stats AS (
  SELECT feature, avg(CAST(qty AS DOUBLE)) AS mean, stddev_pop(CAST(qty AS DOUBLE)) AS std
  FROM kept_matrix GROUP BY feature
),
feature_standardise AS (
  SELECT m.vip_main_no, m.feature,
         CASE WHEN s.std > 0 THEN (CAST(m.qty AS DOUBLE) - s.mean) / s.std ELSE 0.0 END AS value
  FROM kept_matrix m JOIN feature_stats s USING (feature)
),
nj_flags AS (
  SELECT vip_main_no, first_pur_cm,
         CASE WHEN first_pur_cm >= DATE '$cutoff' THEN 1 ELSE 0 END AS new_joiner_flag
  FROM first_purchase
),
labelled_no_staff AS (
  SELECT * FROM labelled_sales_full WHERE sales_staff_flag IS NULL OR sales_staff_flag <> 'Y'
),
nj_sales AS (
  SELECT * FROM labelled_no_staff
  WHERE vip_main_no IN (SELECT vip_main_no FROM nj_flags WHERE new_joiner_flag = 1)
),
nj_window AS (
  SELECT * FROM nj_sales WHERE order_date BETWEEN DATE '$start' AND DATE '$end'
),
nj_visits AS (
  SELECT vip_main_no, customer_tag, count(DISTINCT (order_date, shop_code)) AS visits
  FROM nj_window
  WHERE vip_main_no IS NOT NULL AND order_date IS NOT NULL AND shop_code IS NOT NULL
  GROUP BY vip_main_no, customer_tag
),
cross_lines AS (
  SELECT row_number() OVER () AS line_id, customer_tag, vip_main_no, maincat_clean, main_sub, net_amt_hkd
  FROM window_sales
),
tagged_window AS (
  SELECT w.customer_tag, w.vip_main_no, unnest(t.tags) AS tag
  FROM window_sales w JOIN category_tags t ON w.item_desc = t.item_desc
)
