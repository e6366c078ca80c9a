SELECT 'counts' AS report, CAST(NULL AS VARCHAR) AS category,
       CASE WHEN is_total THEN 'Total' ELSE CAST(persona_code AS VARCHAR) END AS customer_tag,
       lines, customers, CAST(NULL AS DOUBLE) AS share_pct
FROM (
  SELECT persona_code, false AS is_total, count(*) AS lines, count(DISTINCT vip_main_no) AS customers
  FROM labelled_sales_full GROUP BY persona_code
  UNION ALL
  SELECT NULL, true, count(*), count(DISTINCT vip_main_no) FROM labelled_sales_full)
UNION ALL
SELECT CASE level WHEN 'main' THEN 'sow_main' ELSE 'sow_sub' END, category, customer_tag, NULL, NULL,
       CASE WHEN total = 0 OR total IS NULL THEN NULL
            ELSE sign(amount) * sign(total) *
                 ((2 * abs(CAST(amount AS HUGEINT)) * 1000 + abs(CAST(total AS HUGEINT))) // (2 * abs(CAST(total AS HUGEINT)))) / 10.0
       END
FROM (
  SELECT level, category, customer_tag, amount, sum(amount) OVER (PARTITION BY level, customer_tag) AS total
  FROM (
    SELECT level, category, customer_tag, sum(net_amt_hkd) AS amount
    FROM (
      SELECT *, 'main' AS level, CASE WHEN maincat_clean IS NULL OR maincat_clean = 'N/A' THEN 'Unknown' ELSE maincat_clean END AS category FROM window_sales
      UNION ALL
      SELECT *, 'sub', CASE WHEN subcat_clean IS NULL OR subcat_clean = 'N/A' THEN 'Unknown' ELSE subcat_clean END FROM window_sales)
    GROUP BY level, category, customer_tag))
