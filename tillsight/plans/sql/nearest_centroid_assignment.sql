SELECT vip_main_no, code AS cluster, d AS distance FROM (
  SELECT vip_main_no, code, d, row_number() OVER (PARTITION BY vip_main_no ORDER BY d, code) AS rn
  FROM (
    SELECT p.vip_main_no, ce.code, sum((p.value - ce.cv) * (p.value - ce.cv)) AS d
    FROM feature_standardise p
    JOIN (SELECT c.code, p.feature, avg(p.value) AS cv
          FROM feature_standardise p
          JOIN (SELECT DISTINCT vip_main_no, persona AS code FROM persona_assign WHERE model_level = 'main') c
            ON c.vip_main_no = p.vip_main_no
          GROUP BY c.code, p.feature) ce ON ce.feature = p.feature
    GROUP BY p.vip_main_no, ce.code))
WHERE rn = 1
