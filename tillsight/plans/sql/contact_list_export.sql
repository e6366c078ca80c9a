SELECT l.vip_main_no, l.persona, p.vip_opt_in, p.vip_no_sms, p.vip_no_phone, p.vip_no_edm,
       DATE '$run_date' AS run_date
FROM (SELECT DISTINCT vip_main_no, persona FROM segment_labels WHERE persona IS NOT NULL) l
LEFT JOIN (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY vip_main_no
      ORDER BY vip_last_modified_date DESC NULLS FIRST, vip_type_start_date DESC NULLS LAST,
               vip_card_issue_date DESC NULLS LAST, vip_no ASC NULLS FIRST,
               vip_opt_in ASC NULLS FIRST, vip_no_sms ASC NULLS FIRST, vip_no_phone ASC NULLS FIRST,
               vip_no_edm ASC NULLS FIRST) AS rn
    FROM card_profile WHERE vip_brand_code = '$brand' AND region_key = '$region')
  WHERE rn = 1) p ON p.vip_main_no = l.vip_main_no
