SELECT vip_no, min(vip_main_no) AS vip_main_no, vip_type, vip_issue_date, vip_sex, vip_nation,
       vip_agegrp, region_key, vip_staff_flag
FROM card_alias WHERE vip_main_no IS NOT NULL
GROUP BY vip_no, vip_type, vip_issue_date, vip_sex, vip_nation, vip_agegrp, region_key, vip_staff_flag
