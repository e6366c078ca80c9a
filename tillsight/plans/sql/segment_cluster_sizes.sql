SELECT model_level, persona, count(DISTINCT vip_main_no) AS customers
FROM persona_assign GROUP BY model_level, persona
