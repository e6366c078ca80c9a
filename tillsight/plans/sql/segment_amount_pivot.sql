SELECT category,
       CAST(max(amount) FILTER (WHERE customer_tag = 'Average Fashion Connoisseur') AS DECIMAL(20,0)) AS average,
       CAST(max(amount) FILTER (WHERE customer_tag = 'Prime Connoisseur') AS DECIMAL(20,0)) AS prime,
       CAST(max(amount) FILTER (WHERE customer_tag = 'Menswear Specialist') AS DECIMAL(20,0)) AS menswear,
       CAST(max(amount) FILTER (WHERE customer_tag = 'Outerwear Fashionista') AS DECIMAL(20,0)) AS outerwear,
       CAST(max(amount) FILTER (WHERE customer_tag = 'Bottoms and Dresses Diva') AS DECIMAL(20,0)) AS bottoms_dresses
FROM main_category_measures GROUP BY category
