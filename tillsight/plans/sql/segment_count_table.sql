SELECT 'no. of customer' AS Persona,
       nullif(count(*) FILTER (persona = 'Prime Connoisseur'), 0) AS Prime_Connoisseur,
       nullif(count(*) FILTER (persona = 'Menswear Specialist'), 0) AS Menswear_Specialist,
       nullif(count(*) FILTER (persona = 'Outerwear Fashionista'), 0) AS Outerwear_Fashionista,
       nullif(count(*) FILTER (persona = 'Bottoms and Dresses Diva'), 0) AS Bottoms_and_Dresses_Diva,
       nullif(count(*) FILTER (persona = 'Average Fashion Connoisseur'), 0) AS Average_Fashion_Connoisseur,
       count(*) AS Total
FROM segment_labels
