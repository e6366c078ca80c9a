SELECT * FROM sales_mart
