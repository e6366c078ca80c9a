SELECT * FROM labelled_sales
