SELECT * FROM category_tags
