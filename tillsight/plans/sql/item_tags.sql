SELECT * FROM item_tags
