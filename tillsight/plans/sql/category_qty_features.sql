SELECT vip_main_no, feature, qty FROM category_qty_features
