SELECT vip_main_no, feature, qty FROM tag_qty_features
