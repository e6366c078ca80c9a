SELECT * FROM latest_shop_version
