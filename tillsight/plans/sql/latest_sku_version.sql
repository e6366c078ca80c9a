SELECT * FROM latest_sku_version
