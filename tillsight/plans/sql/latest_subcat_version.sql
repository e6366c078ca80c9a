SELECT * FROM latest_subcat_version
