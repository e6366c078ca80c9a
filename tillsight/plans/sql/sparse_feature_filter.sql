SELECT * FROM sparse_feature_filter
