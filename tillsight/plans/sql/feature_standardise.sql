SELECT * FROM feature_standardise
