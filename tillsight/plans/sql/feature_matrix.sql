SELECT * FROM feature_matrix
