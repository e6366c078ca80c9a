SELECT * FROM segment_labels
