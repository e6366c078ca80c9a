"""DataFrame -> DataFrame operators of the segmentation pipeline."""
