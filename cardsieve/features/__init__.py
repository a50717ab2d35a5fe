"""Feature preprocessing: categorical encoders, scalers, PCA, and the pipeline from joined rows to feature vectors."""
