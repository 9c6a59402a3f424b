"""Business analyses built on the features: segments, tags, reach and principal components."""
