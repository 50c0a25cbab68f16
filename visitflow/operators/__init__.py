"""DataFrame-in, DataFrame-out operators of the feature and scoring jobs."""
