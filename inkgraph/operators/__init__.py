"""DataFrame-in, DataFrame-out operators for text and graph analytics."""
