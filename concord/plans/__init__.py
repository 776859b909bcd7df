"""The rule catalog and the jobs assembled from it."""
