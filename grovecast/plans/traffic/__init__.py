"""Road traffic: predicts congestion from roadway location, direction and time."""
