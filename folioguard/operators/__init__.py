"""DataFrame transformations. Inputs, reference times and thresholds are passed as arguments."""
