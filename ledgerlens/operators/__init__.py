"""DataFrame operators: cleaning, profiling, features, splits, metrics, series and tensors."""
