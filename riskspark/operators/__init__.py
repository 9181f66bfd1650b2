"""DataFrame operators: evaluation, profiling, features, training, portfolio."""
