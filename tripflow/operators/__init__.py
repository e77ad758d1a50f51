"""DataFrame operators: cleaning, quantiles, features, profiling, reports, models."""
