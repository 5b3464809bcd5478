"""DataFrame-to-DataFrame operators: reports, features, profiling, models."""
