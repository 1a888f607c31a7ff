"""DataFrame-to-DataFrame operators: relational, statistics, features, models."""
