"""DataFrame-to-DataFrame operators: preparation, metrics, insights, features and rules."""
