"""Training algorithms that fit many models in shared passes over the data, collecting only fixed-size aggregates."""
