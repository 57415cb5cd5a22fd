"""DataFrame-to-DataFrame steps: book features, labels, splits, scoring, profiling."""
