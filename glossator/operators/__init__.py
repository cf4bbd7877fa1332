"""DataFrame-to-DataFrame steps of the scoring, profiling and feature jobs."""
