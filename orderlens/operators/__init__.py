"""DataFrame-to-DataFrame operators of the satisfaction analysis."""
