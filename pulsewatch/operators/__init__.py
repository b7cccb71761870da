"""DataFrame-to-DataFrame operators of the liveness rules."""
