"""DataFrame-to-DataFrame operators of the lane audit."""
