"""DataFrame-to-DataFrame transformations that never access published tables directly."""
