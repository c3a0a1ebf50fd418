"""Storage layer: published table sets and the shared scratch folder."""
