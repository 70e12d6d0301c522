"""Graph algorithms that process many graphs in parallel; see `algorithms`."""
