"""Feed specifications and the end-to-end export pipelines built from the operators."""
