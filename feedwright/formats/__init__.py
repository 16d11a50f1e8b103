"""Delivery file formats: text dialects, the gzip layout and the four files of a bundle."""
