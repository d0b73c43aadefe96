"""DataFrame-to-DataFrame transformations that write no permanent output."""
