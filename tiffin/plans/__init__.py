"""DataFrame transformations that define each layer of the lake."""
