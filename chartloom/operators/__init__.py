"""DataFrame transformations. Each processes all encounters at once."""
