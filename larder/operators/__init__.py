"""DataFrame transformations shared by all business domains."""
