"""DataFrame transformations and the pipeline stages built on them."""
