"""DataFrame-to-DataFrame transformations. They read no input tables, so batch and streaming jobs can share them."""
