"""DataFrame transformations used to build the batch and streaming jobs."""
