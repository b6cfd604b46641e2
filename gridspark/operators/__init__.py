"""DataFrame transformations that never require a single task to process an entire group."""
