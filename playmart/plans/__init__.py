"""The star schema: transformations that build its five tables from the feeds, and the jobs that load them."""
