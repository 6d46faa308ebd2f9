"""Record linkage: fuzzy matching of plays to the catalog, and deduplication of catalog artists."""
