"""Data quality checks on the feeds and star schema for data a load would silently drop, nullify or duplicate."""
