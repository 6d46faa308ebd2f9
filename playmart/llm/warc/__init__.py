"""WARC (ISO 28500) web archive support: a writer, and a reader that recovers records from corrupt files."""
