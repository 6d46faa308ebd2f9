"""Text preprocessing for language model training: archives, filtering, deduplication, scoring and tokenization.

Document operators take a DataFrame with `doc_id` and `text`. Reports ignore any other columns, and filters
pass them through unchanged, regardless of their names. Nothing else in playmart depends on this package.
"""
