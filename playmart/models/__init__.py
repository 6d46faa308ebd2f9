"""Models trained on listening history.

Predictive models take a `cutoff` in epoch milliseconds, train only on events before it, and are
evaluated on events at or after it. Each returns its output rows together with the holdout metrics.
"""
