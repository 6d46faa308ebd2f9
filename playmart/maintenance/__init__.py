"""Table maintenance jobs: incremental loads, corrections, compaction and erasure.

All jobs are idempotent and safe to retry after a failure: rerunning with the same input neither loses nor
duplicates rows.
"""
