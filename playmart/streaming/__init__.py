"""Structured Streaming jobs that incrementally update tables as log events arrive.

Each takes a stream and a target table, and returns the started query. Without an `interval` it processes
the available data and stops; with one it runs on a processing-time trigger. The checkpoint is stored next
to the table, so a restarted query resumes where it stopped, without losing or duplicating rows.

Events can arrive weeks late and must still be counted, which rules out watermarks. State that grows over
time is therefore stored in weekly partitions, and a micro-batch reads only those it has events for.
Listeners and running counts are layered tables, to which a micro-batch writes only the changed rows.
"""
