"""Batch jobs that read from a lake, apply operators and return the result.

All jobs take `(spark, lake)`, where `lake` is a directory of tables. Jobs that write also take
`output`, the target directory for new table versions: pass the lake itself to update it, or omit
it for a dry run that writes to scratch space.
"""
