"""Ready-to-run jobs: each function takes ``(spark, tables_dir)``, reads the
tables it needs from that folder and returns the result DataFrame.

Parameters of the standard runs (the inspection box, the depot circle, the
plan looked up) are module constants so that a caller can reuse the
operators with other values.
"""
