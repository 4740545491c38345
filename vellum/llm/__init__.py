"""Operators that prepare text and vectors for training language models.

Each module holds one operator with a general interface and the query that
applies it to a folder of tables with production parameters.  Operators never
gather an unbounded group in one task or on the driver; intermediate tables go
to the shared folder that ``spark.checkpoint.dir`` names.
"""
