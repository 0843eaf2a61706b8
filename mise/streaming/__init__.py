"""Jobs that follow landed report pages as they arrive.

Each job reads a folder of landed pages as a Structured Streaming source. Progress and
the names of delivered pages are kept in the query's checkpoint folder, results in plain
Parquet, so a stopped job resumes after its last micro-batch without loss or repeats.
"""
