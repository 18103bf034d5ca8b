"""gritstone: DataFrame jobs for conflict-event records, web logs, text lines,
org-chart graphs and geo-temporally keyed cell tables, built on Spark SQL and
Structured Streaming.

Layout:
    sources    reading the raw tables, registering, storing and writing outputs
    functions  column expressions (date parsing, tokenising, row keys, labels)
    operators  DataFrame -> DataFrame building blocks (cleaning, windows, joins,
               ingest, cell reads, graph traversal, user functions)
    plans      the named jobs: each takes (spark, data_dir) and returns a DataFrame
    streaming  the same jobs fed by Structured Streaming
"""
