"""Hub and reachability analysis of directed edge lists on Spark.

Out-degrees and hub rankings, multi-source breadth-first search with
saturating distances, search progress reports, edge-file and saved-result
parsing, and approximate sketches, all as DataFrame jobs.
"""
