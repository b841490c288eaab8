"""Training-data preparation: cleaning, deduplicating, mixing and packing text corpora.

Every operator takes DataFrames and returns DataFrames. Operators that need several passes write
their intermediate tables under ``spark.checkpoint.dir``, so a lost executor costs a re-read and not
a recomputation.
"""
