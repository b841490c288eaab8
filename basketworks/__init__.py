"""basketworks: order-history features, text segmentation and word counts as Spark jobs.

The package is a set of lazy functions from DataFrames to DataFrames:

- ``functions``: column expressions that carry the parsing rules of raw text fields.
- ``sources``: reading tables and text folders, writing catalog tables.
- ``operators``: cleaning, features, arg-max, top-k, sketches, text and segmentation.
- ``plans``: whole jobs over a folder of tables, one function per job.
- ``streaming``: the same jobs over tables that arrive as streams.
"""

__version__ = "0.1.0"
