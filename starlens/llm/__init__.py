"""Text preprocessing for LLM training: extraction, filtering, deduplication and encoding.

Documents are DataFrames with an integer `doc_id` and a `text` column; pages have `url` and `html`.
Every operator passes other columns through unchanged, except that an output column overwrites an
input column of the same name. Rows with null or duplicate ids are processed normally, and empty
input produces empty output. `queries` applies each operator to a directory of Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need only its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
