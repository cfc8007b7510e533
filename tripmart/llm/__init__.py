"""Training data preparation for language models: extraction, filtering, scanning, search, mixing and packing.

Every operator processes full texts, treats null text as empty unless documented otherwise, and returns
an empty result with the usual schema for empty input. Each operator's docstring describes how it handles
ties, duplicate rows and name collisions between input and output columns.

Intermediate results that are read more than once are materialized under `spark.checkpoint.dir`, so losing
an executor only requires recomputing its running tasks and their shuffle output.
"""
