"""General-purpose DataFrame operators that handle skewed keys.

Each operator splits a key's rows into blocks, usually by date, does most of the work within each block, and
exchanges only a few rows per block.
"""
