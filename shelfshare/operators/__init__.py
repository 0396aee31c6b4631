"""DataFrame-to-DataFrame transformations that do not read input files or write outputs.

Most are lazy; a few run a count or checkpoint first in order to choose a safe query plan.
Many take a ``scope``: grouping columns, such as ``workbook``, that partition the rows into independent reviews.
"""
