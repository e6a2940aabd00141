"""Reports on the archive, each implemented as a function from DataFrames to a DataFrame.

An argument named ``links`` holds raw link rows; one named ``clean`` holds the output of ``clean_links``.
Unpartitioned windows and broadcasts without a row count check are only used on small inputs: tables with one row
per day, month or half-year, or fixed-size top-N lists.
"""
