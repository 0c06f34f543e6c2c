"""DataFrame-to-DataFrame operators.

Every operator takes and returns DataFrames and stays lazy, so a caller can
chain several into one plan and let Catalyst prune columns and push filters
into the scan.
"""
