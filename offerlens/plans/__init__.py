"""Table jobs: each takes (spark, tables_dir, ...) and returns the result DataFrame.

The tables folder holds one Parquet dataset per table. Jobs that publish tables or files
write below a fresh folder in the session's shared checkpoint folder unless given a target.
"""
