"""Built-in queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries run the library's operators and jobs with standard parameters. Any tables they write go
under the session's shared directory; inputs are never modified. Where a query can be expressed in
plain SQL, an adjacent `*_SQL` constant holds the DuckDB equivalent, and the tests compare the two
results.
"""
