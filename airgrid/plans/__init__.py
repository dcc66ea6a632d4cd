"""End-to-end jobs.  Each takes a SparkSession and the folder holding the input
tables (``<name>.parquet``), and returns the job's result as a DataFrame."""
