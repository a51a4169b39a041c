"""End-to-end jobs. Each is a function that takes a SparkSession and a data directory and returns its result.

Jobs that write tables accept an `output` directory, which defaults to a new directory under
`spark.checkpoint.dir`. Jobs that can be expressed in SQL have an equivalent query in `sql/<job>.sql`.
"""
