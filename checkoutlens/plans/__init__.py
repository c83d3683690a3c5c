"""Named jobs: each takes a SparkSession and a folder of raw tables."""
