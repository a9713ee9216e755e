"""DataFrame-to-DataFrame transformations. They never create a SparkSession or reference input or output paths."""
