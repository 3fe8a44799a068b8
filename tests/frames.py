"""Small DataFrames that tests build from Python values."""


def lines_df(spark, values, file="f.ttl"):
    """A line table (file, line_no, value) from a list of strings."""
    return spark.createDataFrame([(file, i + 1, v) for i, v in enumerate(values)],
                                 "file string, line_no bigint, value string")


def edges_df(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")
