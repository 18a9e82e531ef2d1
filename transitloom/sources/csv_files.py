"""Read and write CSV files with headers so that values round-trip exactly."""

from pyspark.sql import DataFrame, SparkSession

from transitloom.sources import filesystem

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Nulls are written as empty fields and empty strings as "". Spark reads both as null unless `nullValue`
# is set to something else, so use a pair of Unicode noncharacters as a sentinel.
_NULL_MARKER = chr(0xFFFE) + chr(0xFFFF)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame with a flat schema to a folder of CSV files, each with a header."""
    filesystem.write_output(df, path, "csv", **_CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the output of `write_csv`, failing on any header or value that doesn't match the schema."""
    return spark.read.csv(
        path,
        schema,
        multiLine=True,
        nullValue=_NULL_MARKER,
        enforceSchema=False,
        mode="FAILFAST",
        **_CSV_OPTIONS
    )
