"""Reader for the tab-separated roster load files exported by the registration system."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, monotonically_increasing_id, row_number


def read_load_file(spark: SparkSession, path: str, target_table: str) -> DataFrame:
    """Read a single uncompressed file into the ``roster_lines`` schema.

    The file is read in parallel, so ``line_id`` is the split's byte offset plus the line number
    within the split. It always follows file order, and equals the line number for a single split.
    """
    raw_df = spark.read.text(path, lineSep="\n")
    lines_df = raw_df.select(
        "value", "_metadata.file_block_start", monotonically_increasing_id()
    )
    split_window = Window.partitionBy("split_start").orderBy("as_read")
    return lines_df.toDF("line_text", "split_start", "as_read").select(
        (col("split_start") + row_number().over(split_window)).alias("line_id"),
        lit(target_table).alias("target_table"),
        "line_text",
    )
