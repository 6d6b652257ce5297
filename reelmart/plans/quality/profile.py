"""Data profiling for the string columns of a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Compute each string column's null count, distinct count, maximum length and mode in one scan."""
    string_columns = [column for column, sql_type in df.dtypes if sql_type == "string"]
    value, count = F.col("value"), F.col("count")
    # Negate the count so that min() picks the most frequent value, breaking ties by lowest value.
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rank"), value, count))
    )
    profiles = (
        df.unpivot([], string_columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.max(F.when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            most_frequent["count"].alias("top_count"),
        )
    )
    column_names = df.sparkSession.range(1).select(
        F.explode(F.lit(string_columns)).alias("column_name")
    )
    all_profiles = column_names.join(F.broadcast(profiles), "column_name", "left")
    return all_profiles.fillna(0, ["null_count", "distinct_count", "top_count"])
