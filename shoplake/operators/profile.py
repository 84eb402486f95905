"""Profiles of table columns: missing, blank and different values, in one pass per table.

Distinct values are counted with sketches of a fixed size. A stored profile can be merged with those of
other loads or partitions, which gives the profile of all their rows without reading them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sketch of 2**16 registers errs by 0.4 % (one standard deviation) and takes up to 64 KB.
SKETCH_SIZE = 16


# Tasks whose sketches are merged together first, so that no single task merges those of all.
GROUPS = 256


def column_profiles(table: DataFrame, name: str) -> DataFrame:
    """Rows per column of ``table``: exact counts and a sketch of its different non-null values.

    A text is blank when it holds nothing but white space. There is a row for each of up to ``GROUPS`` parts of
    the table and one for no rows at all, so an empty table has a profile, too.
    """
    measures = []
    for field in table.schema.fields:
        c = F.col(f"`{field.name}`")
        is_text = field.dataType.typeName() == "string"
        blank = F.count_if(~c.rlike(r"(?U)\S")) if is_text else F.lit(0).cast("long")
        measures.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(c.isNull()).alias("null_count"),
                blank.alias("blank_count"),
                F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), F.lit(SKETCH_SIZE)).alias("sketch"),
            )
        )
    columns = F.array(*measures).alias("columns")
    parts = table.withColumn("_group", F.pmod(F.spark_partition_id(), F.lit(GROUPS))).groupBy("_group").agg(columns)
    profile = parts.select("columns").unionByName(table.limit(0).agg(columns))
    return profile.select(F.lit(name).alias("table_name"), F.inline("columns"))


def merged_profiles(profiles: DataFrame) -> DataFrame:
    """The profile of all rows behind ``profiles``, with the estimated number of distinct values."""
    return profiles.groupBy("table_name", "column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_count").alias("null_count"),
        F.sum("blank_count").alias("blank_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_values"),
    )
