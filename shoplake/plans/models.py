"""SQL models built in dependency order, with unique and not-null column tests.

The first model is a bag union, inside a common table expression, of every cart
buyer id and one untyped NULL (which takes the other branch's type, bigint). The
second keeps the rows of the first where ``id`` equals a literal. Models are stored as
temporary views by default, or as tables, and later models read earlier ones by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import quality
from shoplake.sources.catalog import materialize_model

# The first model over a view of landed cart documents named {carts}.
BUYER_IDS_SQL = """
WITH buyers AS (
  SELECT userId AS id FROM {carts}
  UNION ALL
  SELECT NULL AS id
)
SELECT id FROM buyers
"""

DEFAULT_BUYER = 4000005


def buyer_ids(spark: SparkSession, carts_view: str) -> DataFrame:
    """Every landed cart's buyer id, repeats and nulls kept, plus one extra NULL row."""
    return spark.sql(BUYER_IDS_SQL.format(carts=carts_view))


def filter_equals(model: DataFrame, column: str, value) -> DataFrame:
    """Rows of an upstream model where ``column`` equals ``value``; nulls never match."""
    if value is None:
        return model.where(F.lit(False))
    return model.where(F.col(column) == F.lit(value))


def filter_not_null(model: DataFrame, column: str) -> DataFrame:
    """Rows of an upstream model whose ``column`` is not null."""
    return model.where(F.col(column).isNotNull())


def build_models(
    spark: SparkSession,
    carts: DataFrame,
    value=DEFAULT_BUYER,
    first_materialized: str = "view",
    prefix: str = "",
) -> DataFrame:
    """Build both models and run their tests; returns ``(model, test, failures)``.

    ``failures`` counts offending rows: for ``unique`` the non-null values that occur
    more than once, for ``not_null`` the null rows. Every test runs, whatever the
    others found.
    """
    source = f"{prefix}cart_docs"
    first, second = f"{prefix}first_model", f"{prefix}second_model"
    carts.createOrReplaceTempView(source)
    materialize_model(
        spark, first, BUYER_IDS_SQL.format(carts=source), materialized=first_materialized
    )
    literal = "NULL" if value is None else int(value)
    materialize_model(spark, second, f"SELECT * FROM {first} WHERE id = {literal}")
    models = {"first_model": spark.table(first), "second_model": spark.table(second)}
    reports = []
    for name, df in models.items():
        unique = quality.check_unique({name: df}, [(name, "id")]).select(
            F.lit(name).alias("model"), F.lit("unique").alias("test"),
            F.col("duplicated_values").alias("failures"),
        )
        not_null = quality.check_not_null({name: df}, [(name, "id")]).select(
            F.lit(name).alias("model"), F.lit("not_null").alias("test"),
            F.col("null_rows").alias("failures"),
        )
        reports += [unique, not_null]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
