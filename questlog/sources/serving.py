"""Served tables in the catalog, and one view over all that match a pattern."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.schemas import SERVED


def save_served_table(served: DataFrame, name: str, path: str, mode: str = "append") -> None:
    """Store served documents as a catalog table ``name`` backed by ``path``,
    partitioned by ``ingest_date``."""
    served.write.mode(mode).partitionBy("ingest_date").option("path", path).saveAsTable(name)


def _pattern_regex(pattern: str) -> re.Pattern:
    return re.compile("^" + ".*".join(re.escape(part) for part in pattern.split("*")) + "$")


def wildcard_view(spark: SparkSession, pattern: str, view: str, database: str | None = None) -> DataFrame:
    """Register ``view`` as the union of every catalog table whose name matches
    ``pattern`` (``*`` stands for any run of characters).

    Columns are matched by name and missing ones are null; rows repeated across
    tables stay repeated. With no match the view is empty with the served columns.
    """
    matcher = _pattern_regex(pattern)
    names = sorted(t.name for t in spark.catalog.listTables(database) if matcher.match(t.name) and t.name != view)
    union = spark.createDataFrame([], SERVED)
    for name in names:
        qualified = f"`{database}`.`{name}`" if database else f"`{name}`"
        union = union.unionByName(spark.table(qualified), allowMissingColumns=True)
    union = union.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SERVED.fields])
    union.createOrReplaceTempView(view)
    return spark.table(view)
