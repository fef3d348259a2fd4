"""Connected components of a graph whose links never leave the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.sources.sinks import publish


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (a BIGINT, b BIGINT) with the smallest node it reaches.

    Each step gives a node the smallest label among itself and its neighbours and then follows
    that label once more, so the distance covered about doubles.  Labels are written to the shared
    folder after every step: no step repeats an earlier one, and a lost executor costs one step.
    Returns (node, label); an empty graph gives no rows.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = publish(spark, both.where("a <> b").distinct(), "component-links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    labels = publish(
        spark, labels.select("node", F.least("node", "low").alias("label"), F.lit(True).alias("moved")), "component-labels"
    )
    while not labels.where("moved").isEmpty():
        near = (
            both.join(labels.select(F.col("node").alias("b"), "label"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("low"))
        )
        target = labels.select(F.col("node").alias("low"), F.col("label").alias("beyond"))
        stepped = labels.join(near, "node").withColumn("low", F.least("label", "low")).join(target, "low")
        labels = publish(
            spark,
            stepped.select("node", F.col("beyond").alias("label"), (F.col("beyond") < F.col("label")).alias("moved")),
            "component-labels",
        )
    return labels.select("node", "label")
