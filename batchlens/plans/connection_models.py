"""Models of network connection records: a label classifier, and clusters with everything that follows from one fit."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators.clustering import DEFAULT_SEED, nearest_centre
from batchlens.plans.connections import TABLE, fitted_centres, label_distribution_of, valid_connections
from batchlens.session import fresh_dir
from batchlens.sources.lines import read_table
from batchlens.sources.sinks import write_table

CATEGORIES = ["protocol", "service", "flag"]
HASHED_CATEGORIES = 256
HELD_OUT = 5  # one record in so many is kept for the test


def distinct_records() -> Column:
    """The 42 field texts of a valid line; copies of a record are equal in it."""
    return F.regexp_replace("line", ",+\\z", "")


def labelled_records(valid: DataFrame) -> DataFrame:
    """One row for each distinct record, with its number of ``copies`` and whether it is ``held_out``.

    The first copy decides by its line number, so all copies are on one side.
    """
    first = F.min(F.struct("file", "line_no"))
    values = [F.first(c).alias(c) for c in [*CATEGORIES, "label", "features"]]
    records = valid.groupBy(distinct_records().alias("record")).agg(first.alias("at"), F.count(F.lit(1)).cast("double").alias("copies"), *values)
    return records.withColumn("held_out", F.col("at.line_no") % HELD_OUT == 0).drop("at")


def with_inputs(records: DataFrame) -> DataFrame:
    """The columns that the classifier reads; a missing category counts as empty."""
    return records.withColumn("numbers", array_to_vector("features")).fillna("", CATEGORIES)


def fit_classifier(records: DataFrame, seed: int = DEFAULT_SEED) -> PipelineModel:
    """A random forest over the numeric features and the hashed categories, each record weighted by its copies."""
    labels = StringIndexer(inputCol="label", outputCol="label_index", stringOrderType="alphabetAsc").fit(records)
    stages = [
        FeatureHasher(inputCols=CATEGORIES, outputCol="categories", numFeatures=HASHED_CATEGORIES),
        VectorAssembler(inputCols=["numbers", "categories"], outputCol="inputs"),
        RandomForestClassifier(featuresCol="inputs", labelCol="label_index", weightCol="copies", numTrees=20, maxDepth=10, seed=seed),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=labels.labels),
    ]
    scoring = Pipeline(stages=stages).fit(labels.transform(records))
    return scoring


def write_connection_classifier(lines: DataFrame, model_path: str, predictions_path: str, accuracy_path: str) -> None:
    """Train on four fifths of the distinct records, name the labels of the others, and write all three outputs.

    The predictions have ``file, line_no, label, predicted`` of every held-out
    line; the accuracy is the share of right ones for each label. Without any
    training record there is no model, and ``predicted`` is null.
    """
    valid = valid_connections(lines)
    records = write_and_read(with_inputs(labelled_records(valid)).drop("numbers"), f"{predictions_path}_records")
    training = with_inputs(records.where("not held_out")).cache()
    held_out = records.where("held_out")
    try:
        if training.head(1):
            model = fit_classifier(training)
            model.write().overwrite().save(model_path)
            named = model.transform(with_inputs(held_out)).select("record", "predicted")
        else:
            named = held_out.select("record", F.lit(None).cast("string").alias("predicted"))
    finally:
        training.unpersist()
    tested = valid.select("file", "line_no", "label", distinct_records().alias("record")).join(named, "record")
    predictions = write_and_read(tested.select("file", "line_no", "label", "predicted"), predictions_path)
    right = F.coalesce(F.col("predicted") == F.col("label"), F.lit(False))
    write_table(predictions.groupBy("label").agg(F.count(F.lit(1)).alias("records"), F.avg(right.cast("double")).alias("right_share")), accuracy_path)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as a table, read back from it."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def classify_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier of connection labels; returns its predictions for held-out lines."""
    folder = fresh_dir(spark, "connection-classifier")
    write_connection_classifier(read_table(spark, data_dir, TABLE), f"{folder}/model", f"{folder}/predictions", f"{folder}/accuracy")
    return spark.read.parquet(f"{folder}/predictions")


def write_cluster_report(lines: DataFrame, folder: str, k: int = 2) -> DataFrame:
    """Fit k-means once and write below ``folder`` what follows from its centres; returns the report.

    Tables: ``labels`` (lines per label), ``centres``, ``records`` (every valid
    record with its cluster and distance), ``mix`` (records per cluster and
    label) and ``report`` (a row for each cluster: centre, records, most
    frequent label and its share, mean and largest distance).
    """
    spark = lines.sparkSession
    write_table(label_distribution_of(lines), f"{folder}/labels")
    fitted = fitted_centres(lines, k)
    centres = write_and_read(spark.createDataFrame(list(enumerate(fitted)), "cluster int, center array<double>"), f"{folder}/centres")
    near = nearest_centre(F.col("features"), fitted)
    scored = valid_connections(lines).select("file", "line_no", "label", near.alias("near"))
    columns = ["file", "line_no", "label", F.col("near.cluster").cast("int").alias("cluster"), F.sqrt("near.sq").alias("distance")]
    records = write_and_read(scored.select(*columns), f"{folder}/records")
    sums = [F.count(F.lit(1)).alias("n"), F.sum("distance").alias("total"), F.max("distance").alias("farthest")]
    by_label = records.groupBy("cluster", "label").agg(*sums)
    mix = write_and_read(by_label, f"{folder}/mix")
    top = F.min(F.struct((-F.col("n")).alias("less"), "label"))
    clusters = mix.groupBy("cluster").agg(F.sum("n").alias("n"), top.alias("top"), F.sum("total").alias("total"), F.max("farthest").alias("farthest"))
    report = centres.join(clusters, "cluster").select(
        "cluster",
        "center",
        "n",
        F.col("top.label").alias("top_label"),
        (-F.col("top.less") / F.col("n")).alias("top_label_share"),
        (F.col("total") / F.col("n")).alias("mean_distance"),
        F.col("farthest").alias("max_distance"),
    )
    return write_and_read(report, f"{folder}/report")


def connection_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the connection records once, and use that fit to score, label and summarize them."""
    return write_cluster_report(read_table(spark, data_dir, TABLE), fresh_dir(spark, "cluster-report"))
