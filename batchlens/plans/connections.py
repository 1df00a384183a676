"""Network connection records: label counts, feature profiles and k-means.

Input: ``connection_lines`` (``file, line_no, line``) of 42 comma-separated
fields: 0 duration, 1 protocol, 2 service, 3 connection flag, 4-40 numeric
measures and 41 a label ending in a dot. A record is valid when it has
exactly 42 fields (after trailing empty fields are dropped) and fields 0 and
4-40 are numbers; its features are those 38 fields as doubles, unscaled.
Repeated lines are separate records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchlens.functions.text import NUMBER_PATTERN, field, split_on, strip_cr
from batchlens.operators.clustering import DEFAULT_SEED, centres_frame, fit_kmeans, nearest_centre, prepare_records
from batchlens.operators.compute import with_columns_once
from batchlens.operators.records import labeled_features, parse_delimited
from batchlens.operators.quarantine import first_failure, ingested, write_with_quarantine
from batchlens.sources.lines import read_table

TABLE = "connection_lines"
# A connection record has 42 fields; fields 0 and 4-40 (38 of them) are the
# numeric features.
N_FIELDS = 42
N_FEATURES = 38
# A number as NUMBER_PATTERN has it, and a valid line, each read in one pass without stepping back.
_NUMBER = r"[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?+"
VALID_LINE = rf"\A{_NUMBER},(?:[^,]*+,){{3}}+(?:{_NUMBER},){{37}}+[^,]++,*+\z"

_PARSE_SQL = r"""
WITH l AS (SELECT file, line_no, regexp_replace(line, '\r$', '') AS s FROM connection_lines),
f AS (
  SELECT *, CASE WHEN s = '' THEN ['']
                 WHEN regexp_replace(s, ',+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(s, ',+$', ''), ',') END AS p
  FROM l),
v AS (
  SELECT file, line_no, s, p[2] AS protocol, p[3] AS service, p[4] AS flag, p[42] AS label,
         [CAST(x AS DOUBLE) FOR x IN (p[1:1] || p[5:41])] AS features
  FROM f
  WHERE len(p) = 42
    AND len(list_filter(p[1:1] || p[5:41],
            lambda x: NOT regexp_matches(x, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) = 0)
"""

# DuckDB: records per label, the label being the last comma field of any line.
LABEL_DISTRIBUTION_SQL = _PARSE_SQL + """
SELECT CASE WHEN len(p) = 0 THEN NULL ELSE p[len(p)] END AS label, count(*)::BIGINT AS n FROM f GROUP BY 1
"""

# DuckDB: valid records per protocol, service and label.
PROTOCOL_SERVICE_COUNTS_SQL = _PARSE_SQL + """
SELECT protocol, service, label, count(*)::BIGINT AS n FROM v GROUP BY ALL
"""

# DuckDB: count, mean, population deviation, minimum and maximum of each feature.
FEATURE_STATS_SQL = _PARSE_SQL + """
, e AS (SELECT unnest(features) AS x, generate_subscripts(features, 1) AS i FROM v)
SELECT (i - 1)::INTEGER AS dim, count(*)::BIGINT AS n, avg(x) AS mean, stddev_pop(x) AS stddev,
       min(x) AS min_value, max(x) AS max_value
FROM e GROUP BY i
"""

# DuckDB: per label, valid records, distinct line texts and the duplicate share.
DUPLICATE_CONNECTION_SHARE_SQL = _PARSE_SQL + """
SELECT label, count(*)::BIGINT AS records, count(DISTINCT s)::BIGINT AS distinct_records,
       1 - count(DISTINCT s) / count(*) AS duplicate_share
FROM v GROUP BY label
"""

# DuckDB: every valid line as a labelled feature vector.
INGEST_CONNECTIONS_SQL = _PARSE_SQL + """
SELECT file, line_no, protocol, service, flag, label, features FROM v
"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def parse_connections(lines: DataFrame) -> DataFrame:
    """Every line with its fields, a ``reason`` (null when valid) and the features."""
    text = lines.select("file", "line_no", strip_cr("line").alias("line"))
    base = with_columns_once(text, {"fields": split_on(F.col("line"), ",")})
    f = F.col("fields")
    numeric = F.concat(F.slice(f, 1, 1), F.slice(f, 5, 37))
    reason = first_failure(
        [
            (F.size(f) == N_FIELDS, "field count"),
            (F.forall(numeric, lambda x: x.rlike(NUMBER_PATTERN)), "number"),
        ]
    )
    return base.select(
        "file",
        "line_no",
        "line",
        field(f, 1).alias("protocol"),
        field(f, 2).alias("service"),
        field(f, 3).alias("flag"),
        F.try_element_at(f, F.lit(-1)).alias("last_field"),
        reason.alias("reason"),
        F.transform(numeric, lambda x: x.try_cast("double")).alias("features"),
    )


def valid_connections(lines: DataFrame) -> DataFrame:
    """Valid records: ``file, line_no, line, protocol, service, flag, label, features``.

    They are the lines for which :func:`parse_connections` has no ``reason``,
    found by one pattern for the whole line instead of one match for each field.
    """
    text = lines.select("file", "line_no", strip_cr("line").alias("line")).where(F.col("line").rlike(VALID_LINE))
    f = F.col("fields")
    return with_columns_once(text, {"fields": F.split("line", ",")}).select(
        "file",
        "line_no",
        "line",
        field(f, 1).alias("protocol"),
        field(f, 2).alias("service"),
        field(f, 3).alias("flag"),
        field(f, N_FIELDS - 1).alias("label"),
        F.concat(F.slice(f, 1, 1), F.slice(f, 5, 37)).try_cast("array<double>").alias("features"),
    )


def label_distribution_of(lines: DataFrame) -> DataFrame:
    """Rows per label, malformed lines included; the label is the last comma field."""
    label = F.try_element_at(split_on(strip_cr("line"), ","), F.lit(-1))
    return lines.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("n"))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of connection records per label."""
    return label_distribution_of(_lines(spark, data_dir))


def protocol_service_counts_of(lines: DataFrame) -> DataFrame:
    """Valid records per protocol, service and label."""
    return valid_connections(lines).groupBy("protocol", "service", "label").agg(F.count(F.lit(1)).alias("n"))


def protocol_service_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connection records per protocol, service and label."""
    return protocol_service_counts_of(_lines(spark, data_dir))


def feature_stats_of(lines: DataFrame) -> DataFrame:
    """Per feature position: valid records, mean, population deviation, min and max."""
    exploded = valid_connections(lines).select(F.posexplode("features").alias("dim", "x"))
    return exploded.groupBy(F.col("dim").cast("int").alias("dim")).agg(
        F.count("x").alias("n"),
        F.avg("x").alias("mean"),
        F.stddev_pop("x").alias("stddev"),
        F.min("x").alias("min_value"),
        F.max("x").alias("max_value"),
    )


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, standard deviation, minimum and maximum of each numeric feature."""
    return feature_stats_of(_lines(spark, data_dir))


def duplicate_connection_share_of(lines: DataFrame) -> DataFrame:
    """Per label: valid records, distinct line texts and ``1 - distinct / records``."""
    per_text = valid_connections(lines).groupBy("label", "line").agg(F.count(F.lit(1)).alias("copies"))
    out = per_text.groupBy("label").agg(
        F.sum("copies").cast("bigint").alias("records"), F.count(F.lit(1)).alias("distinct_records")
    )
    return out.withColumn("duplicate_share", F.lit(1.0) - F.col("distinct_records") / F.col("records"))


def duplicate_connection_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label, how many connection records are exact repeats of another."""
    return duplicate_connection_share_of(_lines(spark, data_dir))


CONNECTION_COLUMNS = ["file", "line_no", "protocol", "service", "flag", "label", "features"]


def ingest_connections_of(lines: DataFrame) -> DataFrame:
    """Valid lines as labelled feature vectors."""
    return valid_connections(lines).select(*CONNECTION_COLUMNS)


def ingest_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write connection lines as labelled feature vectors, with a quarantine; returns the vectors."""
    lines = _lines(spark, data_dir)
    return ingested(lines, write_connections, ingest_connections_of(lines))


def write_connections(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write the feature table and the malformed lines with a reason."""
    parsed = parse_connections(lines).withColumnRenamed("last_field", "label")
    write_with_quarantine(parsed, CONNECTION_COLUMNS, ["file", "line_no"], table_path, quarantine_path)


def standardized(records: DataFrame) -> DataFrame:
    """Features as ``(x - mean) / population deviation``, 0 where the deviation is 0.

    The per-dimension statistics are one aggregation; its 38 pairs are small
    and bounded by the record width, so they are applied as literals. Without
    any record there is nothing to scale.
    """
    stats = records.select(F.posexplode("features").alias("dim", "x")).groupBy("dim").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd")
    )
    by_dim = {r["dim"]: (r["mean"], r["sd"]) for r in stats.collect()}
    if not by_dim:
        return records
    means = F.array(*[F.lit(float(by_dim[i][0])) for i in range(N_FEATURES)])
    sds = F.array(*[F.lit(float(by_dim[i][1])) for i in range(N_FEATURES)])
    scaled = F.transform(
        F.col("features"),
        lambda x, i: F.when(sds[i] == 0, F.lit(0.0)).otherwise((x - means[i]) / sds[i]),
    )
    return records.withColumn("features", scaled)


def fitted_centres(lines: DataFrame, k: int = 2, seed: int = DEFAULT_SEED) -> list[list[float]]:
    """Centres of k-means over the valid, unscaled records (sorted, numbered 0..k-1)."""
    return fit_kmeans(valid_connections(lines).select("features"), "features", k=k, seed=seed)


def cluster_connections_of(spark: SparkSession, lines: DataFrame, k: int = 2, seed: int = DEFAULT_SEED) -> DataFrame:
    """``cluster, dim, value`` of the k-means centres."""
    return centres_frame(spark, fitted_centres(lines, k, seed))


def cluster_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means (k = 2) to raw connection records and report the centres."""
    return cluster_connections_of(spark, _lines(spark, data_dir))


def normalized_kmeans_centers_of(spark: SparkSession, lines: DataFrame, k: int = 2, seed: int = DEFAULT_SEED) -> DataFrame:
    """Centres of k-means on standardized features, in standardized units."""
    records = standardized(valid_connections(lines).select("features"))
    return centres_frame(spark, fit_kmeans(records, "features", k=k, seed=seed))


def normalized_kmeans_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means on standardized connection features and report the centres."""
    return normalized_kmeans_centers_of(spark, _lines(spark, data_dir))


def scored_connections(lines: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Valid records with ``cluster`` (nearest centre) and Euclidean ``distance``."""
    near = nearest_centre(F.col("features"), centres)
    return valid_connections(lines).select(
        "file",
        "line_no",
        "label",
        near["cluster"].cast("int").alias("cluster"),
        F.sqrt(near["sq"]).alias("distance"),
    )


def cluster_label_mix_of(lines: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Records per cluster and label, each record at its nearest centre."""
    return scored_connections(lines, centres).groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("n"))


def cluster_label_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the labels spread over the clusters of the k = 2 fit."""
    lines = _lines(spark, data_dir)
    return cluster_label_mix_of(lines, fitted_centres(lines))


def connection_cluster_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid record by its nearest k = 2 centre and the distance to it."""
    lines = _lines(spark, data_dir)
    return scored_connections(lines, fitted_centres(lines))


def kmeans_cost_by_k_of(spark: SparkSession, lines: DataFrame, ks: tuple[int, ...] = (2, 3, 4, 5, 6), seed: int = DEFAULT_SEED) -> DataFrame:
    """Within-cluster sum of squared distances of a fit for each k, to choose k.

    ``cost`` is the total over all valid records; ``mean_distance`` is the mean
    distance of a record to its centre. All fits share one cached copy of the
    parsed records; the library fit is used as is (no fixed-point polishing),
    since only the cost curve is reported.
    """
    records = prepare_records(valid_connections(lines).select("features"))
    rows = []
    try:
        for k in ks:
            centres = fit_kmeans(records, "features", k=k, seed=seed, settle=False)
            near = nearest_centre(F.col("features"), centres)
            distance = F.sum(F.sqrt(near["sq"]) * F.col("copies")) / F.sum("copies")
            agg = records.agg(F.sum(near["sq"] * F.col("copies")).alias("cost"), distance.alias("mean_distance")).first()
            rows.append((k, float(agg["cost"]), float(agg["mean_distance"])))
    finally:
        records.unpersist()
    schema = T.StructType(
        [
            T.StructField("k", T.IntegerType(), False),
            T.StructField("cost", T.DoubleType(), False),
            T.StructField("mean_distance", T.DoubleType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def kmeans_cost_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster squared-distance cost of k-means fits for k = 2..6."""
    return kmeans_cost_by_k_of(spark, _lines(spark, data_dir))


def connection_anomalies_of(lines: DataFrame, centres: list[list[float]], sigmas: float = 3.0) -> DataFrame:
    """Records farther from their nearest centre than ``mean + sigmas * sd`` of all distances.

    The threshold comes from one aggregation over the scored records; the
    flagged rows keep their cluster, distance and the threshold used.
    """
    scored = scored_connections(lines, centres)
    stats = scored.agg(F.avg("distance").alias("m"), F.stddev_pop("distance").alias("sd")).first()
    threshold = float(stats["m"] or 0.0) + sigmas * float(stats["sd"] or 0.0)
    return scored.where(F.col("distance") > F.lit(threshold)).withColumn("threshold", F.lit(threshold))


def connection_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag connection records far from every k-means centre as anomalies."""
    lines = _lines(spark, data_dir)
    return connection_anomalies_of(lines, fitted_centres(lines))


# DuckDB: label and unscaled features of every line, categorical fields 1-3 removed.
LABELLED_FEATURE_VECTORS_SQL = _PARSE_SQL + r"""
SELECT file, line_no, CASE WHEN len(p) = 0 THEN NULL ELSE p[len(p)] END AS label,
       [CASE WHEN regexp_matches(x, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(x AS DOUBLE) END
        FOR x IN list_filter(p[1:len(p) - 1], lambda x, i: i NOT IN (2, 3, 4))] AS features
FROM f
"""


def labelled_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every connection line as ``label`` (last field) and unscaled ``features``, no validation."""
    parsed = parse_delimited(_lines(spark, data_dir), ",", {})
    return labeled_features(parsed).select("file", "line_no", "label", "features")
