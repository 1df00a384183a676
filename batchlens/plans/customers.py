"""Customer and order feeds: current customers, enriched orders and order quality.

Inputs are two tab-separated line tables.

``customer_lines``: ``cust_id, name, address, phone``. A line is valid with
at least four fields (an empty phone leaves three, as trailing empty fields
are dropped) and an integer id. A later line (greater ``(file, line_no)``) is
a newer version of its customer.

``order_lines``: ``order_id, cust_id, amount`` with ``landed_at``. A line
parses with at least three fields and integer ids (``02`` equals 2); the
amount stays text. An amount is numeric when, trimmed, it is a decimal number
with an optional minus sign.

One customer may hold a large share of all orders, so per-customer work is
aggregated before any shuffle or join on the customer id, and the customer
side of a join is broadcast only after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.functions.text import DECIMAL_PATTERN, field, split_on, strip_cr, to_long, trim_control
from batchlens.operators.compute import with_columns_once
from batchlens.operators.joins import lookup_join
from batchlens.operators.latest import earliest_by, latest_by
from batchlens.operators.ordering import previous_in_key, row_number_in_key
from batchlens.operators.quarantine import first_failure, ingested, rejected_rows
from batchlens.operators.sketches import DEFAULT_LG_K, quantiles
from batchlens.functions.dates import utc_month
from batchlens.sources.lines import read_table
from batchlens.session import fresh_dir, stored
from batchlens.sources.sinks import write_delimited_text, write_table

CUSTOMERS = "customer_lines"
ORDERS = "order_lines"

_PARSE_SQL = r"""
WITH cl AS (SELECT file, line_no, regexp_replace(line, '\r$', '') AS s FROM customer_lines),
cf AS (
  SELECT *, CASE WHEN s = '' THEN ['']
                 WHEN regexp_replace(s, '\t+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(s, '\t+$', ''), chr(9)) END AS p
  FROM cl),
c AS (
  SELECT file, line_no, CAST(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) AS cust_id,
         p[2] AS name, p[3] AS address, p[4] AS phone
  FROM cf
  WHERE len(p) >= 4 AND regexp_matches(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]{1,18}$')),
latest AS (
  SELECT cust_id, name, address, phone, file, line_no, versions FROM (
    SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY file DESC, line_no DESC) AS rn,
              count(*) OVER (PARTITION BY cust_id) AS versions FROM c)
  WHERE rn = 1),
ol AS (SELECT file, line_no, landed_at, regexp_replace(line, '\r$', '') AS s FROM order_lines),
of AS (
  SELECT *, CASE WHEN s = '' THEN ['']
                 WHEN regexp_replace(s, '\t+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(s, '\t+$', ''), chr(9)) END AS p
  FROM ol),
o AS (
  SELECT file, line_no, landed_at,
         CAST(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) AS order_id,
         CAST(regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) AS cust_id,
         p[3] AS amount,
         regexp_matches(regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^-?[0-9]+(\.[0-9]+)?$') AS numeric
  FROM of
  WHERE len(p) >= 3
    AND regexp_matches(regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]{1,18}$')
    AND regexp_matches(regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?[0-9]{1,18}$')),
e AS (SELECT o.cust_id, o.order_id, o.amount, o.numeric, latest.name, latest.address, latest.phone
      FROM o JOIN latest ON o.cust_id = latest.cust_id)
"""

# DuckDB: orders with the latest customer fields.
ENRICH_ORDERS_SQL = _PARSE_SQL + """
SELECT cust_id, order_id, amount, name, address, phone FROM e
"""

# DuckDB: the winning line and version count of every customer.
CUSTOMER_LATEST_SQL = _PARSE_SQL + """
SELECT cust_id, name, address, phone, file, line_no, versions::BIGINT AS versions FROM latest
"""

# DuckDB: rows, parsed orders and exact numeric amounts per UTC arrival hour.
HOURLY_ORDER_COUNTS_SQL = _PARSE_SQL + r"""
, h AS (SELECT date_trunc('hour', landed_at) AS window_start, count(*)::BIGINT AS lines FROM ol
        WHERE landed_at IS NOT NULL GROUP BY 1),
p AS (SELECT date_trunc('hour', landed_at) AS window_start, count(*)::BIGINT AS orders,
             CAST(coalesce(sum(CASE WHEN numeric THEN CAST(regexp_replace(amount, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,10)) END), 0) AS DECIMAL(20,2)) AS amount_total
      FROM o WHERE landed_at IS NOT NULL GROUP BY 1)
SELECT h.window_start, h.lines, coalesce(p.orders, 0)::BIGINT AS orders,
       coalesce(p.amount_total, 0)::DECIMAL(20,2) AS amount_total
FROM h LEFT JOIN p ON h.window_start = p.window_start
"""

# DuckDB: the current customer table with the file of each winning line.
CURRENT_CUSTOMERS_BY_FILE_SQL = _PARSE_SQL + """
SELECT cust_id, name, address, phone, file AS updated_file FROM latest
"""

# DuckDB: the current customer table with the position of each winning line.
CURRENT_CUSTOMERS_BY_POSITION_SQL = _PARSE_SQL + """
SELECT cust_id, name, address, phone, file, line_no FROM latest
"""

# DuckDB: every valid customer line with its version number.
INGEST_CUSTOMERS_SQL = _PARSE_SQL + """
SELECT file, line_no, cust_id, name, address, phone,
       (row_number() OVER (PARTITION BY cust_id ORDER BY file, line_no))::INTEGER AS version
FROM c
"""

# DuckDB: distinct consecutive versions of each customer.
CUSTOMER_HISTORY_SQL = _PARSE_SQL + """
, ch AS (
  SELECT *, lag(name) OVER w AS pn, lag(address) OVER w AS pa, lag(phone) OVER w AS pp,
            row_number() OVER w AS rn
  FROM c WINDOW w AS (PARTITION BY cust_id ORDER BY file, line_no)),
nv AS (SELECT * FROM ch WHERE rn = 1 OR name IS DISTINCT FROM pn OR address IS DISTINCT FROM pa OR phone IS DISTINCT FROM pp),
vv AS (SELECT *, row_number() OVER (PARTITION BY cust_id ORDER BY file, line_no) AS version,
              count(*) OVER (PARTITION BY cust_id) AS nver FROM nv)
SELECT cust_id, version::INTEGER AS version, name, address, phone, file AS from_file, line_no AS from_line_no,
       version = nver AS is_current
FROM vv
"""

# DuckDB: parsed order lines whose customer has no valid line.
UNMATCHED_ORDERS_SQL = _PARSE_SQL + """
SELECT file, line_no, order_id, cust_id, landed_at FROM o WHERE cust_id NOT IN (SELECT cust_id FROM latest)
"""

# DuckDB: orders, priced orders and exact spend per matched customer.
CUSTOMER_ORDER_TOTALS_SQL = _PARSE_SQL + r"""
SELECT cust_id, any_value(name) AS name, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE numeric)::BIGINT AS priced_orders,
       CAST(coalesce(sum(CASE WHEN numeric THEN CAST(regexp_replace(amount, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,10)) END), 0) AS DECIMAL(20,2)) AS total_amount
FROM e GROUP BY cust_id
"""

# DuckDB: the ten customers with the highest spend.
TOP_CUSTOMERS_BY_SPEND_SQL = _PARSE_SQL + r"""
, t AS (
  SELECT cust_id, any_value(name) AS name,
         CAST(coalesce(sum(CASE WHEN numeric THEN CAST(regexp_replace(amount, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,10)) END), 0) AS DECIMAL(20,2)) AS total_amount
  FROM e GROUP BY cust_id)
SELECT rank::INTEGER AS rank, cust_id, name, total_amount FROM (
  SELECT *, row_number() OVER (ORDER BY total_amount DESC, cust_id ASC) AS rank FROM t)
WHERE rank <= 10
"""

# DuckDB: order line texts delivered more than once.
DUPLICATE_ORDER_LINES_SQL = r"""
WITH l AS (SELECT file, line_no, regexp_replace(line, '\r$', '') AS s FROM order_lines)
SELECT s AS line, count(*)::BIGINT AS copies, min(struct_pack(f := file, l := line_no)).f AS first_file,
       min(struct_pack(f := file, l := line_no)).l AS first_line_no
FROM l WHERE s <> '' GROUP BY s HAVING count(*) >= 2
"""

# DuckDB: the earliest valid line of every order id, amount rounded to cents.
INGEST_ORDERS_SQL = _PARSE_SQL + r"""
SELECT file, line_no, order_id, cust_id,
       CAST(round(CAST(regexp_replace(amount, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS amount,
       landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY file, line_no) AS rn FROM o WHERE numeric)
WHERE rn = 1
"""

# DuckDB: parsed order lines and exact distinct customers per UTC arrival month.
DISTINCT_CUSTOMERS_EXACT_SQL = _PARSE_SQL + """
SELECT strftime(landed_at, '%Y-%m') AS month, count(*)::BIGINT AS lines, count(DISTINCT cust_id)::DOUBLE AS approx_customers
FROM o WHERE landed_at IS NOT NULL GROUP BY 1
"""


def parse_customers(lines: DataFrame) -> DataFrame:
    """Non-empty customer lines with typed fields and ``reason`` (null when valid)."""
    text = lines.select("file", "line_no", strip_cr("line").alias("line"))
    parsed = with_columns_once(text, {"fields": split_on(F.col("line"), "\t")}).where(F.col("line") != "")
    fields = F.col("fields")
    parsed = with_columns_once(parsed, {"cust_id": to_long(field(fields, 0))})
    cust_id = F.col("cust_id")
    reason = first_failure([(F.size(fields) >= 4, "fields"), (cust_id.isNotNull(), "id")])
    return parsed.select(
        "file",
        "line_no",
        "line",
        cust_id.alias("cust_id"),
        field(fields, 1).alias("name"),
        field(fields, 2).alias("address"),
        field(fields, 3).alias("phone"),
        reason.alias("reason"),
    )


def valid_customers(lines: DataFrame) -> DataFrame:
    """Valid customer lines: ``file, line_no, cust_id, name, address, phone``."""
    return parse_customers(lines).where(F.col("reason").isNull()).select(
        "file", "line_no", "cust_id", "name", "address", "phone"
    )


def latest_customers(lines: DataFrame) -> DataFrame:
    """Per id, the valid line at the greatest ``(file, line_no)`` and the number of valid lines."""
    return latest_by(
        valid_customers(lines),
        ["cust_id"],
        ["file", "line_no"],
        ["name", "address", "phone", "file", "line_no"],
        count_as="versions",
    )


def parse_orders(lines: DataFrame) -> DataFrame:
    """Non-empty order lines with ids, text amount, ``numeric`` and ``reason``.

    ``reason`` is null for a parsed line; ``amount`` rejects are flagged only
    by ``numeric``, since enrichment keeps lines whatever their amount.
    """
    text = lines.select("file", "line_no", "landed_at", strip_cr("line").alias("line"))
    parsed = with_columns_once(text, {"fields": split_on(F.col("line"), "\t")}).where(F.col("line") != "")
    fields = F.col("fields")
    parsed = with_columns_once(
        parsed, {"order_id": to_long(field(fields, 0)), "cust_id": to_long(field(fields, 1))}
    )
    order_id = F.col("order_id")
    cust_id = F.col("cust_id")
    amount = field(fields, 2)
    reason = first_failure(
        [(F.size(fields) >= 3, "fields"), (order_id.isNotNull(), "order id"), (cust_id.isNotNull(), "customer id")]
    )
    return parsed.select(
        "file",
        "line_no",
        "landed_at",
        "line",
        order_id.alias("order_id"),
        cust_id.alias("cust_id"),
        amount.alias("amount"),
        F.coalesce(trim_control(amount).rlike(DECIMAL_PATTERN), F.lit(False)).alias("numeric"),
        reason.alias("reason"),
    )


def parsed_orders(lines: DataFrame) -> DataFrame:
    """Order lines that parse: ``file, line_no, landed_at, order_id, cust_id, amount, numeric``."""
    return parse_orders(lines).where(F.col("reason").isNull()).drop("reason", "line")


def exact_amount(amount_col) -> F.Column:
    """A numeric amount as an exact decimal with ten places, else null."""
    t = trim_control(amount_col)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("decimal(38,10)"))


def cents(amount_col, precision: int = 18) -> F.Column:
    """A numeric amount rounded half up to two places; null if it has more digits than ``precision``."""
    return F.round(exact_amount(amount_col), 2).try_cast(f"decimal({precision},2)")


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CUSTOMERS)


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ORDERS)


def enriched_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Parsed orders joined to the latest customer; unmatched orders drop, repeats stay."""
    dim = latest_customers(customers).select("cust_id", "name", "address", "phone")
    return lookup_join(parsed_orders(orders), dim, ["cust_id"])


def enrich_orders_of(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``cust_id, order_id, amount, name, address, phone`` ordered by customer, then order.

    The global sort range-partitions on both keys, so one customer's orders
    can span several output partitions.
    """
    return (
        enriched_orders(orders, customers)
        .select("cust_id", "order_id", "amount", "name", "address", "phone")
        .orderBy("cust_id", "order_id")
    )


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the latest customer name, address and phone to every order."""
    return enrich_orders_of(_orders(spark, data_dir), _customers(spark, data_dir))


def customer_latest_of(customers: DataFrame) -> DataFrame:
    """The current version of every customer with its position and version count."""
    return latest_customers(customers).select("cust_id", "name", "address", "phone", "file", "line_no", "versions")


def customer_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every customer; the last line read for an id wins."""
    return customer_latest_of(_customers(spark, data_dir))


def ingest_customers_of(customers: DataFrame) -> DataFrame:
    """Valid customer lines with ``version``, their 1-based rank in ``(file, line_no)`` order.

    The rank is computed per position bucket and shifted by the counts of
    earlier buckets, so a customer with a large share of all lines is not
    ranked in one task.
    """
    ranked = row_number_in_key(valid_customers(customers), ["cust_id"], ["file", "line_no"], out="version")
    return ranked.select("file", "line_no", "cust_id", "name", "address", "phone", "version")


def ingest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write customer lines into a typed table of all versions and a quarantine; returns the table."""
    lines = _customers(spark, data_dir)
    return ingested(lines, write_customers, ingest_customers_of(lines))


def write_customers(customers: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Write all customer versions and the rejected non-empty lines with a reason."""
    write_table(ingest_customers_of(customers), table_path)
    write_table(rejected_rows(parse_customers(customers), ["file", "line_no"]), quarantine_path)


def customer_history_of(customers: DataFrame) -> DataFrame:
    """Each distinct change of name, address or phone per customer, in line order.

    A line starts a version when its fields differ from the preceding valid
    line of the customer (which always equals the current version). The
    preceding line, the version numbers and the current flag are found per
    position bucket, so no task holds all lines of one customer.
    """
    fields = ["name", "address", "phone"]
    with_prev = previous_in_key(valid_customers(customers), ["cust_id"], ["file", "line_no"], fields, out="_prev")
    changed = with_prev.where(~F.col("_prev").eqNullSafe(F.struct(*fields))).drop("_prev")
    versions = row_number_in_key(changed, ["cust_id"], ["file", "line_no"], out="version", total_as="_last")
    return versions.select(
        "cust_id",
        "version",
        "name",
        "address",
        "phone",
        F.col("file").alias("from_file"),
        F.col("line_no").alias("from_line_no"),
        (F.col("version") == F.col("_last")).alias("is_current"),
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version history of every customer with the position where each version starts."""
    return customer_history_of(_customers(spark, data_dir))


def unmatched_orders_of(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Parsed order lines whose customer id has no valid customer line."""
    known = valid_customers(customers).select("cust_id").distinct()
    return lookup_join(parsed_orders(orders), known, ["cust_id"], how="left_anti").select(
        "file", "line_no", "order_id", "cust_id", "landed_at"
    )


def unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines that match no valid customer, for data-quality follow-up."""
    return unmatched_orders_of(_orders(spark, data_dir), _customers(spark, data_dir))


def customer_spend(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, priced orders and exact spend per matched customer.

    Orders are summed per customer before the join, so a hot customer is
    combined on the map side and the join sees one row per customer.
    """
    per_customer = parsed_orders(orders).groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("numeric"), 1)).alias("priced_orders"),
        F.sum(exact_amount(F.col("amount"))).alias("_total"),
    )
    dim = latest_customers(customers).select("cust_id", "name")
    joined = lookup_join(per_customer, dim, ["cust_id"])
    return joined.select(
        "cust_id",
        "name",
        "orders",
        "priced_orders",
        F.round(F.coalesce(F.col("_total"), F.lit(0)), 2).cast("decimal(20,2)").alias("total_amount"),
    )


def customer_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and spend per matched customer."""
    return customer_spend(_orders(spark, data_dir), _customers(spark, data_dir))


def top_customers_by_spend_of(orders: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """Ranks 1..k of customers by total spend descending, then id ascending."""
    top = customer_spend(orders, customers).orderBy(F.col("total_amount").desc(), F.col("cust_id").asc()).limit(k)
    w = Window.orderBy(F.col("total_amount").desc(), F.col("cust_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "cust_id", "name", "total_amount")


def top_customers_by_spend(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten customers with the highest total order amount."""
    return top_customers_by_spend_of(_orders(spark, data_dir), _customers(spark, data_dir), k)


def duplicate_order_lines_of(orders: DataFrame) -> DataFrame:
    """Line texts occurring two or more times, with copies and the first position."""
    text = strip_cr("line")
    lines = orders.select("file", "line_no", text.alias("line")).where(F.col("line") != "")
    first = F.min(F.struct("file", "line_no"))
    grouped = lines.groupBy("line").agg(F.count(F.lit(1)).alias("copies"), first.alias("_first"))
    return grouped.where(F.col("copies") >= 2).select(
        "line", "copies", F.col("_first.file").alias("first_file"), F.col("_first.line_no").alias("first_line_no")
    )


def duplicate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines delivered more than once, with their copies and first position."""
    return duplicate_order_lines_of(_orders(spark, data_dir))


ORDER_COLUMNS = ["file", "line_no", "order_id", "cust_id", "amount", "landed_at"]


def classify_orders(orders: DataFrame) -> DataFrame:
    """Every non-empty order line with ``outcome``: kept, duplicate or quarantine.

    Quarantined lines carry a ``reason``. The kept line of an order id is its
    valid line at the smallest ``(file, line_no)``; it is found by an
    aggregation, so a heavily repeated order never lands in one task, and then
    matched back on the unique ``(file, line_no)`` position.
    """
    parsed = parse_orders(orders).withColumn(
        "reason", F.coalesce(F.col("reason"), F.when(cents(F.col("amount")).isNull(), F.lit("amount")))
    )
    valid = parsed.where(F.col("reason").isNull())
    kept = earliest_by(valid, ["order_id"], ["file", "line_no"], ["file", "line_no"]).select(
        "file", "line_no", F.lit(True).alias("_kept")
    )
    marked = parsed.join(kept, ["file", "line_no"], "left")
    outcome = (
        F.when(F.col("reason").isNotNull(), F.lit("quarantine"))
        .when(F.col("_kept"), F.lit("kept"))
        .otherwise(F.lit("duplicate"))
    )
    return marked.select(
        "file",
        "line_no",
        "line",
        "order_id",
        "cust_id",
        cents(F.col("amount")).alias("amount"),
        "landed_at",
        "reason",
        outcome.alias("outcome"),
    )


def ingest_orders_of(orders: DataFrame) -> DataFrame:
    """The typed, de-duplicated orders table: the earliest valid line per order id."""
    valid = parsed_orders(orders).withColumn("amount", cents(F.col("amount"))).where("amount is not null")
    return earliest_by(valid, ["order_id"], ["file", "line_no"], ["file", "line_no", "cust_id", "amount", "landed_at"]).select(
        *ORDER_COLUMNS
    )


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write order lines into orders, duplicates and quarantine tables; returns the orders."""
    lines = _orders(spark, data_dir)
    return ingested(lines, write_orders, ingest_orders_of(lines), ["orders", "duplicates", "quarantine"])


def write_orders(orders: DataFrame, table_path: str, duplicates_path: str, quarantine_path: str) -> None:
    """Write kept orders, later copies of an order id and quarantined lines; reruns replace.

    The outcome of each line needs a join, so it is found once and stored in the shared folder.
    """
    classified = stored(classify_orders(orders), "classified-orders")
    write_table(classified.where(F.col("outcome") == "kept").select(*ORDER_COLUMNS), table_path)
    write_table(classified.where(F.col("outcome") == "duplicate").select(*ORDER_COLUMNS), duplicates_path)
    write_table(rejected_rows(classified, ["file", "line_no"]), quarantine_path)


def distinct_customers_approx_of(orders: DataFrame) -> DataFrame:
    """Per UTC arrival month: exact parsed lines and estimated distinct customers, in one pass."""
    arrived = parsed_orders(orders).where(F.col("landed_at").isNotNull())
    return arrived.groupBy(utc_month(F.col("landed_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("cust_id"), DEFAULT_LG_K)).cast("double").alias("approx_customers"),
    )


def distinct_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct ordering customers per arrival month."""
    return distinct_customers_approx_of(_orders(spark, data_dir))


def order_amount_quantiles_of(orders: DataFrame) -> DataFrame:
    """Per UTC arrival month: priced lines and approximate median and 95th percentile amount."""
    priced = parsed_orders(orders).where(F.col("numeric") & F.col("landed_at").isNotNull())
    q = quantiles(trim_control(F.col("amount")).try_cast("double"), [0.5, 0.95])
    out = priced.groupBy(utc_month(F.col("landed_at")).alias("month")).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("month", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def order_amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile order amount per arrival month."""
    return order_amount_quantiles_of(_orders(spark, data_dir))


# DuckDB: orders and exact spend per matched customer and UTC arrival month.
CUSTOMER_ORDER_TOTALS_BY_MONTH_SQL = _PARSE_SQL.replace(
    "e AS (SELECT o.cust_id, o.order_id, o.amount, o.numeric,",
    "e AS (SELECT o.cust_id, o.order_id, o.amount, o.numeric, o.landed_at,",
) + r"""
SELECT cust_id, strftime(landed_at, '%Y-%m') AS month, any_value(name) AS name, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE numeric)::BIGINT AS priced_orders,
       CAST(coalesce(sum(CASE WHEN numeric THEN CAST(regexp_replace(amount, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DECIMAL(38,10)) END), 0) AS DECIMAL(20,2)) AS total_amount
FROM e WHERE landed_at IS NOT NULL GROUP BY cust_id, month
"""


def customer_order_totals_by_month_of(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, priced orders and exact spend per matched customer and UTC arrival month.

    Shows how a customer's share moves over time. Orders are summed per
    (customer, month) before the size-checked lookup of the customer name.
    """
    arrived = parsed_orders(orders).where(F.col("landed_at").isNotNull())
    per_month = arrived.groupBy("cust_id", utc_month(F.col("landed_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("numeric"), 1)).alias("priced_orders"),
        F.sum(exact_amount(F.col("amount"))).alias("_total"),
    )
    dim = latest_customers(customers).select("cust_id", "name")
    return lookup_join(per_month, dim, ["cust_id"]).select(
        "cust_id",
        "month",
        "name",
        "orders",
        "priced_orders",
        F.round(F.coalesce(F.col("_total"), F.lit(0)), 2).cast("decimal(20,2)").alias("total_amount"),
    )


def customer_order_totals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and spend per matched customer and arrival month."""
    return customer_order_totals_by_month_of(_orders(spark, data_dir), _customers(spark, data_dir))


# DuckDB: enriched orders rendered as tab-separated text lines.
ENRICHED_ORDER_LINES_SQL = (
    "SELECT concat_ws(chr(9), CAST(cust_id AS VARCHAR), CAST(order_id AS VARCHAR), amount, name, address, phone) AS line FROM ("
    + ENRICH_ORDERS_SQL
    + ")"
)


def enriched_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched orders written as tab-separated text part files and read back as lines."""
    out = fresh_dir(spark, "enriched-orders-text")
    write_delimited_text(enrich_orders(spark, data_dir), out, "\t")
    return spark.read.option("lineSep", "\n").text(out).withColumnRenamed("value", "line")
