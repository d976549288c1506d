"""Jobs over the wide-column table ``cells`` and its mutation log ``cell_puts``,
plus the salted-key layout of account rows as cells.

Key ranges are half-open, ``[start, stop)``, in unsigned byte order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.keys import epoch_millis, int64_be, salted_row_key
from strata.operators import cells as C
from strata.operators.ordering import range_id, split_points as split_points_of
from strata.plans.common import stage, table, work_dir

# Row-key range scanned by the range and chunked scans: start included, stop excluded.
SCAN_START = b"4"
SCAN_STOP = b"8"
# Columns of the wide-row view, in output order.
WIDE_COLUMNS = [("info", "name"), ("info", "age"), ("info", "email"), ("info", "phone"),
                ("data", "blob"), ("data", "score"), ("nature", "height"), ("nature", "weight"),
                ("social", "city"), ("social", "friends")]
# Fixed split points for the range layout.
FIXED_SPLITS = [b"4", b"8", b"c", b"u00000000005000"]
# Largest sample of row keys used to choose split points.
SPLIT_SAMPLE_LIMIT = 1_000_000


def _cells(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "cells", C.CELL_COLUMNS)


def _puts(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "cell_puts", ["row_key", "op", "family", "qualifier", "value", "version"])


def cells_put(spark: SparkSession, root: str) -> DataFrame:
    """Cells after applying every Put of the mutation log (no trimming)."""
    return C.cells_put(_cells(spark, root), _puts(spark, root))


def cells_retain_versions(spark: SparkSession, root: str) -> DataFrame:
    """Newest 3 versions per column for info, nature and social; 1 otherwise."""
    return C.retain_versions(_cells(spark, root))


def cells_get(spark: SparkSession, root: str) -> DataFrame:
    """Current ``info:name`` of every row touched by the mutation log."""
    keys = table(spark, root, "cell_puts", ["row_key"])
    return C.get_column(_cells(spark, root), keys, "info", "name")


def cells_family_map(spark: SparkSession, root: str) -> DataFrame:
    """Per row with info cells: map of info qualifiers to current values."""
    return C.family_map(_cells(spark, root), "info")


def cells_range_scan(spark: SparkSession, root: str) -> DataFrame:
    """Rows in the scan range with their current ``nature:height`` (null where absent)."""
    return C.range_scan_column(_cells(spark, root), SCAN_START, SCAN_STOP, "nature", "height")


def cells_chunked_scan(spark: SparkSession, root: str, batch: int = 4) -> DataFrame:
    """Current cells of the rows in the scan range, in chunks of at most ``batch``."""
    return C.chunked_scan(_cells(spark, root), SCAN_START, SCAN_STOP, batch)


def cells_delete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cells without the rows named by DeleteRow mutations."""
    deleted = _puts(spark, root).where(F.col("op") == F.lit("DeleteRow"))
    return C.distinct_cells(C.delete_rows(_cells(spark, root), deleted))


def cells_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Puts and row deletes applied with version semantics, then versions trimmed;
    written as a new table version."""
    compacted = C.compact(_cells(spark, root), _puts(spark, root))
    return stage(compacted, f"{work_dir(spark, 'cells_compaction')}/version=1")


def cells_to_wide_rows(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per row key with the current value of ten known columns."""
    return C.to_wide_rows(_cells(spark, root), WIDE_COLUMNS)


def cell_write_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every write of the mutation log with the value it wrote and the value it displaced."""
    return C.write_audit(_cells(spark, root), _puts(spark, root))


def run_city_index_update(cells: DataFrame, mutations: DataFrame, output: str) -> DataFrame:
    """Apply a mutation log to the index from ``social:city`` to row key.

    The new index is stored as ``<output>/version=1``, in order of city; the
    entries that were removed and added are returned.
    """
    is_city = (F.col("family") == F.lit("social")) & (F.col("qualifier") == F.lit("city"))
    cities = lambda c: C.current_values(c).select("row_key", F.col("value").alias("city"))
    stored = cells.where(is_city)
    relevant = mutations.where((F.col("op") == F.lit("DeleteRow")) | is_city & F.col("value").isNotNull())
    new = cities(C.cells_mutate(stored, relevant)).select("city", "row_key")
    index = stage(new.repartitionByRange("city", "row_key").sortWithinPartitions("city", "row_key"), f"{output}/version=1")
    return C.index_changes(cities(stored), index, "city")


def city_index_update(spark: SparkSession, root: str) -> DataFrame:
    """Index entries that the mutation log removes from and adds to the index of cities."""
    return run_city_index_update(_cells(spark, root), _puts(spark, root), work_dir(spark, "city_index_update"))


def account_cells(accounts: DataFrame, key=None) -> DataFrame:
    """Accounts as ``info`` cells (``account``, ``passwd``) versioned by update time."""
    row_key = key if key is not None else int64_be("account_id")
    return C.cells_from_rows(accounts, row_key, "info",
                             {"account": "info_account", "passwd": "info_passwd"},
                             epoch_millis("updated_at"))


def cells_bulk_load(spark: SparkSession, root: str) -> DataFrame:
    """Account rows turned into cells in bulk (8-byte big-endian keys), stored as Parquet."""
    return stage(account_cells(table(spark, root, "accounts")), work_dir(spark, "cells_bulk_load"))


def split_points(spark: SparkSession, root: str, n_ranges: int = 10) -> DataFrame:
    """The nine keys cutting the distinct row keys into ten equal-count ranges."""
    keys = _cells(spark, root).select("row_key").distinct()
    return split_points_of(keys, "row_key", n_ranges)


def hash_unit(col: str):
    """A uniform value in [0, 1) fixed by the column's value (equal keys, equal value)."""
    return F.xxhash64(col).bitwiseAND(F.lit((1 << 62) - 1)).cast("double") / F.lit(float(1 << 62))


def sampled_split_points(spark: SparkSession, root: str, n_ranges: int = 10,
                         sample_limit: int = SPLIT_SAMPLE_LIMIT) -> DataFrame:
    """Nine split keys from a uniform sample of at most ``sample_limit`` distinct keys.

    The number of distinct keys is first estimated with a HyperLogLog sketch
    (no key shuffle). Well below the limit every key is used and the result is
    exact. Otherwise each key is kept when a hash of the key falls below a
    threshold, so all copies of a key are in or out together and the sample is
    uniform over distinct keys; only sampled keys are deduplicated and sorted.
    """
    row_keys = _cells(spark, root).select("row_key")
    estimate = row_keys.agg(F.hll_sketch_estimate(F.hll_sketch_agg("row_key", 14))).collect()[0][0]
    fraction = min(1.0, 0.95 * sample_limit / max(estimate, 1))
    sample = row_keys.where(hash_unit("row_key") < F.lit(fraction)).distinct()
    return split_points_of(sample, "row_key", n_ranges)


def write_key_ranges(df: DataFrame, splits: list[bytes], output: str) -> DataFrame:
    """Tag rows with the range of their key, write one folder per range with rows
    sorted by key, and return what was written.

    Rows are range-partitioned on the key itself, so a large range is
    written by many tasks, each file sorted and files ordered by key.
    """
    tagged = df.withColumn("range_id", range_id("row_key", [bytearray(s) for s in splits]))
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged.repartitionByRange(n, "row_key").sortWithinPartitions("range_id", "row_key") \
        .write.mode("overwrite").partitionBy("range_id").parquet(output)
    stored = df.sparkSession.read.parquet(output)
    return stored.withColumn("range_id", F.col("range_id").cast("int"))


def range_partition(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct row key with its range among fixed split points, laid out by range."""
    keys = _cells(spark, root).select("row_key").distinct()
    return write_key_ranges(keys, FIXED_SPLITS, work_dir(spark, "range_partition")) \
        .select("row_key", "range_id")


def salted_bulk_layout(spark: SparkSession, root: str, n_ranges: int = 10) -> DataFrame:
    """Account cells under salted row keys, laid out in ten ranges whose split points
    come from the distinct salted keys of the cells."""
    accounts = table(spark, root, "accounts")
    key = salted_row_key("account_id", epoch_millis("updated_at"))
    out = work_dir(spark, "salted_bulk_layout")
    # Cells are cheap to derive from the account scan, so the split-point
    # pass and the layout pass each derive them rather than storing a copy.
    cells = account_cells(accounts, key)
    splits = split_points_of(cells.select("row_key").distinct(), "row_key", n_ranges)
    # At most n_ranges - 1 keys reach the driver.
    points = [bytes(r["row_key"]) for r in splits.orderBy("split_no").collect()]
    laid = write_key_ranges(cells, points, f"{out}/ranges")
    return laid.select(*C.CELL_COLUMNS, "range_id")


# Current value of every column, as DuckDB sees it.
CURRENT_CTE = """
WITH cur AS (SELECT row_key, family, qualifier, arg_max(value, version) AS value
             FROM cells GROUP BY row_key, family, qualifier)
"""

CELLS_PUT_SQL = """
WITH p AS (SELECT row_key, family, qualifier, version, max(value) AS value
           FROM cell_puts WHERE op = 'Put' GROUP BY ALL),
s AS (SELECT DISTINCT row_key, family, qualifier, version, value FROM cells)
SELECT * FROM s WHERE NOT EXISTS (
  SELECT 1 FROM p WHERE p.row_key = s.row_key AND p.family IS NOT DISTINCT FROM s.family
    AND p.qualifier IS NOT DISTINCT FROM s.qualifier AND p.version = s.version)
UNION ALL SELECT * FROM p
"""

RETAIN_CTE = """
r AS (SELECT *, dense_rank() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC)
             AS rk FROM src)
"""

CELLS_RETAIN_VERSIONS_SQL = """
WITH src AS (SELECT DISTINCT * FROM cells),
""" + RETAIN_CTE + """
SELECT row_key, family, qualifier, version, value FROM r
WHERE rk <= CASE WHEN family IN ('info', 'nature', 'social') THEN 3 ELSE 1 END
"""

CELLS_GET_SQL = """
WITH k AS (SELECT DISTINCT row_key FROM cell_puts),
n AS (SELECT row_key, arg_max(value, version) AS value FROM cells
      WHERE family = 'info' AND qualifier = 'name' GROUP BY row_key)
SELECT k.row_key, n.value FROM k LEFT JOIN n ON k.row_key = n.row_key
"""

CELLS_FAMILY_MAP_SQL = CURRENT_CTE + """
SELECT row_key, map_from_entries(list((qualifier, value) ORDER BY qualifier)) AS info
FROM cur WHERE family = 'info' GROUP BY row_key
"""

CELLS_RANGE_SCAN_SQL = CURRENT_CTE + """
SELECT row_key, max(value) FILTER (WHERE family = 'nature' AND qualifier = 'height') AS value
FROM cur WHERE row_key >= '4'::BLOB AND row_key < '8'::BLOB GROUP BY row_key
"""

CELLS_CHUNKED_SCAN_SQL = CURRENT_CTE + """
SELECT row_key,
       ((row_number() OVER (PARTITION BY row_key ORDER BY family, qualifier) - 1) // 4)::INT AS chunk,
       family, qualifier, value
FROM cur WHERE row_key >= '4'::BLOB AND row_key < '8'::BLOB
"""

CELLS_DELETE_ROWS_SQL = """
SELECT DISTINCT row_key, family, qualifier, version, value FROM cells
WHERE row_key NOT IN (SELECT row_key FROM cell_puts WHERE op = 'DeleteRow')
"""

CELLS_COMPACTION_SQL = """
WITH p AS (SELECT row_key, family, qualifier, version, max(value) AS value
           FROM cell_puts WHERE op = 'Put' GROUP BY ALL),
s AS (SELECT DISTINCT row_key, family, qualifier, version, value FROM cells),
merged AS (
  SELECT * FROM s WHERE NOT EXISTS (
    SELECT 1 FROM p WHERE p.row_key = s.row_key AND p.family IS NOT DISTINCT FROM s.family
      AND p.qualifier IS NOT DISTINCT FROM s.qualifier AND p.version = s.version)
  UNION ALL SELECT * FROM p),
d AS (SELECT row_key, max(version) AS upto FROM cell_puts WHERE op = 'DeleteRow' GROUP BY row_key),
src AS (SELECT m.* FROM merged m LEFT JOIN d ON m.row_key = d.row_key
        WHERE d.upto IS NULL OR m.version > d.upto),
""" + RETAIN_CTE + """
SELECT row_key, family, qualifier, version, value FROM r
WHERE rk <= CASE WHEN family IN ('info', 'nature', 'social') THEN 3 ELSE 1 END
"""

CELLS_TO_WIDE_ROWS_SQL = CURRENT_CTE + """
SELECT row_key,
  max(value) FILTER (WHERE family = 'info' AND qualifier = 'name') AS info_name,
  max(value) FILTER (WHERE family = 'info' AND qualifier = 'age') AS info_age,
  max(value) FILTER (WHERE family = 'info' AND qualifier = 'email') AS info_email,
  max(value) FILTER (WHERE family = 'info' AND qualifier = 'phone') AS info_phone,
  max(value) FILTER (WHERE family = 'data' AND qualifier = 'blob') AS data_blob,
  max(value) FILTER (WHERE family = 'data' AND qualifier = 'score') AS data_score,
  max(value) FILTER (WHERE family = 'nature' AND qualifier = 'height') AS nature_height,
  max(value) FILTER (WHERE family = 'nature' AND qualifier = 'weight') AS nature_weight,
  max(value) FILTER (WHERE family = 'social' AND qualifier = 'city') AS social_city,
  max(value) FILTER (WHERE family = 'social' AND qualifier = 'friends') AS social_friends
FROM cur GROUP BY row_key
"""

CELLS_BULK_LOAD_SQL = """
SELECT unhex(printf('%016x', account_id)) AS row_key, 'info' AS family, 'account' AS qualifier,
       epoch_us(updated_at) // 1000 AS version, info_account AS value
FROM accounts WHERE info_account IS NOT NULL
UNION ALL
SELECT unhex(printf('%016x', account_id)), 'info', 'passwd', epoch_us(updated_at) // 1000, info_passwd
FROM accounts WHERE info_passwd IS NOT NULL
"""

SPLIT_POINTS_SQL = """
WITH k AS (SELECT DISTINCT row_key FROM cells),
n AS (SELECT count(*) AS n FROM k),
p AS (SELECT row_key, row_number() OVER (ORDER BY row_key) - 1 AS pos FROM k)
SELECT (pos // (n // 10))::INT AS split_no, row_key FROM p, n
WHERE pos > 0 AND pos % (n // 10) = 0 AND pos // (n // 10) < 10
"""

RANGE_PARTITION_SQL = """
SELECT row_key, ((row_key >= '4'::BLOB)::INT + (row_key >= '8'::BLOB)::INT
                 + (row_key >= 'c'::BLOB)::INT + (row_key >= 'u00000000005000'::BLOB)::INT)::INT
       AS range_id
FROM (SELECT DISTINCT row_key FROM cells)
"""

SALTED_BULK_LAYOUT_SQL = """
WITH a AS (SELECT account_id, epoch_us(updated_at) // 1000 AS t, info_account, info_passwd
           FROM accounts),
k AS (SELECT unhex(lower(hex(substr(md5(unhex(printf('%08x%08x', account_id & 4294967295,
                                                      t & 4294967295))), 1, 8)))
                   || printf('%016x', account_id)) AS row_key,
             t, info_account, info_passwd FROM a),
c AS (SELECT row_key, 'info' AS family, 'account' AS qualifier, t AS version, info_account AS value
      FROM k WHERE info_account IS NOT NULL
      UNION ALL
      SELECT row_key, 'info', 'passwd', t, info_passwd FROM k WHERE info_passwd IS NOT NULL),
d AS (SELECT DISTINCT row_key FROM c),
n AS (SELECT count(*) AS n FROM d),
p AS (SELECT row_key, row_number() OVER (ORDER BY row_key) - 1 AS pos FROM d),
s AS (SELECT row_key AS split FROM p, n
      WHERE pos > 0 AND pos % (n // 10) = 0 AND pos // (n // 10) < 10)
SELECT c.row_key, c.family, c.qualifier, c.version, c.value,
       (SELECT count(*) FROM s WHERE s.split <= c.row_key)::INT AS range_id
FROM c
"""

MUTATED_CTE = """
WITH puts AS (SELECT row_key, family, qualifier, version, arg_max(value, encode(value)) AS value FROM cell_puts
              WHERE op = 'Put' AND value IS NOT NULL AND family IS NOT NULL AND qualifier IS NOT NULL GROUP BY ALL),
stored AS (SELECT DISTINCT row_key, family, qualifier, version, value FROM cells),
merged AS (SELECT *, true AS is_put FROM puts
           UNION ALL SELECT *, false FROM stored ANTI JOIN puts USING (row_key, family, qualifier, version)),
deletes AS (SELECT DISTINCT row_key, version FROM cell_puts WHERE op = 'DeleteRow')
"""

CELL_WRITE_AUDIT_SQL = MUTATED_CTE + """
, linked AS (SELECT *, lag(version) OVER w AS old_version, lag(value) OVER w AS old_value FROM merged
             WINDOW w AS (PARTITION BY row_key, family, qualifier ORDER BY version)),
gone AS (SELECT *, EXISTS (FROM deletes d WHERE d.row_key = linked.row_key AND d.version >= old_version
                           AND d.version < linked.version) AS deleted FROM linked WHERE is_put)
SELECT row_key, family, qualifier, version, value, CASE WHEN NOT deleted THEN old_version END AS old_version,
       CASE WHEN NOT deleted THEN old_value END AS old_value
FROM gone
"""

CITY_INDEX_UPDATE_SQL = MUTATED_CTE + """
, old AS (SELECT row_key, arg_max(value, version) AS city FROM stored
          WHERE family = 'social' AND qualifier = 'city' GROUP BY row_key),
new AS (SELECT row_key, arg_max(value, version) AS city FROM merged m
        WHERE family = 'social' AND qualifier = 'city'
          AND NOT EXISTS (FROM deletes d WHERE d.row_key = m.row_key AND d.version >= m.version) GROUP BY row_key)
SELECT row_key, 'remove' AS action, city FROM (FROM old EXCEPT FROM new)
UNION ALL SELECT row_key, 'add', city FROM (FROM new EXCEPT FROM old)
"""
