"""Jobs over the keyed ``accounts`` table (primary key ``account_id``), its change
feed ``account_changes`` and the tab-separated account export ``account_lines``.

Changes are ordered by ``change_seq`` alone; rows sharing a ``change_seq``
are copies of one change. Every new table state is written as a new
version folder, never over the table being read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.keys import epoch_millis, salted_row_key, utc_date
from strata.functions.records import ACCOUNT_TSV_COLUMNS, parse_account_tsv
from strata.operators import tables as K
from strata.operators.sequences import along_keys
from strata.plans.common import stage, table, work_dir
from strata.sources.sinks import dataset_copy as copy_dataset
from strata.sources.sinks import delimited_line, read_text

ACCOUNT_COLUMNS = ["account_id", "info_account", "info_passwd", "updated_at"]
#: Periods of one login up to which all are compared with one another.
FEW_PERIODS = 1000


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "account_changes")


def upsert_source(changes: DataFrame) -> DataFrame:
    """Latest upsert per account as whole account rows (``updated_at`` = ``changed_at``)."""
    ups = changes.where(F.col("account_id").isNotNull() & (F.col("op") == F.lit("upsert")))
    latest = K.latest_per_key(
        ups.select("account_id", "change_seq", "info_account", "info_passwd", "changed_at"),
        ["account_id"], "change_seq")
    return latest.select("account_id", "info_account", "info_passwd",
                         F.col("changed_at").alias("updated_at"))


def keyed_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Accounts after inserting or replacing whole rows from the latest upserts."""
    target = table(spark, root, "accounts")
    state = K.upsert(target, upsert_source(_changes(spark, root)), ["account_id"])
    return stage(state, f"{work_dir(spark, 'keyed_upsert')}/version=1")


def keyed_upsert_columns(spark: SparkSession, root: str) -> DataFrame:
    """Accounts after upserting only password and update time from the latest upserts."""
    target = table(spark, root, "accounts")
    state = K.upsert_columns(target, upsert_source(_changes(spark, root)), ["account_id"],
                             ["info_passwd", "updated_at"])
    return stage(state, f"{work_dir(spark, 'keyed_upsert_columns')}/version=1")


def keyed_delete_where(spark: SparkSession, root: str, max_chars: int = 10) -> DataFrame:
    """Accounts without those whose login name is longer than ``max_chars`` characters."""
    target = table(spark, root, "accounts")
    state = K.delete_where(target, F.char_length("info_account") > F.lit(max_chars))
    return stage(state, f"{work_dir(spark, 'keyed_delete_where')}/version=1")


def run_apply_changes(target: DataFrame, changes: DataFrame, output: str,
                      mode: str = "overwrite") -> DataFrame:
    """Apply a change feed to ``target`` and write the final state as a new version.

    Changes with a null key go to ``<output>/quarantine``; the state goes to
    ``<output>/state``. Returns the stored state.
    """
    changes.where(F.col("account_id").isNull()).write.mode(mode) \
        .parquet(f"{output}/quarantine")
    good = changes.where(F.col("account_id").isNotNull())
    state = K.apply_changes(target, good, ["account_id"], "change_seq", "op",
                            row_cols={"info_account": "info_account",
                                      "info_passwd": "info_passwd",
                                      "updated_at": "changed_at"})
    return stage(state, f"{output}/state", mode=mode)


def apply_account_changes(spark: SparkSession, root: str) -> DataFrame:
    """Final accounts after the whole change feed of upserts and deletes."""
    return run_apply_changes(table(spark, root, "accounts"), _changes(spark, root),
                             work_dir(spark, "apply_account_changes"))


def daily_live_counts(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Number of live keys at the end of every UTC day spanned by the feed.

    Per (key, day) the change with the largest ``change_seq`` is kept; a
    running pick over each key's days gives the deciding change at the end
    of every day it changes; a key contributes +1 or -1 on the days its
    liveness flips. Day totals are summed over a spine of all days.
    """
    ch = changes.where(F.col("account_id").isNotNull()).select(
        "account_id", "change_seq", (F.col("op") == F.lit("upsert")).cast("int").alias("live"),
        utc_date("changed_at").alias("day"))
    # Fixed-width aggregation buffers keep this a hash aggregation.
    per_day = ch.groupBy("account_id", "day").agg(
        F.max_by("live", "change_seq").alias("live"), F.max("change_seq").alias("seq"))
    start = target.select("account_id", F.lit(True).alias("_start_live"))
    keyed = per_day.join(start, "account_id", "left")
    by_key = Window.partitionBy("account_id").orderBy("day")
    live = keyed.withColumn(
        "_live", F.max_by("live", "seq").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    prev = F.coalesce(F.lag("_live").over(by_key),
                      F.coalesce(F.col("_start_live"), F.lit(False)).cast("int"))
    deltas = live.select("day", (F.col("_live") - prev).alias("delta")) \
        .where(F.col("delta") != 0).groupBy("day").agg(F.sum("delta").alias("delta"))
    bounds = ch.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    base = target.agg(F.count(F.lit(1))).scalar()
    spine = days.join(deltas, "day", "left").fillna(0, subset=["delta"])
    running = F.sum("delta").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return spine.select("day", (base + running).cast("bigint").alias("live_accounts"))


def daily_account_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Live accounts at the end of each day of the change feed."""
    return daily_live_counts(table(spark, root, "accounts", ["account_id"]), _changes(spark, root))


def account_feed(target: DataFrame, changes: DataFrame, values: Sequence[str] = ACCOUNT_COLUMNS[1:]) -> DataFrame:
    """Starting rows and changes of all accounts as one ordered feed with the listed values.

    ``_place`` is the change's ``change_seq``, and lower than all of them for a
    starting row; ``_slot`` cuts it into ranges of about a million changes. Rows are
    dealt by account and slot before copies are dropped, which is what
    :func:`along_keys` needs too.
    """
    feed = changes.where(F.col("account_id").isNotNull()).select(
        "account_id", "change_seq", "op", "info_account", "info_passwd", F.col("changed_at").alias("updated_at"),
        F.col("change_seq").alias("_place"))
    start = target.select("account_id", F.lit(None).cast("bigint").alias("change_seq"), F.lit("upsert").alias("op"),
                          "info_account", "info_passwd", "updated_at", F.lit(-(1 << 63)).alias("_place"))
    return start.unionByName(feed).select("account_id", "change_seq", "op", *values, "_place") \
        .withColumn("_slot", F.shiftright("_place", 20)).repartition("account_id", "_slot").distinct()


def version_history(target: DataFrame, changes: DataFrame) -> DataFrame:
    """One row for each version of each account: the starting row and every upsert,
    numbered in order of ``change_seq``, with the changes that began and ended it."""
    feed = account_feed(target, changes).withColumn("_version", (F.col("op") == F.lit("upsert")).cast("int"))
    linked = along_keys(feed, ["account_id"], "_slot", ["_place"], following=["change_seq"], running=["_version"])
    return linked.where(F.col("_version") == 1).select(
        "account_id", F.col("running__version").cast("int").alias("version_no"), F.col("change_seq").alias("from_seq"),
        F.col("following_change_seq").alias("to_seq"), "info_account", "info_passwd", "updated_at")


def account_history(spark: SparkSession, root: str) -> DataFrame:
    """Full history of every account from its starting state and the change feed."""
    return version_history(table(spark, root, "accounts"), _changes(spark, root))


def login_periods(target: DataFrame, changes: DataFrame) -> DataFrame:
    """``(login, account_id, from_seq, to_seq)``: unbroken periods in which an account holds
    a login. A change that repeats the login breaks none; a null login is none."""
    feed = account_feed(target, changes, ["info_account"]).select(
        "account_id", "_slot", "_place", "change_seq", F.when(F.col("op") == F.lit("upsert"), F.col("info_account")).alias("login"))
    held = along_keys(feed, ["account_id"], "_slot", ["_place"], previous=["login"])
    turns = held.where(~F.col("login").eqNullSafe(F.col("previous_login"))).select(*feed.columns)
    ended = along_keys(turns, ["account_id"], "_slot", ["_place"], following=["change_seq"])
    return ended.where(F.col("login").isNotNull()).select(
        "login", "account_id", F.col("change_seq").alias("from_seq"), F.col("following_change_seq").alias("to_seq"))


def overlaps(periods: DataFrame, first_seq: int, last_seq: int, few: int = FEW_PERIODS) -> DataFrame:
    """Pairs of accounts that hold a login at the same time, from :func:`login_periods`.

    The periods of a login are compared with one another, which for up to ``few`` of them
    costs less than avoiding it would. Those of a busier login meet in blocks of time.
    """
    # One login at most for every ``few`` periods, so these can be sent to every task.
    busy = F.broadcast(periods.groupBy("login").count().where(F.col("count") > few).select("login"))
    # Both sides have the same columns, so the periods are shuffled once.
    rest = periods.join(busy, "login", "left_anti")
    a, b = rest.alias("a"), rest.alias("b")
    met = a.join(b, (F.col("a.login") == F.col("b.login")) & _begins_later() & (
        F.col("a.to_seq").isNull() | F.col("b.from_seq").isNull() | (F.col("b.from_seq") < F.col("a.to_seq"))))
    return _shared_time(met).unionByName(_shared_time(_met_in_blocks(periods.join(busy, "login"), first_seq, last_seq)))


def _begins_later() -> Column:
    """Whether period b, of another account, begins after period a; of equal beginnings the larger account's is later."""
    begin = lambda side: F.struct(F.coalesce(f"{side}.from_seq", F.lit(-(1 << 63))), f"{side}.account_id")
    return (begin("a") < begin("b")) & (F.col("a.account_id") != F.col("b.account_id"))


def _met_in_blocks(periods: DataFrame, first_seq: int, last_seq: int) -> DataFrame:
    """Overlapping periods (a, b) of each login, without comparing those that do not overlap.

    Of two overlapping periods, one begins within the other. A period is cut into
    the few blocks that exactly cover it, each 2^k changes long and starting at a
    multiple of that; a beginning lies in one block of each length. So the two meet
    in one block, and periods of the same login that do not overlap never do.
    """
    # The starting state is moment 0; a period that still lasts ends after the last change.
    begin = F.coalesce(F.col("from_seq") - F.lit(first_seq) + 1, F.lit(0))
    end = F.coalesce(F.col("to_seq") - F.lit(first_seq) + 1, F.lit(last_seq - first_seq + 2))
    held = periods.withColumn("begin", begin).withColumn("end", end)
    cover, blocks = [], []
    for k in range((last_seq - first_seq + 2).bit_length() + 1):
        # Blocks of this length that lie in the period without being part of a longer one that does.
        low, high = F.shiftright(F.col("begin") + ((1 << k) - 1), k), F.shiftright("end", k)
        block = lambda n: F.struct(F.lit(k).alias("k"), n.alias("n"))
        cover += [F.when((low < high) & (low % 2 == 1), block(low)),
                  F.when((low < high) & (high % 2 == 1), block(high - 1))]
        blocks.append(block(F.shiftright("begin", k)))
    a = held.select(*periods.columns, F.explode(F.array_compact(F.array(*cover))).alias("block")).alias("a")
    b = held.select(*periods.columns, F.explode(F.array(*blocks)).alias("block")).alias("b")
    return a.join(b, (F.col("a.login") == F.col("b.login")) & (F.col("a.block") == F.col("b.block")) & _begins_later())


def _shared_time(met: DataFrame) -> DataFrame:
    """The accounts of overlapping periods (a, b) and the changes between which both hold the login."""
    return met.select(
        F.col("a.login").alias("login"), F.least("a.account_id", "b.account_id").alias("account_a"),
        F.greatest("a.account_id", "b.account_id").alias("account_b"), F.col("b.from_seq").alias("from_seq"),
        F.least("a.to_seq", "b.to_seq").alias("to_seq"))


def login_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Login names that two accounts held at the same time, and from which change to which."""
    changes = _changes(spark, root)
    first, last = changes.agg(F.min("change_seq"), F.max("change_seq")).first()
    periods = stage(login_periods(table(spark, root, "accounts"), changes), work_dir(spark, "login_conflicts"))
    return overlaps(periods, first or 0, last or 0)


def table_publish(spark: SparkSession, root: str) -> DataFrame:
    """Accounts published as a catalog table in a fresh database; created in skip mode,
    then replaced from its own rows; read back."""
    out = work_dir(spark, "table_publish")
    db = f"strata_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{out}/warehouse'")
    name = f"{db}.accounts"
    rows = table(spark, root, "accounts")
    K.publish_table(spark, rows, name, "skip")
    K.publish_table(spark, rows, name, "skip")
    K.publish_table(spark, spark.table(name), name, "replace", staging_path=f"{out}/staging")
    return spark.table(name).select(*ACCOUNT_COLUMNS)


def with_uuid(spark: SparkSession, root: str) -> DataFrame:
    """A random version-4 UUID per account, stored once so every later read agrees."""
    accounts = table(spark, root, "accounts", ["account_id"])
    return stage(K.with_uuid(accounts), work_dir(spark, "with_uuid"))


def salted_row_keys(spark: SparkSession, root: str) -> DataFrame:
    """16-byte salted row key per account from its id and update time, as hex."""
    accounts = table(spark, root, "accounts", ["account_id", "updated_at"])
    key = salted_row_key("account_id", epoch_millis("updated_at"))
    return accounts.select("account_id", F.lower(F.hex(key)).alias("row_key_hex"))


def table_to_text(spark: SparkSession, root: str) -> DataFrame:
    """Accounts as ``id<TAB>account<TAB>passwd`` lines (nulls as ``null``), read back."""
    accounts = table(spark, root, "accounts", ["account_id", "info_account", "info_passwd"])
    out = work_dir(spark, "table_to_text")
    accounts.select(delimited_line(["account_id", "info_account", "info_passwd"]).alias("value")) \
        .write.mode("overwrite").option("lineSep", "\n").text(out)
    return read_text(spark, out).select(F.col("value").alias("line"))


def dataset_copy(spark: SparkSession, root: str) -> DataFrame:
    """The account export copied to a new folder, read back from the copy."""
    out = work_dir(spark, "dataset_copy")
    copied = copy_dataset(spark, f"{root.rstrip('/')}/account_lines.parquet", out)
    return copied.select("path", "offset", "line")


def valid_account_records(lines: DataFrame) -> DataFrame:
    """Valid export lines as ``(path, offset, *14 columns)``."""
    return parse_account_tsv(lines).where(F.col("reason").isNull()).drop("reason")


def account_latest_export(spark: SparkSession, root: str) -> DataFrame:
    """Per inner account id, the valid exported record last in (path, offset) order."""
    recs = valid_account_records(table(spark, root, "account_lines", ["path", "offset", "line"]))
    latest = K.latest_per_key(recs, ["inner_account_id"], ["path", "offset"])
    return latest.select(*ACCOUNT_TSV_COLUMNS)


def field_changes(lines: DataFrame) -> DataFrame:
    """Fields that differ between each valid export line and the one before it of the same
    inner account id, in (path, offset) order; one row for each field."""
    fields = ACCOUNT_TSV_COLUMNS[1:]
    records = valid_account_records(lines).select(
        "inner_account_id", "path", "offset", F.struct(*fields).alias("now"))
    linked = along_keys(records, ["inner_account_id"], "path", ["path", "offset"], previous=["now"])
    both = linked.where(F.col("previous_now").isNotNull())
    changed = F.array(*[F.when(F.col(f"previous_now.{f}") != F.col(f"now.{f}"), F.struct(
        F.lit(f).alias("field"), F.col(f"previous_now.{f}").alias("old_value"), F.col(f"now.{f}").alias("new_value")))
        for f in fields])
    return both.select("inner_account_id", "path", "offset", F.explode(F.array_compact(changed)).alias("_c")) \
        .select("inner_account_id", "path", "offset", "_c.*")


def account_field_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every field that changed between one export of an account and its next."""
    return field_changes(table(spark, root, "account_lines", ["path", "offset", "line"]))


UPSERT_SOURCE_CTE = """
WITH s AS (SELECT account_id, info_account, info_passwd, changed_at AS updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY change_seq DESC) AS rn
  FROM account_changes WHERE account_id IS NOT NULL AND op = 'upsert') WHERE rn = 1)
"""

KEYED_UPSERT_SQL = UPSERT_SOURCE_CTE + """
SELECT account_id, info_account, info_passwd, updated_at FROM accounts
WHERE account_id NOT IN (SELECT account_id FROM s)
UNION ALL SELECT account_id, info_account, info_passwd, updated_at FROM s
"""

KEYED_UPSERT_COLUMNS_SQL = UPSERT_SOURCE_CTE + """
SELECT coalesce(a.account_id, s.account_id) AS account_id, a.info_account,
       CASE WHEN s.account_id IS NOT NULL THEN s.info_passwd ELSE a.info_passwd END AS info_passwd,
       CASE WHEN s.account_id IS NOT NULL THEN s.updated_at ELSE a.updated_at END AS updated_at
FROM accounts a FULL OUTER JOIN s ON a.account_id = s.account_id
"""

KEYED_DELETE_WHERE_SQL = """
SELECT account_id, info_account, info_passwd, updated_at FROM accounts
WHERE info_account IS NULL OR length(info_account) <= 10
"""

APPLY_ACCOUNT_CHANGES_SQL = """
WITH c AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY change_seq DESC) AS rn
  FROM account_changes WHERE account_id IS NOT NULL) WHERE rn = 1)
SELECT account_id, info_account, info_passwd, updated_at FROM accounts
WHERE account_id NOT IN (SELECT account_id FROM c)
UNION ALL SELECT account_id, info_account, info_passwd, changed_at FROM c WHERE op = 'upsert'
"""

DAILY_ACCOUNT_SNAPSHOTS_SQL = """
WITH ch AS (SELECT account_id, change_seq, op, (changed_at AT TIME ZONE 'UTC')::DATE AS day
            FROM account_changes WHERE account_id IS NOT NULL),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM ch),
dec AS (SELECT d.day, c.account_id, arg_max(c.op, c.change_seq) AS op
        FROM days d JOIN ch c ON c.day <= d.day GROUP BY d.day, c.account_id)
SELECT d.day,
  ((SELECT count(*) FROM accounts)
   - (SELECT count(*) FROM dec x WHERE x.day = d.day AND x.op = 'delete'
        AND x.account_id IN (SELECT account_id FROM accounts))
   + (SELECT count(*) FROM dec x WHERE x.day = d.day AND x.op = 'upsert'
        AND x.account_id NOT IN (SELECT account_id FROM accounts)))::BIGINT AS live_accounts
FROM days d
"""

TABLE_PUBLISH_SQL = "SELECT account_id, info_account, info_passwd, updated_at FROM accounts"

SALTED_ROW_KEYS_SQL = """
SELECT account_id,
  lower(hex(substr(md5(unhex(printf('%08x%08x', account_id & 4294967295,
                                     (epoch_us(updated_at) // 1000) & 4294967295))), 1, 8)))
  || printf('%016x', account_id) AS row_key_hex
FROM accounts
"""

TABLE_TO_TEXT_SQL = """
SELECT concat_ws(chr(9), account_id::VARCHAR, coalesce(info_account, 'null'),
                 coalesce(info_passwd, 'null')) AS line
FROM accounts
"""

DATASET_COPY_SQL = 'SELECT path, "offset", line FROM account_lines'

ACCOUNT_LATEST_EXPORT_SQL = """
WITH f AS (SELECT path, "offset",
             string_split(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END,
                          chr(9)) AS f
           FROM account_lines),
v AS (SELECT path, "offset", TRY_CAST(trim(f[1]) AS BIGINT) AS inner_account_id, f FROM f
      WHERE len(f) = 14 AND regexp_full_match(trim(f[1]), '[0-9]+')),
r AS (SELECT *, row_number() OVER (PARTITION BY inner_account_id ORDER BY path DESC, "offset" DESC)
             AS rn FROM v WHERE inner_account_id IS NOT NULL)
SELECT inner_account_id, f[2] AS account_id, f[3] AS custom_id, f[4] AS custom_cname,
       f[5] AS account_type, f[6] AS is_internal, f[7] AS first_login_date, f[8] AS last_date,
       f[9] AS account_mode, f[10] AS is_special_line, f[11] AS account_status,
       f[12] AS custom_type_id, f[13] AS iwind_type, f[14] AS has_auxiliary
FROM r WHERE rn = 1
"""

ACCOUNT_FEED_CTE = """
WITH feed AS (SELECT account_id, NULL::BIGINT AS seq, 'upsert' AS op, info_account, info_passwd, updated_at FROM accounts
              UNION ALL SELECT DISTINCT account_id, change_seq, op, info_account, info_passwd, changed_at
              FROM account_changes WHERE account_id IS NOT NULL)
"""

ACCOUNT_HISTORY_SQL = ACCOUNT_FEED_CTE + """
, f AS (SELECT *, (count(*) FILTER (op = 'upsert') OVER w)::INT AS version_no, lead(seq) OVER w AS to_seq
        FROM feed WINDOW w AS (PARTITION BY account_id ORDER BY seq NULLS FIRST))
SELECT account_id, version_no, seq AS from_seq, to_seq, info_account, info_passwd, updated_at FROM f WHERE op = 'upsert'
"""

LOGIN_CONFLICTS_SQL = ACCOUNT_FEED_CTE + """
, held AS (SELECT account_id, seq, CASE WHEN op = 'upsert' THEN info_account END AS login FROM feed),
turns AS (SELECT * FROM (SELECT *, lag(login) OVER (PARTITION BY account_id ORDER BY seq NULLS FIRST) AS before FROM held)
          WHERE login IS DISTINCT FROM before),
p AS (SELECT *, lead(seq) OVER (PARTITION BY account_id ORDER BY seq NULLS FIRST) AS until FROM turns)
SELECT a.login, a.account_id AS account_a, b.account_id AS account_b, greatest(a.seq, b.seq) AS from_seq,
       least(a.until, b.until) AS to_seq
FROM p a JOIN p b ON a.login = b.login AND a.account_id < b.account_id
  AND (a.seq IS NULL OR b.until IS NULL OR a.seq < b.until) AND (b.seq IS NULL OR a.until IS NULL OR b.seq < a.until)
"""

ACCOUNT_FIELD_CHANGES_SQL = """
WITH f AS (SELECT path, "offset",
             string_split(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END, chr(9)) AS f
           FROM account_lines),
v AS (SELECT path, "offset", TRY_CAST(trim(f[1]) AS BIGINT) AS inner_account_id, f FROM f
      WHERE len(f) = 14 AND regexp_full_match(trim(f[1]), '[0-9]+')),
w AS (SELECT *, lag(f) OVER (PARTITION BY inner_account_id ORDER BY path, "offset") AS before
      FROM v WHERE inner_account_id IS NOT NULL),
c AS (SELECT *, unnest(range(2, 15)) AS k FROM w WHERE before IS NOT NULL)
SELECT inner_account_id, path, "offset",
       ['account_id', 'custom_id', 'custom_cname', 'account_type', 'is_internal', 'first_login_date', 'last_date',
        'account_mode', 'is_special_line', 'account_status', 'custom_type_id', 'iwind_type', 'has_auxiliary'][k - 1] AS field,
       before[k] AS old_value, f[k] AS new_value
FROM c WHERE f[k] <> before[k]
"""
