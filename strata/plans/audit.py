"""File-audit jobs: inventory comparison, transfer verification and status,
hash-chain verification of receipt ledgers, and the cloud budget monitor."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T
from pyspark.sql.functions import pandas_udf

from strata.functions.dates import date_literal, timestamp_ntz_literal
from strata.functions.jsonx import is_json_object
from strata.functions.ratios import ratio
from strata.operators.versioning import dense_key, latest_per_key
from strata.settings import DEFAULT_AS_OF, DEFAULT_RUN_TS
from strata.sources.sinks import append_run, run_location
from strata.sources.tables import read_table

INVENTORY_COLUMNS = ["category", "filepath", "filename", "target_key", "sha256", "size_bytes"]
GENESIS_HASH = "0" * 64
DEFAULT_MAX_RETRY = 3
SIZE_TOLERANCE_BYTES = 1024


# ---------------------------------------------------------------- file inventories

def source_inventory(inventory: DataFrame) -> DataFrame:
    """Source-side files; receipts are deduplicated by file name, the copy
    with the lowest file path winning.  Other categories keep every row."""
    source = inventory.where(F.col("side") == "source").select(*INVENTORY_COLUMNS)
    is_receipt = F.coalesce(F.col("category") == "receipts", F.lit(False))
    receipts = latest_per_key(source.where(is_receipt), ["filename"], [F.col("filepath").asc_nulls_last()])
    return source.where(~is_receipt).unionByName(receipts)


def target_inventory(inventory: DataFrame) -> DataFrame:
    return inventory.where(F.col("side") == "target").select("target_key", "sha256", "size_bytes")


def inventory_diff(inventory: DataFrame) -> DataFrame:
    """Source files to copy: 'missing' when no target object has the key,
    'hash_mismatch' when none of the target objects with the key has an equal hash."""
    source = source_inventory(inventory)
    target = target_inventory(inventory)
    same = target.select(F.col("target_key").alias("_k"), F.col("sha256").alias("_h")).distinct()
    changed = source.join(same, (source.target_key == same._k) & (source.sha256 == same._h), "left_anti")
    present = target.select(F.col("target_key").alias("_k")).distinct().withColumn("_present", F.lit(True))
    j = changed.join(present, changed.target_key == present._k, "left")
    reason = F.when(F.col("_present"), "hash_mismatch").otherwise("missing")
    return j.select("filepath", "filename", "target_key", "sha256", "size_bytes", reason.alias("reason"))


def transfer_verification(inventory: DataFrame) -> DataFrame:
    """Each source file against each target object with its key: by stored
    hash, or by size (< 1,024 bytes apart) when the target stored no hash."""
    source = source_inventory(inventory)
    target = target_inventory(inventory).select(
        F.col("target_key").alias("_k"), F.col("sha256").alias("target_sha256"),
        F.col("size_bytes").alias("target_size"), F.lit(True).alias("_found"))
    j = source.join(target, source.target_key == target._k, "left")
    hash_ok = F.coalesce(F.col("target_sha256").isNotNull() & (F.col("target_sha256") == F.col("sha256")),
                         F.lit(False))
    size_ok = F.abs(F.col("size_bytes") - F.col("target_size")) < SIZE_TOLERANCE_BYTES
    verified = F.when(F.col("_found").isNull(), F.lit(False)).otherwise(
        F.coalesce(hash_ok | (F.col("target_sha256").isNull() & size_ok), F.lit(False)))
    return j.select("filepath", "target_key", F.col("sha256").alias("source_sha256"), "target_sha256",
                    F.col("size_bytes").alias("source_size"), "target_size", hash_ok.alias("hash_ok"),
                    size_ok.alias("size_ok"), verified.alias("verified"))


# ---------------------------------------------------------------- transfers

def transfer_status(events: DataFrame, default_max_retry: int = DEFAULT_MAX_RETRY) -> DataFrame:
    """Current status, ordered history, attempts and receipt per transfer.

    Exact repeated events count once.  A failure turns ALERTED once attempts
    (FAILED or ALERTED events) reach the transfer's max_retry."""
    e = events.distinct()
    event = F.struct(F.col("timestamp").alias("timestamp"), F.col("status").alias("status"),
                     F.col("detail").alias("detail"))
    latest = F.max(F.struct("timestamp", "status", "detail", "session", "size_bytes"))
    g = e.groupBy("invoice_id").agg(
        F.sort_array(F.collect_list(event)).alias("history"),
        F.count_if(F.col("status").isin("FAILED", "ALERTED")).cast("int").alias("attempts"),
        F.max("max_retry").alias("_max_retry"),
        latest.alias("_latest"),
        F.max(F.col("status") == "COMPLETED").alias("_completed"))
    max_retry = F.coalesce(F.col("_max_retry"), F.lit(default_max_retry)).cast("int")
    status = F.col("_latest.status")
    current = F.when((status == "FAILED") & (F.col("attempts") >= max_retry), "ALERTED").otherwise(status)
    return g.select(
        "invoice_id", F.col("_latest.session").alias("session"), current.alias("current_status"), "attempts",
        max_retry.alias("max_retry"),
        F.when(F.col("_completed"), F.concat(F.lit("RCPT-"), F.col("invoice_id"))).alias("receipt_id"),
        F.col("_latest.size_bytes").alias("size_bytes"), F.col("_latest.timestamp").alias("last_update"),
        "history")


def batch_summary(status: DataFrame) -> DataFrame:
    """Transfers per batch (session): completed, failed, in flight and bytes moved by completed ones."""
    done = F.col("current_status").isin("COMPLETED", "RECEIPTED")
    failed = F.col("current_status").isin("FAILED", "ALERTED")
    return status.groupBy("session").agg(
        F.count(F.lit(1)).alias("total_transfers"), F.count_if(done).alias("completed"),
        F.count_if(failed).alias("failed"),
        F.count_if(~F.coalesce(done | failed, F.lit(False))).alias("in_flight"),
        F.coalesce(F.sum(F.when(done, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("completed_bytes"))


# ---------------------------------------------------------------- hash-linked ledgers

def canonical_block_json_udf():
    """An Arrow-batched UDF giving each block's JSON object without
    block_hash, keys sorted, separators ', ' and ': ', non-ASCII escaped as
    \\uXXXX; null when the text is not a JSON object.  Built in a closure so
    executors receive it by value and need no copy of this package."""
    import json as _json

    def canonical(text):
        if text is None:
            return None
        try:
            block = _json.loads(text)
        except ValueError:
            return None
        if not isinstance(block, dict):
            return None
        block.pop("block_hash", None)
        return _json.dumps(block, sort_keys=True)

    @pandas_udf(T.StringType())
    def canonical_block_json(texts: pd.Series) -> pd.Series:
        return texts.map(canonical)

    return canonical_block_json


def verify_hash_chain(blocks: DataFrame) -> DataFrame:
    """Per ledger: VALID when every block links to its predecessor's hash (64
    zeros for the first) and carries the SHA-256 of its own canonical JSON;
    else BROKEN.  valid_blocks counts blocks before the first invalid one.

    Blocks get one global ordinal over (ledger, key) from a range-partitioned
    numbering, so the predecessor is an equi-join on ordinal - 1 and a ledger
    of any size is spread over many tasks."""
    b = blocks.select("ledger", "key", "json").dropDuplicates(["ledger", "key"])
    parsed = b.select(
        "ledger", "key",
        F.get_json_object("json", "$.previous_hash").alias("previous_hash"),
        F.get_json_object("json", "$.block_hash").alias("block_hash"),
        F.sha2(canonical_block_json_udf()("json"), 256).alias("computed_hash"),
        is_json_object("json").alias("_is_object"))
    numbered = dense_key(parsed, ["ledger", "key"], "ordinal")
    prev = numbered.select(F.col("ledger").alias("_p_ledger"), (F.col("ordinal") + 1).alias("_p_next"),
                           F.col("block_hash").alias("_p_hash"))
    linked = numbered.join(prev, (numbered.ordinal == prev._p_next) & (numbered.ledger == prev._p_ledger), "left")
    expected_prev = F.when(F.col("_p_next").isNull(), F.lit(GENESIS_HASH)).otherwise(F.col("_p_hash"))
    valid = F.coalesce(F.col("_is_object") & (F.col("previous_hash") == expected_prev)
                       & (F.col("block_hash") == F.col("computed_hash")), F.lit(False))
    per_ledger = linked.groupBy("ledger").agg(
        F.count(F.lit(1)).alias("total_blocks"), F.min("ordinal").alias("_first"),
        F.min(F.when(~valid, F.col("ordinal"))).alias("_first_bad"))
    valid_blocks = F.coalesce(F.col("_first_bad") - F.col("_first"), F.col("total_blocks"))
    status = (F.when(F.col("total_blocks") == 0, "EMPTY")
               .when(F.col("_first_bad").isNull(), "VALID").otherwise("BROKEN"))
    return per_ledger.select("ledger", status.alias("status"), "total_blocks",
                             valid_blocks.cast("bigint").alias("valid_blocks"))


def verify_uploaded_chains(uploads: DataFrame) -> DataFrame:
    """Chains of ledgers whose blocks may have been uploaded again.

    The latest upload of a key is its block.  rewritten_blocks counts the keys
    that ever came with another text, also where the chain is valid again."""
    newest = [F.col("uploaded_at").desc(), F.col("upload_id").desc()]
    chains = verify_hash_chain(latest_per_key(uploads, ["ledger", "key"], newest))
    texts = uploads.groupBy("ledger", "key").agg(F.min("json").alias("least"), F.max("json").alias("most"))
    rewritten = texts.groupBy("ledger").agg(F.count_if(F.col("least") != F.col("most")).alias("rewritten_blocks"))
    return chains.join(rewritten, "ledger")


def latest_blocks(blocks: DataFrame, k: int = 20) -> DataFrame:
    """The k blocks with the highest key per ledger, with the ledger's block total."""
    b = blocks.select("ledger", "key", "json").dropDuplicates(["ledger", "key"])
    w = Window.partitionBy("ledger").orderBy(F.col("key").desc())
    top = b.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    totals = b.groupBy("ledger").agg(F.count(F.lit(1)).alias("total_blocks"))
    return top.join(totals, "ledger").select(
        "ledger", "key", F.get_json_object("json", "$.block_number").try_cast("bigint").alias("block_number"),
        F.get_json_object("json", "$.block_hash").alias("block_hash"), "total_blocks")


# ---------------------------------------------------------------- budget monitor

def budget_status(costs: DataFrame, as_of=DEFAULT_AS_OF, limit: float = 63.0, month_days: int = 31) -> DataFrame:
    """Month-to-date spend per account (from the 1st up to, not including,
    as_of) against a limit: ratio, projection and a four-level status."""
    as_of_col = date_literal(as_of)
    in_window = (F.col("usage_date") >= F.trunc(as_of_col, "month")) & (F.col("usage_date") < as_of_col)
    g = costs.groupBy("account_id").agg(
        F.coalesce(F.sum(F.when(in_window, F.col("amount"))), F.lit(0)).cast("decimal(28,2)")
        .alias("current_spend"))
    day = F.dayofmonth(as_of_col)
    raw_ratio = F.col("current_spend").cast("double") / F.lit(float(limit))
    status = (F.when(raw_ratio >= 0.95, "CRITICAL").when(raw_ratio >= 0.80, "ALERT")
               .when(raw_ratio >= 0.60, "WARNING").otherwise("HEALTHY"))
    return g.select(
        "account_id", "current_spend", F.lit(float(limit)).alias("budget_limit"),
        ratio("current_spend", F.lit(limit).cast("decimal(18,4)"), 4).alias("spend_ratio"),
        F.round(F.col("current_spend") / F.greatest(day, F.lit(1)) * month_days, 2).cast("double")
        .alias("projected_month_end"),
        day.cast("int").alias("days_elapsed"), status.alias("status"))


# ---------------------------------------------------------------- jobs over landed tables

def receipt_inventory_query(spark: SparkSession, folder: str) -> DataFrame:
    return source_inventory(read_table(spark, folder, "file_inventory"))


def inventory_diff_query(spark: SparkSession, folder: str) -> DataFrame:
    return inventory_diff(read_table(spark, folder, "file_inventory"))


def transfer_verification_query(spark: SparkSession, folder: str) -> DataFrame:
    return transfer_verification(read_table(spark, folder, "file_inventory"))


def transfer_status_query(spark: SparkSession, folder: str) -> DataFrame:
    return transfer_status(read_table(spark, folder, "transfer_events"))


def batch_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    return batch_summary(transfer_status(read_table(spark, folder, "transfer_events")))


def uploaded_chains_query(spark: SparkSession, folder: str) -> DataFrame:
    return verify_uploaded_chains(read_table(spark, folder, "ledger_uploads")).select(
        "ledger", "status", "total_blocks", "valid_blocks", "rewritten_blocks")


def hash_chain_query(spark: SparkSession, folder: str) -> DataFrame:
    return verify_hash_chain(read_table(spark, folder, "ledger_blocks"))


def latest_blocks_query(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return latest_blocks(read_table(spark, folder, "ledger_blocks"), k)


def budget_status_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, limit: float = 63.0,
                      out: str | None = None, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Compute the budget status and append this run's status records."""
    status = budget_status(read_table(spark, folder, "cloud_costs"), as_of, limit)
    target = out or run_location(spark, "budget_status")
    return append_run(status.withColumn("checked_at", timestamp_ntz_literal(run_ts)), target).drop("checked_at")


# ---------------------------------------------------------------- reference SQL
# The same results stated in plain SQL (DuckDB dialect) over the landed tables
# registered as views under their names; the tests compare the jobs with them.

RECEIPT_INVENTORY_SQL = """
SELECT category, filepath, filename, target_key, sha256, size_bytes
FROM file_inventory
WHERE side = 'source' AND category IS DISTINCT FROM 'receipts'
UNION ALL
SELECT category, filepath, filename, target_key, sha256, size_bytes
FROM (SELECT *, row_number() OVER (PARTITION BY filename ORDER BY filepath ASC NULLS LAST) AS rn
      FROM file_inventory WHERE side = 'source' AND category = 'receipts')
WHERE rn = 1
"""

INVENTORY_DIFF_SQL = f"""
WITH src AS ({RECEIPT_INVENTORY_SQL}),
     tgt AS (SELECT target_key, sha256 FROM file_inventory WHERE side = 'target')
SELECT s.filepath, s.filename, s.target_key, s.sha256, s.size_bytes,
       CASE WHEN EXISTS (SELECT 1 FROM tgt WHERE tgt.target_key = s.target_key)
            THEN 'hash_mismatch' ELSE 'missing' END AS reason
FROM src s
WHERE NOT EXISTS (SELECT 1 FROM tgt WHERE tgt.target_key = s.target_key AND tgt.sha256 = s.sha256)
"""

TRANSFER_VERIFICATION_SQL = f"""
WITH src AS ({RECEIPT_INVENTORY_SQL}),
     tgt AS (SELECT target_key, sha256, size_bytes FROM file_inventory WHERE side = 'target')
SELECT s.filepath, s.target_key, s.sha256 AS source_sha256, t.sha256 AS target_sha256,
       s.size_bytes AS source_size, t.size_bytes AS target_size,
       coalesce(t.sha256 IS NOT NULL AND t.sha256 = s.sha256, false) AS hash_ok,
       abs(s.size_bytes - t.size_bytes) < 1024 AS size_ok,
       CASE WHEN t.target_key IS NULL THEN false
            ELSE coalesce(t.sha256 = s.sha256 OR (t.sha256 IS NULL AND abs(s.size_bytes - t.size_bytes) < 1024),
                          false) END AS verified
FROM src s LEFT JOIN tgt t ON s.target_key = t.target_key
"""

TRANSFER_STATUS_SQL = """
-- Ties on the latest event resolve to the largest session and size, nulls lowest.
WITH e AS (SELECT DISTINCT * FROM transfer_events),
g AS (
  SELECT invoice_id,
         list({'timestamp': "timestamp", 'status': status, 'detail': detail}
              ORDER BY "timestamp" ASC NULLS FIRST, status ASC NULLS FIRST, detail ASC NULLS FIRST) AS history,
         CAST(count(*) FILTER (WHERE status IN ('FAILED', 'ALERTED')) AS INTEGER) AS attempts,
         CAST(coalesce(max(max_retry), 3) AS INTEGER) AS max_retry,
         arg_max_null(status, ("timestamp", status, coalesce(detail, ''), coalesce(session, ''),
                          coalesce(size_bytes, -1))) AS last_status,
         arg_max_null(session, ("timestamp", status, coalesce(detail, ''), coalesce(session, ''),
                           coalesce(size_bytes, -1))) AS session,
         arg_max_null(size_bytes, ("timestamp", status, coalesce(detail, ''), coalesce(session, ''),
                              coalesce(size_bytes, -1))) AS size_bytes,
         max("timestamp") AS last_update,
         bool_or(status = 'COMPLETED') AS completed
  FROM e GROUP BY invoice_id)
SELECT invoice_id, session,
       CASE WHEN last_status = 'FAILED' AND attempts >= max_retry THEN 'ALERTED' ELSE last_status END
         AS current_status,
       attempts, max_retry,
       CASE WHEN completed THEN 'RCPT-' || invoice_id END AS receipt_id,
       size_bytes, last_update, history
FROM g
"""

BATCH_SUMMARY_SQL = f"""
WITH status AS ({TRANSFER_STATUS_SQL})
SELECT session, count(*) AS total_transfers,
       count(*) FILTER (WHERE current_status IN ('COMPLETED', 'RECEIPTED')) AS completed,
       count(*) FILTER (WHERE current_status IN ('FAILED', 'ALERTED')) AS failed,
       count(*) FILTER (WHERE current_status IS NULL
                        OR current_status NOT IN ('COMPLETED', 'RECEIPTED', 'FAILED', 'ALERTED')) AS in_flight,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE current_status IN ('COMPLETED', 'RECEIPTED')), 0) AS BIGINT)
         AS completed_bytes
FROM status GROUP BY session
"""

LATEST_BLOCKS_SQL = """
SELECT ledger, key, TRY_CAST(json_extract_string(json, '$.block_number') AS BIGINT) AS block_number,
       json_extract_string(json, '$.block_hash') AS block_hash, total_blocks
FROM (SELECT ledger, key, json,
             row_number() OVER (PARTITION BY ledger ORDER BY key DESC) AS rn,
             count(*) OVER (PARTITION BY ledger) AS total_blocks
      FROM ledger_blocks)
WHERE rn <= 20
"""

# Budget status at the default run parameters: as_of 2026-06-30, limit 63.0.
BUDGET_STATUS_SQL = """
WITH s AS (
  SELECT account_id,
         CAST(coalesce(sum(amount) FILTER (WHERE usage_date >= DATE '2026-06-01'
                                          AND usage_date < DATE '2026-06-30'), 0) AS DECIMAL(28, 2))
           AS current_spend
  FROM cloud_costs GROUP BY account_id)
SELECT account_id, current_spend, CAST(63.0 AS DOUBLE) AS budget_limit,
       round(CAST(current_spend AS DOUBLE) / 63.0, 4) AS spend_ratio,
       round(CAST(current_spend AS DOUBLE) / 30 * 31, 2) AS projected_month_end,
       30 AS days_elapsed,
       CASE WHEN CAST(current_spend AS DOUBLE) / 63.0 >= 0.95 THEN 'CRITICAL'
            WHEN CAST(current_spend AS DOUBLE) / 63.0 >= 0.80 THEN 'ALERT'
            WHEN CAST(current_spend AS DOUBLE) / 63.0 >= 0.60 THEN 'WARNING'
            ELSE 'HEALTHY' END AS status
FROM s
"""
