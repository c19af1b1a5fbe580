"""Bulk operations on a keyed table of binary objects ``(key STRING, data BINARY)``.

Keys compare as exact strings.  A put stores only when the key is absent (the
first put wins), a remove deletes a present key and a get reads it.  Statuses
follow the store's convention: 0 means the operation found what it needed (a put
that stored, a get or remove of a present key), 1 means it did not.

Statuses are always computed from keys and sequence numbers alone; payloads are
joined in once, at the end, by sequence number or key, so large payloads never
travel through a sort or a window.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.running import totals_before
from tallyframe.operators.skew import join_per_key
from tallyframe.workspace import materialize

OPS = ("put", "get", "remove")

# Sequence number standing for "the object as stored before the log": a put before every change.
STORED = -(2**63)

# Changes of one key are scanned in chunks of this many consecutive sequence numbers,
# so no window partition holds more than this many rows even for the hottest key.
DEFAULT_CHUNK = 1 << 20


def is_valid_change() -> Column:
    """op exactly put/get/remove, a key, and data on puts."""
    op = F.col("op")
    return op.isin(*OPS) & F.col("key").isNotNull() & ((op != "put") | F.col("data").isNotNull())


def _requests(changes: DataFrame, op: str) -> DataFrame:
    return changes.filter((F.col("op") == op) & F.col("key").isNotNull())


def _first_request_status(requests: DataFrame, objects: DataFrame, success_when_stored: bool) -> DataFrame:
    """``(seq, key, status)``: 0 for the lowest-seq request of a key meeting the stored condition."""
    stored = objects.select("key", F.lit(True).alias("_stored"))
    firsts = requests.groupBy("key").agg(F.min("seq").alias("_first")).join(stored, "key", "left")
    tagged = join_per_key(requests.select("seq", "key"), firsts, ["key"], ["seq"])
    is_stored = F.coalesce(F.col("_stored"), F.lit(False))
    ok = (F.col("seq") == F.col("_first")) & (is_stored if success_when_stored else ~is_stored)
    return tagged.select("seq", "key", F.when(ok, 0).otherwise(1).cast("int").alias("status"))


def put_if_absent(objects: DataFrame, changes: DataFrame) -> DataFrame:
    """Insert every incoming put whose key is absent; the lowest seq wins; nothing is overwritten."""
    puts = changes.filter((F.col("op") == "put") & F.col("key").isNotNull() & F.col("data").isNotNull())
    # Only keys and sequence numbers are aggregated; the winners' payloads are joined in.
    firsts = puts.groupBy("key").agg(F.min("seq").alias("seq")).join(objects.select("key"), "key", "left_anti")
    added = puts.select("seq", "data").join(firsts, "seq")
    return objects.select("key", "data").unionByName(added.select("key", "data"))


def put_if_absent_results(objects: DataFrame, changes: DataFrame) -> DataFrame:
    """``(seq, key, status)`` per incoming put: 0 when it was stored, 1 otherwise."""
    puts = changes.filter((F.col("op") == "put") & F.col("key").isNotNull() & F.col("data").isNotNull())
    return _first_request_status(puts, objects, success_when_stored=False)


def get_objects(objects: DataFrame, changes: DataFrame) -> DataFrame:
    """``(seq, key, data, status)`` per get request, looked up in the stored table."""
    gets = _requests(changes, "get").select("seq", "key")
    found = gets.join(objects.select("key", "data"), "key", "left")
    return found.select(
        "seq", "key", "data", F.when(F.col("data").isNull(), 1).otherwise(0).cast("int").alias("status")
    )


def remove_objects(objects: DataFrame, changes: DataFrame) -> DataFrame:
    """The stored table without every key named by a remove request."""
    removed = _requests(changes, "remove").select("key")
    return objects.select("key", "data").join(removed, "key", "left_anti")


def remove_results(objects: DataFrame, changes: DataFrame) -> DataFrame:
    """``(seq, key, status)`` per remove request: 0 for the first removal of a stored key."""
    return _first_request_status(_requests(changes, "remove"), objects, success_when_stored=True)


class ChangeLog(NamedTuple):
    """Keys-only result of applying a change log.

    ``state``: ``(key, v)`` for every key seen; ``v`` is the seq of the put whose
    payload the key holds at the end (``STORED`` for the stored object), null
    when absent.  ``outcomes``: ``(seq, key, op, v, status)`` per valid change,
    ``v`` being the payload the key held just before the change.  ``put_data``:
    ``(seq, data)`` of every valid put.
    """

    state: DataFrame
    outcomes: DataFrame
    put_data: DataFrame


def _chunk(width: int) -> Column:
    return F.expr(f"(seq - pmod(seq, {int(width)})) div {int(width)}")


def apply_change_log(objects: DataFrame, changes: DataFrame, chunk_width: int = DEFAULT_CHUNK) -> ChangeLog:
    """Apply ordered put/get/remove requests to ``objects`` without a sequential loop.

    For one key and a change r: let R be the last remove before r.  The key is
    present before r exactly when some put lies between R and r, and it then holds
    the payload of the first such put (the stored object counts as a put before
    the log).  Both are running max/min scans, done in two levels: inside chunks
    of consecutive seq numbers per key, then across the (few) chunk summaries of a
    key, so a key holding a third of the log is still spread over many tasks.
    """
    op, seq = F.col("op"), F.col("seq")
    valid = changes.filter(is_valid_change())
    rows = valid.select("seq", "op", "key").withColumn("chunk", _chunk(chunk_width))

    remove_seq = F.when(op == "remove", seq)
    put_seq = F.when(op == "put", seq)
    in_chunk = Window.partitionBy("key", "chunk")
    before = in_chunk.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("r_loc", F.max(remove_seq).over(before)).withColumn(
        "lr", F.max(remove_seq).over(in_chunk)
    )
    segment = Window.partitionBy("key", "chunk", "r_loc").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("v_loc", F.min(put_seq).over(segment))

    after_last_remove = (op == "put") & (F.col("lr").isNull() | (seq > F.col("lr")))
    summaries = rows.groupBy("key", "chunk").agg(
        F.max(remove_seq).alias("lr"), F.min(F.when(after_last_remove, seq)).alias("fp")
    )
    stored = objects.select(
        "key",
        F.lit(STORED).cast("bigint").alias("chunk"),
        F.lit(None).cast("bigint").alias("lr"),
        F.lit(STORED).cast("bigint").alias("fp"),
    )
    per_key = Window.partitionBy("key").orderBy("chunk")
    upto = per_key.rowsBetween(Window.unboundedPreceding, 0)
    s = summaries.unionByName(stored)
    s = s.withColumn("r_out", F.max("lr").over(upto)).withColumn(
        "seg", F.max(F.when(F.col("lr").isNotNull(), F.col("chunk"))).over(upto)
    )
    since_remove = Window.partitionBy("key", "seg").orderBy("chunk").rowsBetween(Window.unboundedPreceding, 0)
    s = s.withColumn("v_out", F.min("fp").over(since_remove))
    s = s.withColumn("v_in", F.lag("v_out").over(per_key))

    state = s.groupBy("key").agg(F.max_by("v_out", "chunk").alias("v"))

    joined = rows.join(s.filter(F.col("chunk") != STORED).select("key", "chunk", "v_in"), ["key", "chunk"], "left")
    v = F.when(F.col("r_loc").isNotNull(), F.col("v_loc")).otherwise(F.least("v_in", "v_loc"))
    present = v.isNotNull()
    status = F.when(op == "put", F.when(present, 1).otherwise(0)).otherwise(F.when(present, 0).otherwise(1))
    outcomes = joined.select("seq", "key", "op", v.alias("v"), status.cast("int").alias("status"))
    put_data = valid.filter(op == "put").select("seq", "data")
    return ChangeLog(state, outcomes, put_data)


def with_payloads(keyed: DataFrame, objects: DataFrame, put_data: DataFrame, out: str) -> DataFrame:
    """Attach the payload named by ``v`` (a put seq or ``STORED``) to each row of ``keyed``."""
    from_store = keyed.filter(F.col("v") == STORED).join(objects.select("key", F.col("data").alias(out)), "key")
    puts = put_data.select(F.col("seq").alias("_pseq"), F.col("data").alias(out))
    from_puts = keyed.filter(F.col("v") != STORED).join(puts, F.col("v") == F.col("_pseq")).drop("_pseq")
    return from_store.unionByName(from_puts)


def apply_changes(objects: DataFrame, changes: DataFrame, chunk_width: int = DEFAULT_CHUNK) -> DataFrame:
    """The object table after the log: each present key with the payload of its first put since its last remove."""
    log = apply_change_log(objects, changes, chunk_width)
    present = log.state.filter(F.col("v").isNotNull())
    return with_payloads(present, objects, log.put_data, "data").select("key", "data")


def change_outcomes(objects: DataFrame, changes: DataFrame, chunk_width: int = DEFAULT_CHUNK) -> DataFrame:
    """``(seq, status, returned)`` for every change row; invalid rows get null status."""
    log = apply_change_log(objects, changes, chunk_width)
    hits = log.outcomes.filter((F.col("op") == "get") & (F.col("status") == 0)).select("seq", "key", "v")
    returned = with_payloads(hits, objects, log.put_data, "returned").select("seq", "returned")
    statuses = log.outcomes.select("seq", "status")
    return (
        changes.select("seq")
        .join(statuses, "seq", "left")
        .join(returned, "seq", "left")
        .select("seq", "status", "returned")
    )


def object_history(objects: DataFrame, changes: DataFrame, chunk_width: int = DEFAULT_CHUNK) -> DataFrame:
    """``(key, version, from_seq, to_seq, data)``: every version that each object ever had.

    A stored put begins a version and a remove ends it; a stored object is the first version
    of its key, with a null ``from_seq``.  ``to_seq`` is null while a version is present.
    """
    log = apply_change_log(objects, changes, chunk_width)
    done = materialize(log.outcomes.filter((F.col("status") == 0) & (F.col("op") != "get")))
    begun = done.filter(F.col("op") == "put").select("key", F.col("seq").alias("v")).unionByName(
        objects.select("key", F.lit(STORED).cast("bigint").alias("v"))
    )
    numbered = totals_before(begun.withColumn("n", F.lit(1)), "key", "v", ["n"])
    ended = done.filter(F.col("op") == "remove").select("key", "v", F.col("seq").alias("to_seq"))
    versions = numbered.join(ended, ["key", "v"], "left").select(
        "key", "v", (F.col("n_before") + 1).alias("version"), F.when(F.col("v") != STORED, F.col("v")).alias("from_seq"), "to_seq"
    )
    return with_payloads(versions, objects, log.put_data, "data").select("key", "version", "from_seq", "to_seq", "data")


def list_keys(objects: DataFrame, changes: DataFrame, chunk_width: int = DEFAULT_CHUNK) -> DataFrame:
    """Keys present after the log.

    Payloads are read only to tell a put without data (which changes nothing) from
    a valid one; they are dropped at the scan and never shuffled.
    """
    log = apply_change_log(objects.select("key"), changes, chunk_width)
    return log.state.filter(F.col("v").isNotNull()).select("key")


def _digest(c: Column) -> Column:
    return F.struct(F.length(c).alias("n"), F.sha2(c, 256).alias("h"))


def verify_objects(expected: DataFrame, objects: DataFrame, changes: DataFrame, chunk_width: int = DEFAULT_CHUNK) -> DataFrame:
    """``(key, verdict)`` per expected key against the table after the log: equal, different or missing.

    Keys still holding their stored object are equal without reading payloads;
    only replaced payloads are compared, by length and SHA-256.
    """
    log = apply_change_log(objects, changes, chunk_width)
    exp = expected.select("key", _digest(F.col("data")).alias("_e"))
    replaced = log.state.filter(F.col("v").isNotNull() & (F.col("v") != STORED))
    puts = log.put_data.select(F.col("seq").alias("v"), _digest(F.col("data")).alias("_a"))
    actual = replaced.join(puts, "v").select("key", "_a")
    states = log.state.select("key", "v")
    joined = exp.join(states, "key", "left").join(actual, "key", "left")
    verdict = (
        F.when(F.col("v").isNull(), "missing")
        .when(F.col("v") == STORED, "equal")
        .when(F.col("_a") == F.col("_e"), "equal")
        .otherwise("different")
    )
    return joined.select("key", verdict.alias("verdict"))


def kth_smallest(df: DataFrame, column: str, k: int, buckets: int = 1024) -> int:
    """Exact k-th smallest (0-based) integer of ``column`` by repeated histogram narrowing.

    Each pass counts values per bucket of the current range (at most ``buckets``
    small rows reach the driver) and keeps the bucket holding rank k, so a 64-bit
    range needs at most seven passes and no task ever sorts the column.
    """
    x = F.col(column)
    bounds = df.agg(F.min(x), F.max(x)).first()
    lo, hi = int(bounds[0]), int(bounds[1])
    below = 0
    while lo < hi:
        width = -(-(hi - lo + 1) // buckets)
        bucket = F.expr(f"({column} - {lo}) div {width}")
        counts = (
            df.filter((x >= lo) & (x <= hi)).groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("n")).collect()
        )
        for row in sorted(counts, key=lambda r: r["b"]):
            if below + row["n"] > k:
                lo = lo + int(row["b"]) * width
                hi = min(hi, lo + width - 1)
                break
            below += row["n"]
        else:
            raise ValueError("rank out of range")
    return lo
