"""Task-tree operators over a snapshot of nodes ``path, payload, version, mtime, ephemeral_owner``.

The tree is a flat table of absolute paths, so a subtree scan is a prefix
filter (pushed to Parquet) and depth is a segment count; nothing recurses.
Picking a task is a query on a snapshot and gives no mutual exclusion; updates
produce a new snapshot and never overwrite their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logflow.functions import task_payload as tp


def nodes_at_depth(nodes: DataFrame, root: str, depth: int = 3) -> DataFrame:
    """Nodes exactly ``depth`` levels below ``root``: ``path, payload, segments``."""
    prefix = tp.normalize_root(root) + "/"
    under = nodes.filter(F.col("path").startswith(prefix))
    return under.filter(tp.is_task_node(F.col("path"), root, depth)).select(
        "path", "payload", tp.segments_below(F.col("path"), root).alias("segments")
    )


def task_nodes(nodes: DataFrame, root: str) -> DataFrame:
    """Task nodes with all columns plus ``state``, ``grp``, ``task`` and ``slot``."""
    prefix = tp.normalize_root(root) + "/"
    segs = tp.segments_below(F.col("path"), root)
    return (
        nodes.filter(F.col("path").startswith(prefix))
        .filter(tp.is_task_node(F.col("path"), root))
        .withColumn("state", tp.payload_state(F.col("payload")))
        .withColumn("grp", segs[0])
        .withColumn("task", segs[1])
        .withColumn("slot", segs[2])
    )


def pending_tasks(nodes: DataFrame, root: str) -> DataFrame:
    """Pending task nodes: ``path, payload``."""
    return task_nodes(nodes, root).filter(F.col("state") == tp.PENDING).select("path", "payload")


def free_pending(nodes: DataFrame, held: DataFrame, root: str) -> DataFrame:
    """Pending task nodes whose path no holder has registered (exact path match)."""
    return pending_tasks(nodes, root).join(
        held.select("path").distinct(), "path", "left_anti"
    )


def next_tasks(nodes: DataFrame, held: DataFrame, root: str, k: int = 10) -> DataFrame:
    """The first ``k`` free pending tasks in path order: ``rank, path, payload``.

    ``orderBy(...).limit(k)`` plans as a top-k per task merged on one task, so
    only ``k`` rows per task move.
    """
    top = free_pending(nodes, held, root).orderBy("path").limit(k)
    w = Window.orderBy("path")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "path", "payload")


def pick_task(nodes: DataFrame, held: DataFrame, root: str) -> DataFrame:
    """The first free pending task in path order (zero or one row): ``path, payload``."""
    return free_pending(nodes, held, root).orderBy("path").limit(1)


def mark_handled(nodes: DataFrame, done: DataFrame) -> DataFrame:
    """Set ``is_handle`` to 1 on pending nodes named by ``done.path`` (exact match).

    Marked rows also get ``version + 1``; all other rows are unchanged, so running
    it again on its own output changes nothing.  ``done`` is reduced to its
    distinct paths before the join.
    """
    targets = done.select("path").distinct().withColumn("_done", F.lit(True))
    j = nodes.join(targets, "path", "left")
    marked = F.coalesce(F.col("_done"), F.lit(False)) & (
        tp.payload_state(F.col("payload")) == tp.PENDING
    )
    return j.select(
        "path",
        F.when(marked, tp.mark_handled_payload(F.col("payload")))
        .otherwise(F.col("payload"))
        .alias("payload"),
        F.when(marked, F.col("version") + 1).otherwise(F.col("version")).cast("int").alias("version"),
        "mtime",
        "ephemeral_owner",
    )


def ancestors(path) -> F.Column:
    """All proper ancestor paths of an absolute path (``/a/b/c`` -> ``/a``, ``/a/b``)."""
    segs = F.split(F.substr(path, F.lit(2)), "/", -1)
    return F.transform(
        F.slice(segs, 1, F.size(segs) - 1),
        lambda _, i: F.concat(F.lit("/"), F.array_join(F.slice(segs, 1, i + 1), "/")),
    )


def purge_handled(nodes: DataFrame, root: str) -> DataFrame:
    """Drop handled task nodes that have no descendant; keep every other row unchanged.

    Descendants are found by exploding each node's ancestors (bounded by the
    tree depth) into the set of paths that have one, then an anti join.
    """
    with_kids = (
        nodes.select(F.explode(ancestors(F.col("path"))).alias("path")).distinct()
    )
    prefix = tp.normalize_root(root) + "/"
    is_handled_task = (
        F.col("path").startswith(prefix)
        & tp.is_task_node(F.col("path"), root)
        & (tp.payload_state(F.col("payload")) == tp.HANDLED)
    )
    doomed = nodes.filter(is_handled_task).select("path").join(with_kids, "path", "left_anti")
    return nodes.join(doomed, "path", "left_anti")


def backlog_by_group(nodes: DataFrame, held: DataFrame, root: str) -> DataFrame:
    """Per (group, task): slots by state, held pending slots and the oldest pending slot."""
    held_paths = held.select("path").distinct().withColumn("_held", F.lit(True))
    t = task_nodes(nodes, root).join(held_paths, "path", "left")
    pending = F.col("state") == tp.PENDING
    return t.groupBy("grp", "task").agg(
        F.count(F.lit(1)).alias("n_slots"),
        F.count_if(pending).alias("n_pending"),
        F.count_if(F.col("state") == tp.HANDLED).alias("n_handled"),
        F.count_if(F.col("state") == tp.INVALID).alias("n_invalid"),
        F.count_if(pending & F.coalesce(F.col("_held"), F.lit(False))).alias("n_held"),
        F.min(F.when(pending, F.col("slot"))).alias("oldest_pending"),
    )


def slot_gaps(nodes: DataFrame, root: str) -> DataFrame:
    """Hours without a node between a task's first and last slot: ``grp, task, gap_start, gap_end, n_missing``.

    One row per unbroken run of hours.  Nodes whose name is no ``yyyy.MM.dd.HH`` are ignored.
    """
    hour = F.when(F.col("slot").rlike(r"\A[0-9]{4}(\.[0-9]{2}){3}\z"), F.try_to_timestamp(F.concat("slot", F.lit("Z")), F.lit("yyyy.MM.dd.HHX")))
    slots = task_nodes(nodes, root).select("grp", "task", hour.alias("hour")).where("hour is not null").distinct()
    following = F.lead("hour").over(Window.partitionBy("grp", "task").orderBy("hour"))  # a task has one slot per hour
    gaps = slots.withColumn("next", following).withColumn("n_missing", F.expr("(unix_seconds(next) - unix_seconds(hour)) div 3600 - 1"))
    an_hour = F.expr("INTERVAL 1 HOUR")
    return gaps.where("n_missing > 0").select("grp", "task", (F.col("hour") + an_hour).alias("gap_start"), (F.col("next") - an_hour).alias("gap_end"), "n_missing")


def stale_locks(nodes: DataFrame, locks: DataFrame, root: str) -> DataFrame:
    """Locks that guard nothing runnable: ``path, owner, session_id, reason``.

    reason is the first of missing, not_task, handled, invalid; locks on
    pending task nodes give no row.
    """
    prefix = tp.normalize_root(root) + "/"
    info = nodes.select(
        "path",
        F.lit(True).alias("_exists"),
        (F.col("path").startswith(prefix) & tp.is_task_node(F.col("path"), root)).alias("_task"),
        tp.payload_state(F.col("payload")).alias("_state"),
    )
    j = locks.join(info, "path", "left")
    reason = (
        F.when(F.col("_exists").isNull(), F.lit("missing"))
        .when(~F.col("_task"), F.lit("not_task"))
        .when(F.col("_state") == tp.HANDLED, F.lit("handled"))
        .when(F.col("_state") == tp.INVALID, F.lit("invalid"))
    )
    return j.select("path", "owner", "session_id", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def payload_validation(nodes: DataFrame, root: str) -> DataFrame:
    """Task nodes whose payload is neither pending nor handled, with the reason."""
    t = nodes.filter(F.col("path").startswith(tp.normalize_root(root) + "/")).filter(
        tp.is_task_node(F.col("path"), root)
    )
    return t.select("path", "payload", tp.payload_problem(F.col("payload")).alias("problem")).filter(
        F.col("problem").isNotNull()
    )


def orphans(nodes: DataFrame) -> DataFrame:
    """Nodes of two or more segments whose parent path is not itself a node."""
    parent = F.regexp_extract(F.col("path"), r"\A(.+)/[^/]*\z", 1)
    deep = F.size(F.split(F.substr(F.col("path"), F.lit(2)), "/", -1)) >= 2
    kids = nodes.filter(F.col("path").startswith("/") & deep).select(
        "path", parent.alias("missing_parent")
    )
    present = nodes.select(F.col("path").alias("missing_parent"))
    return kids.join(present, "missing_parent", "left_anti").select("path", "missing_parent")


def subtree_counts(nodes: DataFrame, root: str) -> DataFrame:
    """Per ancestor of task nodes (root, group, task): tasks, pending, handled, invalid.

    Each task node is exploded into its three ancestors; the root's group is
    hot by construction, and the map-side partial aggregate absorbs it.
    """
    r = tp.normalize_root(root)
    t = task_nodes(nodes, root)
    anc = F.array(
        F.lit(r),
        F.concat_ws("/", F.lit(r), F.col("grp")),
        F.concat_ws("/", F.lit(r), F.col("grp"), F.col("task")),
    )
    return (
        t.select(F.explode(anc).alias("path"), "state")
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("n_tasks"),
            F.count_if(F.col("state") == tp.PENDING).alias("n_pending"),
            F.count_if(F.col("state") == tp.HANDLED).alias("n_handled"),
            F.count_if(F.col("state") == tp.INVALID).alias("n_invalid"),
        )
    )


def completion_latency(nodes: DataFrame, completions: DataFrame, root: str) -> DataFrame:
    """Per (group, task): completed tasks, mean and max hours from slot start to first report."""
    t = task_nodes(nodes, root).select("path", "grp", "task", "slot")
    first_done = completions.groupBy("path").agg(F.min("finished_at").alias("done_at"))
    slot_start = F.try_to_timestamp(
        F.concat(F.col("slot"), F.lit(" +00:00")), F.lit("yyyy.MM.dd.HH XXX")
    )
    hours = (F.unix_micros("done_at") - F.unix_micros(slot_start)) / 3_600_000_000.0
    return (
        t.join(first_done, "path", "inner")
        .select("grp", "task", hours.alias("latency_h"))
        .groupBy("grp", "task")
        .agg(
            F.count(F.lit(1)).alias("n_completed"),
            F.avg("latency_h").alias("mean_latency_h"),
            F.max("latency_h").alias("max_latency_h"),
        )
    )
