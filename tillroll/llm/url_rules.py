"""Allow and block rules for URLs, matched by a sorted sweep over intervals.

A host written backwards ("org.example.www.") begins with the keys of all its parent
domains, so a rule's host covers one interval of the sorted keys, and intervals nest.
The sweep meets URLs and the ends of intervals in key order and knows the stack of hosts
that are open at each URL. A second sweep does the same for the paths of those hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.staging import staged

#: Sorts after every string that continues an interval's beginning.
_AFTER = "\U0010ffff"


def url_host(url: Column) -> Column:
    """What lies between ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """The host's labels backwards, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(points: DataFrame, spans: DataFrame, by: str, at: str, value: str) -> DataFrame:
    """Adds to each point the value of the innermost span around its ``at``, within its ``by``.

    ``spans`` has ``by``, ``at`` (the common beginning of what it covers), ``value`` and
    ``outer``, the value of the span around it. Points and the ends of spans are cut into
    ranges of their common order, points with the same ``at`` also by their ``row``. Each
    range is swept on its own, beginning with what the ranges before it left open.
    """
    begins = spans.select(by, F.col(at).alias("_at"), F.col(value).alias("_value"))
    ends = spans.select(by, F.concat(F.col(at), F.lit(_AFTER)).alias("_at"), F.col("outer").alias("_value"))
    bounds = begins.unionByName(ends).select(by, "_at", F.struct(F.col(by).alias("within"), "_value").alias("_open"))
    met = points.withColumns({"_at": F.col(at), "_point": F.lit(True)}).unionByName(bounds, allowMissingColumns=True)
    order = [F.col(by), F.col("_at"), F.asc_nulls_first("_point")]
    ranges = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = staged(met.repartitionByRange(ranges, *order, "row").withColumn("_range", F.spark_partition_id()), "sweep")

    last = F.max_by("_open", F.when(F.col("_open").isNotNull(), F.struct(by, "_at")))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each range
    left_open = met.groupBy("_range").agg(last.alias("_last")).select("_range", F.last("_last", True).over(earlier).alias("_before"))
    so_far = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    swept = met.withColumn("_open", F.last("_open", True).over(so_far)).where("_point").join(F.broadcast(left_open), "_range")
    found = F.coalesce("_open", "_before")
    return swept.withColumn(value, F.when(found["within"] == F.col(by), found["_value"])).drop("_range", "_at", "_point", "_open", "_before")


def _host_spans(rules: DataFrame) -> DataFrame:
    """A span for each host with rules; its value is the stack of such hosts, innermost first."""
    hosts = rules.select(F.col("rule_key").alias("key")).distinct()
    labels = F.split(F.expr("substring(key, 1, length(key) - 1)"), r"\.")
    parts = hosts.withColumn("labels", labels).withColumn("n", F.explode(F.sequence(F.lit(1), F.size("labels"))))
    parts = parts.withColumn("part", F.concat(F.array_join(F.slice("labels", 1, F.col("n")), "."), F.lit(".")))
    known = hosts.select(F.col("key").alias("part"))
    stacks = parts.join(known, "part").groupBy("key").agg(F.collect_list(F.struct("n", "part")).alias("found"))
    stack = F.transform(F.sort_array("found", asc=False), lambda x: x["part"])
    return stacks.select(
        F.substring_index("key", ".", 1).alias("top"), "key", stack.alias("stack"), F.slice(stack, 2, F.size(stack)).alias("outer")
    )


def _path_spans(rules: DataFrame) -> DataFrame:
    """A span for each rule among the paths of its host."""
    one = rules.groupBy("rule_key", "rule_path").agg(F.max(F.struct(F.length("rule").alias("size"), "rule", "verdict")).alias("found"))
    shorter = one.select("rule_key", F.col("rule_path").alias("part"), F.col("found").alias("around"))
    parts = one.where("rule_path != ''").select(
        "rule_key", "rule_path", F.explode(F.sequence(F.lit(0), F.length("rule_path") - 1)).alias("n")
    ).withColumn("part", F.expr("substring(rule_path, 1, n)"))
    outer = parts.join(shorter, ["rule_key", "part"]).groupBy("rule_key", "rule_path").agg(F.max_by("around", "n").alias("outer"))
    nothing = F.struct(F.lit(0).alias("size"), F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    return one.join(outer, ["rule_key", "rule_path"], "left").select(
        "rule_key", F.col("rule_path").alias("path"), "found", F.coalesce("outer", nothing).alias("outer")
    )


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row with a ``url``.

    ``rules`` has ``rule`` ("example.org/en/": a host, then the beginning of a path) and
    ``verdict``. A rule fits its host and all subdomains if the path begins with the rule's.
    The longest rule wins, then the one with the longer host; without one, ``rule`` is null
    and the verdict is ``otherwise``. A null url, or one without ``://``, has an empty host
    and path. Of rules given twice, the larger verdict by name holds. Repeated rows and
    null ids are judged as they come.
    """
    host = F.lower(F.substring_index("rule", "/", 1))
    rules = rules.where("rule is not null").select(
        "rule", "verdict", host_key(host).alias("rule_key"), F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)").alias("rule_path")
    )
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    # stored, so a task that runs again finds each page under the same number
    urls = staged(urls.withColumn("row", F.monotonically_increasing_id()), "page-addresses")
    urls = urls.withColumn("key", host_key(F.col("host"))).withColumn("top", F.substring_index("key", ".", 1))
    urls = _sweep(urls, _host_spans(rules), "top", "key", "stack")
    of_hosts = urls.select("page_id", "host", "path", "row", F.explode_outer("stack").alias("rule_key"))
    found = _sweep(of_hosts, _path_spans(rules), "rule_key", "path", "found")
    longest = F.max(F.when(F.col("found.rule").isNotNull(), F.struct("found.size", F.length("rule_key").alias("host_size"), "found.rule", "found.verdict")))
    judged = found.groupBy("row", "page_id", "host", "path").agg(longest.alias("best"))
    return judged.select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
