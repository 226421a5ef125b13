"""Allow and block rules for URLs, matched by hashes of host and path expressions.

A URL is expanded into the expressions that a rule for it could have: its last
labels of the host, each with its first parts of the path. They meet the rules
by the first bytes of their digests, whole digests confirm a match, and
the longest rule decides. URLs that no rule could tell apart are judged once.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of a digest that the join compares.
SHORT = 8


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _cut(name: str, mark: str, count: Column) -> Column:
    """``substring_index`` with a count per row."""
    return F.call_function("substring_index", F.col(name), F.lit(mark), count)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", *, otherwise: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages``.

    ``rules`` has host, path and verdict. A rule fits its host and all hosts
    below it if the URL's path begins with the rule's, which must end in ``/``. The
    longest fitting rule wins; among equally long ones that with the longer
    host, then ``block`` over ``allow``. Without a rule the verdict is ``otherwise``.

    Columns of ``pages`` named like the four new ones are replaced.
    """
    bounds = rules.select(
        F.max(F.size(F.split("host", r"\."))).alias("labels"),
        F.max(F.length("path") - F.length(F.replace("path", F.lit("/")))).alias("slashes"),
        F.coalesce(F.bool_and(F.col("path").endswith("/")), F.lit(True)).alias("valid"),
    ).first()
    if not bounds.valid:
        raise ValueError("the path of a rule must end in /")
    labels, slashes = bounds.labels or 1, bounds.slashes or 1

    host, path = url_parts(F.col(url_col))
    parted = pages.drop("rule", "verdict").withColumns({"host": host, "path": path})
    deep = F.length("path") - F.length(F.replace("path", F.lit("/"))) > slashes
    keys = {
        "_tail": F.substring_index("host", ".", -labels),
        "_head": F.when(deep, F.concat(F.substring_index("path", "/", slashes), F.lit("/"))).otherwise(
            F.regexp_extract("path", "^.*/", 0)
        ),
    }
    parted = parted.withColumns(keys)

    sides = parted.select("_tail", "_head").distinct()
    hosts = F.transform(F.sequence(F.lit(1), F.size(F.split("_tail", r"\."))), lambda n: _cut("_tail", ".", -n))
    parts = F.size(F.split("_head", "/")) - 1
    paths = F.when(parts > 0, F.transform(F.sequence(F.lit(1), parts), lambda n: F.concat(_cut("_head", "/", n), F.lit("/"))))
    expanded = sides.withColumn("_host", F.explode(hosts)).withColumn("_path", F.explode(paths))
    expanded = expanded.withColumn("_digest", F.sha2(F.concat("_host", "_path"), 256))

    name = F.concat("host", "path")
    hashed = rules.select(
        F.struct(F.length(name), F.length("host"), F.col("verdict") == "block", name.alias("rule"), "verdict").alias("_rule"),
        F.sha2(name, 256).alias("_full"),
    )
    short = F.substring("_digest", 1, SHORT) == F.substring("_full", 1, SHORT)
    judged = expanded.join(hashed, short & (F.col("_digest") == F.col("_full")))
    judged = judged.groupBy("_tail", "_head").agg(F.max("_rule").alias("_rule"))
    found = parted.join(judged, ["_tail", "_head"], "left")
    verdict = F.coalesce("_rule.verdict", F.lit(otherwise))
    return found.withColumns({"rule": F.col("_rule.rule"), "verdict": verdict}).drop("_tail", "_head", "_rule")
