"""URL filtering by host and path rules.

Each URL is expanded into expressions: every suffix of its host that starts at a
label, joined to the leading parts of its path. Expressions meet the rules in an
equi-join on a short digest prefix, which keeps the join key small; the full
digest then confirms the match. Of several matching rules the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.text import ascii_lower

PREFIX_HEX_DIGITS = 8


def host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_suffixes(name: Column) -> Column:
    """``a.b.c`` gives ``a.b.c``, ``b.c`` and ``c``."""
    labels = F.split(name, r"\.")
    return F.transform(labels, lambda _, i: F.call_function("substring_index", name, F.lit("."), -(i + 1)))


def judge_urls(urls: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """``(id_col, host, path, rule, verdict)`` for every row of ``urls``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains when the URL's
    path starts with the rule's path. The longest fitting rule (host and path together) wins, at equal length
    the one that sorts last; of copies of a rule with different verdicts ``block`` wins. ``rule`` is NULL and the
    verdict ``default`` where none fits. NULL URLs and those without ``://`` have an empty host and path, which
    no rule fits. Repeated rows each get their verdict.
    """
    listed = (rules.where(F.col("host").isNotNull() & (F.col("host") != ""))
              .select(F.concat(ascii_lower(F.col("host")), F.coalesce("path", F.lit(""))).alias("rule"),
                      F.length(F.coalesce("path", F.lit(""))).alias("path_length"), "verdict")
              .groupBy("rule", "path_length").agg(F.max("verdict").alias("verdict"))
              .withColumn("digest", F.sha2("rule", 256))
              .withColumn("short", F.substring("digest", 1, PREFIX_HEX_DIGITS)))
    # One number for each distinct length, so at most as many as the longest URL path has characters.
    lengths = sorted(r[0] for r in listed.select("path_length").distinct().collect())

    pages = urls.select(F.col(id_col), host(F.col(url_col)).alias("host"), path(F.col(url_col)).alias("path"))
    places = pages.where("host != ''").select("host", "path").distinct()
    starts = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]),
                      lambda p: p.isNotNull()) if lengths else F.array().cast("array<string>")
    expressions = (places.select("host", "path", F.explode(host_suffixes(F.col("host"))).alias("suffix"),
                                 starts.alias("starts"))
                   .select("host", "path", F.explode("starts").alias("start"), "suffix")
                   .select("host", "path", F.sha2(F.concat("suffix", "start"), 256).alias("digest"))
                   .withColumn("short", F.substring("digest", 1, PREFIX_HEX_DIGITS)))
    hits = (expressions.alias("e").join(listed.alias("r"), "short").where("e.digest = r.digest")
            .groupBy("host", "path")
            .agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best")))
    return pages.join(hits, ["host", "path"], "left").select(
        id_col, "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
