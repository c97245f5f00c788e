"""URL verdicts from a tree of path templates per host, with DataFrame functions only.

Path segments that vary on a host become wildcards. The remaining templates form
a tree; branches whose share of blocked URLs cannot be told from their parent's
are merged into it, and templates with a high smoothed share are rejected.
Explicit rules come first; their verdicts are the labels that the tree learns from.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Path segments told apart; what follows is one last segment.
DEPTH = 16
#: Hosts with more than one in so many URLs are joined in parts of about that share.
PARTS = 1000


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def url_host(url: str | Column) -> Column:
    """What stands between ``://`` and the path, query or fragment, A-Z lower-cased; else empty."""
    rest = _after_scheme(url)
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str | Column) -> Column:
    """The path of a URL, without query and fragment; empty if there is none."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: str | Column) -> Column:
    column = F.col(url) if isinstance(url, str) else url
    at = F.instr(column, "://")
    return F.coalesce(F.when(at > 0, F.substring(column, at + 3, F.length(column))), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; NULL if none does."""
    ordered = sorted(rules, key=lambda r: len(r.host) + len(r.path), reverse=True)
    fits = [
        F.when(
            ((host == r.host) | F.endswith(host, F.lit(f".{r.host}"))) & F.startswith(path, F.lit(r.path)),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in ordered
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule: string, verdict: string>")


def judge_urls(
    pages: DataFrame, rules: list[Rule], id_column: str = "page_id", url_column: str = "url",
    least_share: float = 0.01, least_urls: int = 3, weight: float = 5.0, deviations: float = 2.0,
    purity: float = 0.5,
) -> DataFrame:
    """Judge every URL: ``id``, ``host``, ``path``, ``rule`` (or NULL), ``purity`` and ``verdict``.

    A segment stays in the template if at least ``least_urls`` URLs and a share
    of ``least_share`` of its host's URLs have it at that depth. A branch counts as
    different from its parent beyond ``deviations`` standard deviations; its purity,
    the share of blocked URLs among those with a rule, is smoothed with its parent's,
    which weighs as much as ``weight`` URLs. Branches without any such URL, and the top
    of the tree, have the share of blocked URLs among all. Templates with a
    purity of ``purity`` or more are rejected. NULL URLs and those without ``://``
    have an empty host and path and are judged like any other; repeated rows are
    each returned.
    """
    cut = pages.select(F.col(id_column).alias("id"), url_host(url_column).alias("host"), url_path(url_column).alias("path"))
    cut = cut.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    segments = F.split(F.regexp_replace("path", "^/", ""), "/", DEPTH)
    cut = cut.withColumn("segments", F.transform(segments, lambda s, i: F.concat_ws("/", i, s)))

    # a host keeps at most DEPTH / least_share segments
    total = cut.groupBy("host").agg(F.count("*").alias("urls"))
    share = F.col("urls") * F.lit(PARTS / max(1, pages.count()))
    # fewer than PARTS rows
    crowded = F.broadcast(total.where(share > 1).select("host", F.ceil(share).alias("parts")))

    def in_every_part(table: DataFrame) -> DataFrame:
        parts = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
        return table.join(crowded, "host", "left").withColumn("part", F.explode(parts)).drop("parts")

    kept = (
        cut.select("host", F.explode("segments").alias("segment")).groupBy("host", "segment").count()
        .where(F.col("count") >= least_urls).join(total, "host").where(F.col("count") >= least_share * F.col("urls"))
        .groupBy("host").agg(F.collect_list("segment").alias("kept"))
    )
    constant = F.coalesce("kept", F.array().cast("array<string>"))
    template = F.transform("segments", lambda s: F.when(F.array_contains(constant, s), s).otherwise("*"))
    part = F.coalesce(F.pmod(F.xxhash64("id", "path"), "parts"), F.lit(0).cast("long"))
    divided = cut.join(crowded, "host", "left").withColumn("part", part).drop("parts")
    placed = divided.join(in_every_part(kept), ["host", "part"], "left").withColumn(
        "template", F.concat_ws("\n", template)).drop("kept", "segments")

    blocked = F.count(F.when(F.col("found.verdict") == "block", 1))
    templates = placed.groupBy("host", "template").agg(
        F.count("*").alias("urls"), F.count("found").alias("labelled"), blocked.alias("blocked"))
    parts = F.split("template", "\n")
    nodes = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.concat_ws("\n", F.slice(parts, F.lit(1), n)))
    branches = templates.select("host", "template", "labelled", "blocked", F.posexplode(nodes).alias("depth", "node"))
    counts = branches.groupBy("host", "depth", "node").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    overall = templates.agg(((F.sum("blocked") + 0.5) / (F.sum("urls") + 1)).alias("share")).first()[0] or 0.5

    def descend(share: Column, branch: Column) -> Column:
        """The smoothed share of a branch, or its parent's where the two cannot be told apart."""
        n, hits = branch["labelled"], branch["blocked"]
        apart = F.abs(hits - n * share) > deviations * F.sqrt(n * share * (1 - share)) + 0.5
        return F.when(n == 0, overall).when(apart, (hits + weight * share) / (n + weight)).otherwise(share)

    judged = (
        branches.select("host", "template", "depth", "node").join(counts, ["host", "depth", "node"])
        .groupBy("host", "template").agg(F.array_sort(F.collect_list(F.struct("depth", "labelled", "blocked"))).alias("way"))
        .select("host", "template", F.aggregate("way", F.lit(float(overall)), descend).alias("purity"))
    )
    verdict = F.when(F.col("purity") >= purity, "block").otherwise("allow")
    return placed.join(in_every_part(judged), ["host", "template", "part"], "left").select(
        "id", "host", "path", F.col("found.rule").alias("rule"), "purity",
        F.coalesce("found.verdict", verdict).alias("verdict"))
