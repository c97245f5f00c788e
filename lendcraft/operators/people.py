"""People entered more than once under slightly different names.

Two entries match if they share a date of birth and one name turns into the other by
at most ``EDITS`` insertions, deletions or replacements. Names cut into one part more
than that keep at least one part whole, at most ``EDITS`` places away (Li et al. 2011,
Pass-Join), so only names that share such a part are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendcraft.operators.components import components
from lendcraft.sources.publish import publish_parquet

EDITS = 2


def plain_name(name: Column) -> Column:
    """A name in lower case with single spaces and none around it."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def _part_keys(names: DataFrame, probing: bool) -> DataFrame:
    """Each name under its own parts or, probing, under the parts that a name up to ``EDITS`` shorter could share with it."""
    length = F.length("name")
    of = F.sequence(F.greatest(length - EDITS, F.lit(0)), length) if probing else F.array(length)
    cut = names.select("*", F.explode(of).alias("_length")).select("*", F.explode(F.sequence(F.lit(0), F.lit(EDITS))).alias("_part"))
    start = F.floor(F.col("_part") * F.col("_length") / (EDITS + 1)).cast("int")
    stop = F.floor((F.col("_part") + 1) * F.col("_length") / (EDITS + 1)).cast("int")
    shift = F.explode(F.sequence(F.lit(-EDITS), F.lit(EDITS)) if probing else F.array(F.lit(0))).alias("_shift")
    placed = cut.select("*", start.alias("_start"), (stop - start).alias("_size"), shift).where("_start + _shift >= 0")
    text = F.substring("name", F.col("_start") + F.col("_shift") + 1, F.col("_size"))
    return placed.select("born", "node", "name", F.xxhash64("born", "_length", "_part", text).alias("key")).distinct()


def _matches(names: DataFrame) -> DataFrame:
    """Pairs a, b of nodes with one date of birth and names up to ``EDITS`` apart."""
    whole, probes = _part_keys(names, False), _part_keys(names, True)
    side = lambda keys, s: keys.select("key", "born", F.col("node").alias(s), F.col("name").alias(f"name_{s}"))
    # a name has dozens of probes, which the size of its table does not tell, so they are never broadcast
    near = side(probes, "b").join(side(whole, "a").hint("merge"), ["key", "born"])
    return near.where((F.col("a") != F.col("b")) & (F.levenshtein("name_a", "name_b", EDITS) >= 0)).select("a", "b").distinct()


def same_people(entries: DataFrame, id_column: str, name_column: str, born_column: str, folder: str) -> DataFrame:
    """Groups entries of one person, directly or through other entries.

    Returns one row per entry: ``id``, ``master_id`` (the person's smallest id) and
    ``entries``. Entries without a name or date of birth stand alone. Ids must be unique.
    """
    spark = entries.sparkSession
    rows = entries.select(F.col(id_column).alias("id"), plain_name(F.col(name_column)).alias("name"), F.col(born_column).alias("born"))
    # equal names on one date are a single node, so they are never paired with each other
    names = publish_parquet(rows.dropna().groupBy("born", "name").agg(F.min("id").alias("node")), f"{folder}/names")
    found = components(spark, publish_parquet(_matches(names), f"{folder}/links"), f"{folder}/people")
    people = names.join(found, "node", "left").select("born", "name", F.coalesce("component", "node").alias("master"))
    placed = publish_parquet(
        rows.join(people.hint("merge"), ["born", "name"], "left").select("id", F.coalesce("master", "id").alias("master_id")), f"{folder}/entries")
    sizes = placed.groupBy("master_id").agg(F.count("*").alias("entries"))
    return placed.join(sizes.hint("merge"), "master_id").select("id", "master_id", "entries")
