"""Judge captured URLs by the block and allow lists as they stood when each was fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def validity(changes: DataFrame) -> DataFrame:
    """Turn dated list changes into intervals: list, entry, valid_from, valid_to (exclusive, null while open).

    ``changes`` has list (block or allow), entry (a host, or host/folder),
    action (add or remove) and changed_at.  Repeated changes alter nothing; of
    an entry's changes at one moment a removal wins.  Rows with a null in any
    of these are left out.
    """
    one = changes.where("list is not null and entry is not null and changed_at is not null and action in ('add', 'remove')")
    entry = F.lower(F.trim("entry"))
    one = one.groupBy("list", entry.alias("entry"), "changed_at").agg(F.max(F.col("action") == "remove").alias("gone"))
    history = Window.partitionBy("list", "entry").orderBy("changed_at")
    turns = one.withColumn("before", F.lag("gone", 1, True).over(history)).where("gone != before")
    return turns.withColumn("valid_to", F.lead("changed_at").over(history)).where("not gone").select("list", "entry", F.col("changed_at").alias("valid_from"), "valid_to")


def url_entries(url_col: str) -> F.Column:
    """All entries that would cover a URL: its host and each parent domain, and the host with the first folder of the path."""
    bare = F.regexp_replace(F.lower(F.trim(url_col)), "^[a-z][a-z0-9+.-]*://([^/?#]*@)?|^//", "")
    host = F.regexp_replace(F.regexp_extract(bare, "^[^/?#:]*", 0), "\\.$", "")
    labels = F.split(host, "\\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    folder = F.regexp_extract(bare, "^[^/?#]*(/[^/?#]+)", 1)
    entries = F.array_union(domains, F.when(folder != "", F.array(F.concat(host, folder))).otherwise(F.array().cast("array<string>")))
    return F.when(host != "", entries).otherwise(F.array().cast("array<string>"))


def judge_captures(captures: DataFrame, changes: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """All rows and columns of ``captures`` with ``verdict`` (allow, block or none) and ``matched_entry``.

    Only entries valid at the capture's fetch time count.  The longest one
    decides; an allow list wins over a block list with the same entry.  URLs
    that are null or have no host, and rows without a time, get none.  Older
    columns of these two names are replaced; repeated rows are judged alike.

    A capture meets list entries by equality, so a host with very many
    captures is split by the join like any large key; only short keys are
    shuffled, not the captures' other columns, until the verdicts return.
    """
    seen = captures.select(F.col(url_col).alias("__url"), F.col(time_col).alias("__at")).where("__url is not null and __at is not null").distinct()
    keyed = seen.select("__url", "__at", F.explode(url_entries("__url")).alias("entry"))
    active = (F.col("__at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("__at") < F.col("valid_to")))
    hits = keyed.join(validity(changes), "entry").where(active)
    rank = F.struct(F.length("entry").alias("length"), (F.col("list") == "allow").alias("allowed"), F.col("list").alias("verdict"), F.col("entry").alias("entry"))
    best = hits.groupBy("__url", "__at").agg(F.max(rank).alias("__best"))
    joined = captures.join(best, (captures[url_col] == best["__url"]) & (captures[time_col] == best["__at"]), "left")
    return joined.select(*[captures[c] for c in captures.columns if c not in ("verdict", "matched_entry")], F.coalesce("__best.verdict", F.lit("none")).alias("verdict"), F.col("__best.entry").alias("matched_entry"))
