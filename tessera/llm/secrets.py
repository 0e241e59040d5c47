"""Find credentials in texts and tell owners' live ones from widely copied examples.

Everything is a Spark SQL expression: matches and the pieces between them give the
places, and a candidate's owners are counted over the whole corpus from its hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import stored
from tessera.sources.tables import read_table

# Kind, pattern, group that holds the value, and the characters it needs. In the order of the report.
BASE_KINDS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
# Long mixed tokens that no keyword announces: reported only where a single owner has them.
LOOSE_KIND = ("owned", r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])"
                       r"[A-Za-z0-9+/_=-]{24,}", 0, 24)

# Matches of a text that are gathered at once.
RUN = 256


def matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Array of (start, kind, end, value) of a pattern's matches whose value is long enough.

    Places are code points, end exclusive: a match starts where the pieces and matches before it end.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit"), values.alias("value"))
    empty = F.expr("cast(array() AS array<struct<start:int,kind:string,end:int,value:string>>)")

    def step(held: Column, part: Column) -> Column:
        start = held["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= least, F.concat(held["spans"], F.array(span)))
                        .otherwise(held["spans"]).alias("spans"))

    def run(held: Column, number: Column) -> Column:
        """Matches are gathered in runs, as adding to a list copies it; the runs are joined once."""
        done = F.aggregate(F.slice(held["parts"], number * RUN + 1, F.lit(RUN)), F.struct(held["at"].alias("at"), empty.alias("spans")), step)
        return F.struct(done["at"].alias("at"), F.concat(held["runs"], F.array(done["spans"])).alias("runs"), held["parts"].alias("parts"))

    runs = F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / RUN).cast("int"))
    start = F.struct(F.lit(0).alias("at"), F.array(empty).alias("runs"), parts.alias("parts"))
    return F.when(text.rlike(pattern), F.aggregate(runs, start, run, lambda held: F.flatten(held["runs"]))).otherwise(empty)


def find_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id",
                 owner_col: str = "source", example_owners: int = 3) -> DataFrame:
    """One row per document with all its credential-like spans and who else has their values.

    ``spans`` is an array of (start, kind, end, value, repositories, owners, live).  Base
    kinds are always reported; a loose token only if one owner has it.  A value that
    ``example_owners`` or more owners have is a copied example (``live`` false), else it
    looks live.  Null and empty texts have no spans, a null owner or repository counts as
    none, equal rows give equal rows, an empty table gives no rows.  ``text_key`` is the
    text's hash, to join by where ids repeat.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    kinds = [matches(text, *kind) for kind in (*BASE_KINDS, LOOSE_KIND)]
    found = documents.select(F.col(id_col).alias("id"), F.col(repository_col).alias("repository"),
                             F.col(owner_col).alias("owner"), F.concat(*kinds).alias("spans"),
                             F.xxhash64(text_col).alias("text_key"), F.xxhash64(id_col, text_col, owner_col).alias("row"))
    found = stored(found)
    hits = found.select("row", "repository", "owner", F.explode("spans").alias("span")).withColumn(
        "secret", F.sha2("span.value", 256))
    # Pairs first, so that a value copied a million times is counted from a few rows per task.
    pairs = hits.groupBy("secret", "owner", "repository").agg(F.lit(1).alias("one"))
    owners = (pairs.groupBy("secret", "owner").agg(F.count("repository").alias("n"))
              .groupBy("secret").agg(F.sum("n").alias("repositories"), F.count("owner").alias("owners")))
    span = F.struct("span.start", "span.kind", "span.end", "span.value", "repositories", "owners",
                    (F.col("owners") < example_owners).alias("live"))
    rank = F.array_position(F.lit([k[0] for k in BASE_KINDS]), F.col("span.kind"))
    judged = (hits.dropDuplicates(["row", "span"]).join(owners, "secret")
              .where((F.col("span.kind") != LOOSE_KIND[0]) | (F.col("owners") <= 1))
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
                  F.col("span.start").alias("at"), F.when(rank > 0, rank).otherwise(99).alias("rank"), span.alias("span"))))
                  .alias("judged")))
    none = F.expr("filter(array(named_struct('start',0,'kind','','end',0,'value','','repositories',0L,'owners',0L,'live',true)), x -> false)")
    return (found.join(judged, "row", "left")
            .select("id", "text_key", F.coalesce(F.col("judged")["span"], none).alias("spans")))


def mask_live(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", mask: str = "[secret]", **options) -> DataFrame:
    """The documents with ``mask`` in place of every span that looks live; copied examples stay.

    Takes the options of ``find_secrets``.  Spans that overlap get one mask; columns and rows are kept.
    """
    live = F.filter("spans", lambda s: s["live"])
    found = (find_secrets(documents, id_col, text_col, **options).where(F.size(live) > 0).groupBy("id", "text_key")
             .agg(F.flatten(F.collect_set(live)).alias("live")))
    # The row is kept as one column, so that no name of its own can clash.
    rows = documents.select(F.struct("*").alias("row"), F.col(id_col).alias("of"), F.col(text_col).alias("text"))
    text = F.col("text")

    def write(held: Column, span: Column) -> Column:
        gap = F.substring(text, held["at"] + 1, span["start"] - held["at"])
        return F.when(span["start"] >= held["at"], F.struct(span["end"].alias("at"), F.concat(held["text"], gap, F.lit(mask)).alias("text"))) \
            .otherwise(F.struct(F.greatest(held["at"], span["end"]).alias("at"), held["text"].alias("text")))

    masked = F.aggregate(F.sort_array("live"), F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), write,
                         lambda held: F.concat(held["text"], F.substring(text, held["at"] + 1, F.length(text))))
    new = F.when(F.col("live").isNotNull(), masked).otherwise(text)
    same = F.col("of").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("text_key"))
    return rows.join(found, same, "left").select(*(new.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in documents.columns))


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end`` texts, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credential-like spans of every document, counted by kind, with how many look live."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    of = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    base = F.filter("spans", lambda s: s["kind"] != LOOSE_KIND[0])
    return found.select(
        F.col("id").alias("doc_id"), *(F.size(of(k[0])).cast("long").alias(f"n_{k[0]}") for k in BASE_KINDS),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))
