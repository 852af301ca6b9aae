"""Document fingerprints: SimHash over weighted terms, in Spark's own functions.

Every word votes on 128 signed bits with the bits of its hash.  Its weight
grows with its length, since long words tell more about a text than the
short ones that every text shares.  Votes are counted in pairs: the lower
and upper half of a hash add up in the two halves of one long sum.

``near_fingerprints`` finds all fingerprints within a Hamming radius through
permuted block tables.

Null and blank texts have fingerprint zero; equal texts have equal ones.
An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.columns import words
from sluice.llm.hamming import distance, pairs_within

PRINT = ["f0", "f1"]
BITS = 128


def term_weight(term: Column) -> Column:
    """1 for words of up to three letters, then 4 more for each letter up to the ninth."""
    return F.greatest(F.lit(1), 4 * (F.least(F.length(term), F.lit(9)) - 3)).cast("bigint")


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """The fingerprint of each row's text, as longs f0 and f1, by unique ``keys``."""
    terms = texts.select(*keys, F.explode_outer(words(F.col(text_col))).alias("term"))
    hashed = terms.select(*keys, F.xxhash64("term").alias("h0"), F.xxhash64("term", F.lit(1)).alias("h1"),
                          F.coalesce(term_weight(F.col("term")), F.lit(0)).alias("w"))
    both = 1 << 32 | 1
    votes = [F.sum(F.shiftrightunsigned(f"h{j}", i).bitwiseAND(F.lit(both)) * F.col("w")).alias(f"v{j}_{i}")
             for j in range(2) for i in range(32)]
    counted = hashed.groupBy(*keys).agg(F.sum("w").alias("total"), *votes)

    def bits(j: int) -> Column:
        out = F.lit(0).cast("bigint")
        for i in range(32):
            low = F.col(f"v{j}_{i}").bitwiseAND(F.lit((1 << 32) - 1))
            high = F.shiftrightunsigned(f"v{j}_{i}", 32)
            for votes_for, place in ((low, i), (high, i + 32)):
                out = out.bitwiseOR(F.shiftleft((2 * votes_for > F.col("total")).cast("bigint"), place))
        return out

    return counted.select(*keys, bits(0).alias("f0"), bits(1).alias("f1"))


def as_hex(f0: Column, f1: Column) -> Column:
    return F.lower(F.concat(F.lpad(F.hex(f0), 16, "0"), F.lpad(F.hex(f1), 16, "0")))


def likeness(left: list[Column], right: list[Column]) -> Column:
    """Share of equal bits."""
    return 1 - distance(left, right) / BITS


def near_fingerprints(prints: DataFrame, node: str, radius: int, blocks: int | None = None) -> DataFrame:
    """Pairs ``(a, b, bits)`` of different fingerprints at most ``radius`` bits apart."""
    return pairs_within(prints, PRINT, node, radius, blocks or radius + 2)


def with_near_counts(docs: DataFrame, radius: int) -> DataFrame:
    """``docs`` (doc_id, f0, f1) with ``n_near``: how many other fingerprints lie within ``radius`` bits.

    Documents with equal fingerprints are searched for once.
    """
    # Fingerprints that only documents without an id have are named by a hash.
    nodes = docs.groupBy(*PRINT).agg(F.coalesce(F.min("doc_id"), F.xxhash64(*PRINT)).alias("node"))
    pairs = near_fingerprints(nodes, "node", radius)
    counts = pairs.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("n"))
    found = nodes.join(counts.hint("merge"), "node", "left").select(*PRINT, F.coalesce("n", F.lit(0)).alias("n_near"))
    return docs.join(found.hint("merge"), PRINT)


def with_next(docs: DataFrame, slices: int | None = None) -> DataFrame:
    """``(slice, guest, doc_id, text, next_text)``: each document and the start of its successor by id.

    The last document is followed by the first.  Ids are cut into slices at
    existing ids; the document at a cut also visits the slice before as a
    guest, where it follows the last one.  So no task sees more than a slice.
    """
    spark = docs.sparkSession
    n = slices or max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), 32)
    found = docs.agg(F.min("doc_id").alias("low"), F.percentile_approx(
        "doc_id", [i / n for i in range(n)], 100 * n).alias("cuts")).first()
    cuts = sorted({found.low, *found.cuts}) if found.cuts else [0]
    starts = F.lit(cuts).cast("array<bigint>")
    own = F.size(F.filter(starts, lambda c: c <= F.col("doc_id"))) - 1
    before = F.when(own == 0, F.lit(len(cuts) - 1)).otherwise(own - 1)
    resident = F.struct(own.alias("slice"), F.lit(False).alias("guest"))
    visits = F.when(F.array_contains(starts, F.col("doc_id")), F.array(
        resident, F.struct(before.alias("slice"), F.lit(True).alias("guest")))).otherwise(F.array(resident))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.explode(visits).alias("v")).select(
        "v.slice", "v.guest", "doc_id", "text")
    following = F.lead("text").over(Window.partitionBy("slice").orderBy("guest", "doc_id", F.xxhash64("text")))
    return rows.withColumn("next_text", F.coalesce(following, F.lit("")))


def with_edited_tail(texts: DataFrame) -> DataFrame:
    """``texts`` plus ``edited``: the last quarter replaced by the start of ``next_text``."""
    tail = F.floor(F.length("text") / 4).cast("int")
    return texts.withColumn("edited", F.concat(
        F.substring(F.col("text"), F.lit(1), F.length("text") - tail), F.substring(F.col("next_text"), F.lit(1), tail)))


def both_prints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Fingerprints of ``text`` (f0, f1) and ``edited`` (e0, e1) by unique ``keys``, and how near they are."""
    versions = F.array(F.struct(F.lit(False).alias("is_edited"), F.col("text").alias("text")),
                       F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))
    prints = fingerprints(texts.select(*keys, F.explode(versions).alias("v")).select(*keys, "v.*"), [*keys, "is_edited"])

    def version(column: str, edited: bool, name: str) -> Column:
        return F.max(F.when(F.col("is_edited") == edited, F.col(column))).alias(name)

    both = prints.groupBy(*keys).agg(version("f0", False, "f0"), version("f1", False, "f1"),
                                     version("f0", True, "e0"), version("f1", True, "e1"))
    return both.withColumn("near_edited", likeness([F.col(c) for c in PRINT], [F.col("e0"), F.col("e1")]))


def edit_stability(docs: DataFrame) -> DataFrame:
    """How far each document's fingerprint is from that of its edited text and of the next document.

    Columns: doc_id, n_chars, edited_sha256, f0, f1, e0, e1 (edited text), near_edited, near_next.
    Documents without an id have no next one: their edited text just lacks the
    last quarter, and near_next is null.  Rows with the same id follow each
    other in an order set by their texts.
    """
    measures = [F.length("text").cast("bigint").alias("n_chars"),
                F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256")]
    texts = with_edited_tail(with_next(docs.where("doc_id IS NOT NULL"))).withColumn(
        "pair", F.xxhash64("guest", "doc_id", "text", "next_text"))
    # Of equal rows, those followed by another one come first, as in with_next.
    order = Window.partitionBy("slice").orderBy("guest", "doc_id", "text_hash", "ends_copies")
    following = [F.coalesce(F.lead(c).over(order), F.col(c)) for c in PRINT]
    rows = texts.select("slice", "guest", "doc_id", "pair", F.xxhash64("text").alias("text_hash"),
                        (F.col("text") != F.col("next_text")).alias("ends_copies"), *measures)
    named = rows.join(both_prints(texts, ["slice", "pair"]), ["slice", "pair"]).withColumn(
        "near_next", likeness([F.col(c) for c in PRINT], following)).where("NOT guest").drop(
        "slice", "guest", "pair", "text_hash", "ends_copies")

    # Without an id, equal texts share one fingerprint.
    loose = with_edited_tail(docs.where("doc_id IS NULL").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.lit("").alias("next_text"))).withColumn(
        "digest", F.sha2(F.col("text").cast("binary"), 256))
    shared = both_prints(loose.select("digest", "text", "edited").dropDuplicates(["digest"]), ["digest"])
    unnamed = loose.select("digest", "doc_id", *measures).join(shared, "digest").withColumn(
        "near_next", F.lit(None).cast("double"))
    return named.unionByName(unnamed.drop("digest"))
