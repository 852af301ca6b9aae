"""Ready-to-run corpus jobs over a folder of Parquet tables.

Each function takes ``(spark, tables_dir)``, applies one operator to its
whole table and returns the full result.  Texts, token ids and fingerprints
that are long are returned as digests; call the operators themselves for
the real outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import (
    chat, fingerprints, near_duplicates, ngram_join, packing, page_text, quality_classifier, quality_rules,
    repeated_passages, resharding, tokens,
)
from sluice.llm.columns import single_spaced
from sluice.llm.storage import written
from sluice.session import work_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _crc32(text: Column) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest document its near-duplicate links reach."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = near_duplicates.near_duplicates(docs, radius=4, shingle=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def formatted_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation that is no snapshot of a longer one, rendered for training."""
    return chat.format_chats(_table(spark, tables_dir, "conversations"))


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, tables_dir: str) -> quality_classifier.QualityModel:
    """The classifier fitted on labelled documents that are not held out."""
    labels = _table(spark, tables_dir, "labels").where(~is_held_out(F.col("doc_id"))).select("doc_id", "quality")
    texts = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality_classifier.train(texts, labels)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of good quality."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    score = quality_classifier.score(F.col("text"), quality_model(spark, tables_dir), spark)
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    ranks = tokens.broadcast_ranks(spark, tokens.default_ranks("byte_bpe_multi_50k.tiktoken"))
    ids = docs.select("doc_id", tokens.encode(F.col("text"), ranks).alias("ids"))
    return ids.select("doc_id", tokens.token_count(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(tokens.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def even_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents kept in one shard per group of sources, moved to eight shards of even size."""
    docs = _table(spark, tables_dir, "documents")
    by_source = F.pmod(_crc32(F.col("source")), F.lit(8))
    placed, transfers = resharding.reshard(docs, by_source, 8)
    rows = resharding.rewrite_shards(placed, transfers, work_folder(spark, "shards"))
    return rows.select("doc_id", "size", _crc32(F.col("text")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard",
                       "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def edited_text_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, how alike they are, and how many others are near."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = fingerprints.with_near_counts(written(fingerprints.edit_stability(docs), "edited-prints"), radius=6)
    return found.select("doc_id", "n_chars", "edited_sha256",
                        fingerprints.as_hex(F.col("f0"), F.col("f1")).alias("fingerprint"),
                        fingerprints.as_hex(F.col("e0"), F.col("e1")).alias("edited_fingerprint"), "near_edited", "near_next",
                        "n_near")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document's text and whether it passes the adaptive quality rules."""
    docs = _table(spark, tables_dir, "documents")
    # Only the measures are needed here, so the texts are not written along.
    measured = quality_rules.with_measures(docs).select(
        "doc_id", "lang", "source", *quality_rules.MEASURES, "n_lines", "base_failed")
    return quality_rules.judged(measured).select("doc_id", *quality_rules.MEASURES, "base_failed", "kept")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    found = page_text.main_text(_table(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat an earlier one, and a digest of the rest."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = repeated_passages.remove_repeated_passages(docs)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(single_spaced(F.col("text")), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2,048 tokens."""
    pieces = packing.pack(_table(spark, tables_dir, "documents"),
                          tokens.broadcast_ranks(spark, tokens.default_ranks("byte_bpe_50k.tiktoken")),
                          specials={"<|endoftext|>": 50256})
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many five-word shingles every document has, and the smallest document it is linked to by sharing them."""
    return ngram_join.similar_documents(_table(spark, tables_dir, "documents"), size=5, percent=80)
