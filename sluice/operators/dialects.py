"""A file's delimiter and quote character from the records themselves.

A header line can mislead: a title, a single name, another delimiter than
the records use.  The right dialect splits most records into the same number
of fields, so every combination of delimiter and quote character is scored
by how many records agree.  Field counts are pattern matches inside Spark;
records that count alike under all candidates are combined before the
shuffle, so a file of any size sends only a few rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.csvtext import DELIMITERS, QUOTE, field_count, strip_bom
from sluice.operators.files import file_catalog
from sluice.operators.records import readable_with_header

QUOTES = (QUOTE, "'")


def field_counts(text):
    """Field counts of a line, delimiter by delimiter for the first quote character, then for the next."""
    return F.array(*[field_count(text, d, q) for q in QUOTES for d in DELIMITERS])


def dialect_from_records(landed_files: DataFrame, file_records: DataFrame) -> DataFrame:
    """Delimiter and quote character of every readable file with a header.

    A candidate scores the records in its largest group with the same number
    of fields, two at least.  Ties go to the candidate that also gives the
    header that many fields, then to more fields, then to the earlier quote
    character and delimiter.  Files where nothing scores keep the delimiter of
    their header.
    """
    files = readable_with_header(file_catalog(landed_files)).select(
        "file_id", F.col("delimiter").alias("header_delimiter"), field_counts(strip_bom(F.col("header"))).alias("header_counts"))
    alike = file_records.where(F.col("text") != "").groupBy("file_id", field_counts(F.col("text")).alias("counts")).agg(
        F.count(F.lit(1)).alias("n"))
    groups = alike.select("file_id", F.posexplode("counts").alias("candidate", "fields"), "n").where("fields > 1").groupBy(
        "file_id", "candidate", "fields").agg(F.sum("n").alias("records"))
    largest = groups.groupBy("file_id", "candidate").agg(F.max(F.struct("records", "fields")).alias("g")).select(
        "file_id", "candidate", "g.*")
    scored = files.join(largest, "file_id", "left")
    fits_header = F.get("header_counts", F.col("candidate")) == F.col("fields")
    best = scored.groupBy("file_id").agg(
        F.first("header_delimiter").alias("header_delimiter"),
        F.max(F.when(F.col("records").isNotNull(), F.struct("records", fits_header.alias("fits"), "fields",
                                                            (-F.col("candidate")).alias("rank")))).alias("best"))
    candidates = [(d, q) for q in QUOTES for d in DELIMITERS]

    def named(part: int):
        return F.get(F.array(*[F.lit(c[part]) for c in candidates]), -F.col("best.rank"))

    return best.select("file_id", F.coalesce(named(0), "header_delimiter").alias("delimiter"),
                       F.coalesce(named(1), F.lit(QUOTE)).alias("quote"))
