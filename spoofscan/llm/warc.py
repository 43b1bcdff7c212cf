"""Content-addressed archive of web records.

An archive is a folder with two tables.  ``payloads`` stores each distinct payload
once under its SHA-256 digest.  ``records`` keeps every record's exact WARC header
and the digest of its payload.  Joining the two gives back the original records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = b"\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column, as WARC headers write digests."""
    digest = F.sha1(payload)
    # 40 bits at a time: ten hexadecimal digits are eight base-32 digits.
    groups = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_uri(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.coalesce(record_id.cast("string"), F.lit("")), F.lit(">"))


def header_field(header: str, name: str) -> Column:
    """A named field of a record header; null where the header lacks it."""
    found = F.regexp_extract(header, rf"\r\n{name}: ([^\r\n]*)", 1)
    return F.when(F.col(header).contains(f"\r\n{name}: "), found)


def warc_records(pages: DataFrame, id_column: str, uri_column: str, body_column: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """One WARC record per page: ``record_id, header, payload, sha256``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest id is a response and the others are revisits that refer to it;
    smaller payloads are always responses.  Null bodies are empty, null ids sort
    last (pages that share their smallest id are all responses), and line breaks
    in an address are percent-encoded.  ``date`` is the capture time that all records
    state.  Repeated rows give a record each, payloads of any size are kept whole, and an empty table gives no records.
    """
    payload = F.coalesce(F.col(f"`{body_column}`").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(f"`{id_column}`").alias("record_id"), F.col(f"`{uri_column}`").cast("string").alias("uri"), payload.alias("payload"))
    rows = rows.withColumn("sha256", F.sha2("payload", 256))
    # Counted before the shuffle, so a payload that a third of the pages share stays one small row per task.
    firsts = rows.groupBy("sha256").agg(F.min("record_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    repeated = firsts.where("copies > 1").select("sha256", "first_id")
    size = F.octet_length("payload")
    revisit = (size >= least_bytes) & F.col("first_id").isNotNull() & ~F.col("record_id").eqNullSafe(F.col("first_id"))
    uri = F.regexp_replace(F.regexp_replace("uri", "\r", "%0D"), "\n", "%0A")
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "),
        _record_uri(F.col("record_id")),
        F.lit(f"\r\nWARC-Date: {date}"),
        F.when(F.col("uri").isNotNull(), F.concat(F.lit("\r\nWARC-Target-URI: "), uri)).otherwise(""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        base32_sha1(F.col("payload")),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {SAME_PAYLOAD}\r\nWARC-Refers-To: "), _record_uri(F.col("first_id")))).otherwise(""),
        F.lit("\r\nContent-Length: "),
        size.cast("string"),
        F.lit("\r\n\r\n"),
    )
    return rows.join(repeated, "sha256", "left").select("record_id", header.alias("header"), "payload", "sha256")


def write_archive(records: DataFrame, path: str) -> None:
    """Store ``records`` (``record_id, header, payload, sha256``) in a new archive folder."""
    records.select("record_id", "header", "sha256").write.parquet(f"{path}/records")
    records.select("sha256", "payload").dropDuplicates(["sha256"]).write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The original records: ``record_id, header, payload`` and the whole ``record`` in bytes.

    Every payload is hashed again; one that no longer matches its digest stops the read.
    """
    intact = F.sha2("payload", 256) == F.col("sha256")
    checked = F.when(intact, F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "sha256")).cast("binary"))
    payloads = spark.read.parquet(f"{path}/payloads").select("sha256", checked.alias("payload"))
    records = spark.read.parquet(f"{path}/records").join(payloads, "sha256")
    whole = F.concat(F.col("header").cast("binary"), F.col("payload"), F.lit(END))
    return records.select("record_id", "header", "payload", whole.alias("record"))
