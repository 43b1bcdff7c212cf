"""The corpus operators applied to the tables of a data folder.

Each query takes ``(spark, data_dir)``, where ``data_dir`` holds ``documents.parquet``
(``doc_id, text, lang, source``), ``labels.parquet`` (``doc_id, quality, toxic``) and
``pages.parquet`` (``page_id, url, html``).  Tokenising queries use the vocabulary
file ``word_bpe_49k.json`` in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spoofscan.llm import grading, language, licenses, mixing, packing, quality_rules, sentence_pieces, simhash, token_files, warc
from spoofscan.sources.tables import fresh_work_dir, read_table

# Shares of the training tokens by domain of the labelled table.
DOMAIN_TARGETS = {"good": 0.97, "poor": 0.02, "toxic": 0.01}


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _flag(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)) == 1


def domain_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, domain``: toxic, else good or poor by the quality label; rows without it are left out."""
    domain = F.when(_flag("toxic"), "toxic").when(F.col("quality").isNotNull(), F.when(_flag("quality"), "good").otherwise("poor"))
    return read_table(spark, data_dir, "labels").select("doc_id", domain.alias("domain"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate of every document for which the domains reach their target shares."""
    mixed = mixing.mix_to_targets(documents(spark, data_dir), domain_labels(spark, data_dir), DOMAIN_TARGETS, ["doc_id"])
    return mixed.select("doc.doc_id", "n_tokens", "domain", "posterior", "rate", "copies")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels per document, with the exact places of the four common phrases."""
    found = licenses.license_notices(documents(spark, data_dir))
    exact = F.filter("matches", lambda m: (m["edits"] == 0) & m["notice"].isin(licenses.PHRASES))
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    starts = F.transform("exact", lambda m: m["first_word"])
    return found.withColumn("exact", exact).select(
        "doc_id",
        "n_words",
        F.size("exact").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels("exact").alias("base_labels"),
        labels("matches").alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["similarity"])), F.lit(0.0)).alias("score"),
        "matches",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics, base rules and the robust outlier verdict per document."""
    return quality_rules.judge_quality(documents(spark, data_dir), ["doc_id"]).select("doc.doc_id", "*").drop("doc")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade per document from ratings 0 (toxic), 1 (poor) and 2 (good); good ones are kept."""
    grade = F.when(F.col("domain") == "toxic", 0).when(F.col("domain") == "poor", 1).when(F.col("domain") == "good", 2)
    ratings = domain_labels(spark, data_dir).select("doc_id", grade.alias("grade"))
    return grading.grade_documents(documents(spark, data_dir), ratings, least_grade=2)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every tokenised document piece in sequences of at most 4,096 tokens."""
    return packing.pack_documents(documents(spark, data_dir), tokenizer_path())


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(documents(spark, data_dir), columns=["doc_id"])
    return groups.select("doc.doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language per document; a third of the documents is held out from learning."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = language.learn_filter(docs.where(~held_out))
    rows = docs.select("doc_id", held_out.alias("held_out"), language.identify(model).alias("found"))
    return rows.select("doc_id", "held_out", "found.*")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as flat token files and report each document as read back from them."""
    path = fresh_work_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, data_dir), path, tokenizer_path(), end_id=2)
    return token_files.read_token_files(spark, path, with_ids=False)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages with each payload stored once and report every record as read back."""
    path = fresh_work_dir(spark, "web-archive")
    warc.write_archive(warc.warc_records(read_table(spark, data_dir, "pages"), "page_id", "url", "html"), path)
    read = warc.read_archive(spark, path)
    refers_to = F.regexp_extract(warc.header_field("header", "WARC-Refers-To"), r"<urn:record:(.*)>", 1)
    return read.select(
        F.col("record_id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        warc.base32_sha1(F.col("payload")).alias("payload_digest"),
        warc.header_field("header", "WARC-Type").alias("record_type"),
        refers_to.cast(read.schema["record_id"].dataType).alias("refers_to"),
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = documents(spark, data_dir).select("doc_id", sentence_pieces.encode("text", model).alias("ids"))
    rows = encoded.select("doc_id", "ids", sentence_pieces.decode("ids", model).alias("decoded"))
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
