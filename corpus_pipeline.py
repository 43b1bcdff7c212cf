"""Prepares a document corpus for training: filter, deduplicate, mix and pack.

``run`` applies the stages to ``documents.parquet`` of a data folder.  Each stage's result
is written to the shared work folder and read again by the next, so a lost
executor or a stop costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spoofscan.llm import language, mixing, packing, quality_rules, simhash
from spoofscan.llm.queries import DOMAIN_TARGETS, documents, domain_labels, tokenizer_path
from spoofscan.llm.tables import carried, stored

# Least corrected share of known n-grams for a text to count as written in a language.
LEAST_LANGUAGE_SCORE = 0.3
# Most document pieces in a training sequence, so that none is made of scraps only.
MOST_DOCUMENTS = 64


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the base rules and are no outliers of their language and source."""
    return quality_rules.judge_quality(docs).where("kept").select("doc.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are written in."""
    found = docs.select(carried(docs), language.identify(language.learn_filter(docs)).alias("found"))
    return found.where(F.col("found.score") >= LEAST_LANGUAGE_SCORE).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.one_per_group(simhash.near_duplicate_groups(docs, shingle=3, radius=3))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out by their rate, which brings the domains to their target shares."""
    mixed = mixing.mix_to_targets(docs, domain_labels(spark, sf_dir), DOMAIN_TARGETS)
    return mixed.where("copies > 0").select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document piece with its place in a training sequence."""
    return packing.pack_documents(docs, tokenizer_path(), max_documents=MOST_DOCUMENTS, with_ids=True)


STAGES = [
    ("quality rules", keep_good_quality),
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_domains),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
