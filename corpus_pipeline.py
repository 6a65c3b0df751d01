"""Turning the raw documents table into packed training sequences, stage by stage.

Each stage takes (session, documents, folder of tables) and returns a DataFrame; ``run`` writes every
stage's result as Parquet below the shared checkpoint folder and hands it to the next.

Null and empty texts pass the first three stages unless their draw is too low, and are not in the mix, nor
are rows without ``doc_id``. Of equal texts the one with the smallest ``doc_id`` stays; rows that repeat an
id are kept or dropped together. Extra columns stay up to the last stage, and no documents give no pieces.
"""

import os

from pyspark.sql import functions as F

from easel.llm.mixing import mixed_documents
from easel.llm.near_copies import without_near_copies
from easel.llm.packing import pack_documents
from easel.llm.quality import select_documents
from easel.llm.suffixes import without_repeats
from easel.session import run_folder


def _measured(docs):
    """``docs`` with ``n_chars`` as their texts are now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def select_quality(spark, docs, tables):
    """Documents whose texts resemble those labelled good."""
    return select_documents(docs, spark.read.parquet(f"{tables}/labels.parquet"))


def drop_near_copies(spark, docs, tables):
    """One document of each group of near copies."""
    return without_near_copies(docs)


def drop_repeated_text(spark, docs, tables):
    """Documents without strings that earlier ones have."""
    return _measured(without_repeats(docs))


def mix_sources(spark, docs, tables):
    """Documents repeated or left out so that sources have their weights in the whole."""
    return _measured(mixed_documents(docs))


def pack_sequences(spark, docs, tables):
    """The pieces of training sequences of at most 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("select quality", select_quality),
    ("drop near copies", drop_near_copies),
    ("drop repeated text", drop_repeated_text),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark, tables):
    """All stages over the documents in ``tables``; returns the packed pieces."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
