"""One ``(spark, folder)`` job per operator, over the whole tables of a folder.

The vocabulary files are looked for in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhub.llm.exact import exact_duplicates
from tallyhub.llm.jaccard import near_duplicates
from tallyhub.llm.languages import predict_languages
from tallyhub.llm.lines import dedupe_lines
from tallyhub.llm.mixing import score_texts
from tallyhub.llm.packing import pack_documents
from tallyhub.llm.phrases import collocations
from tallyhub.llm.pieces import piece_digests
from tallyhub.llm.severity import grade_severity
from tallyhub.llm.token_counts import commit_changes, token_totals
from tallyhub.llm.vectors import vector_links
from tallyhub.session import run_dir
from tallyhub.sources.tables import read_table


def _vocabulary(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def token_vocabularies() -> dict[str, bytes]:
    """The byte-level vocabularies that tokens are counted for."""
    return {name: _vocabulary(f"{name}.tiktoken") for name in ("byte_bpe_50k", "byte_bpe_multi_50k")}


def pack(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2048 tokens of the byte-level vocabulary."""
    return pack_documents(docs, _vocabulary("byte_bpe_50k.tiktoken"), special_tokens={"<|endoftext|>": 50256})


def sentencepiece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of each document's SentencePiece ids and decoded text."""
    return piece_digests(read_table(spark, folder, "documents"), _vocabulary("piece_bpe_32k.model"))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents equal each other but for white space, and which of them stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' place in training sequences of 2048 tokens."""
    return pack(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from four fifths of them."""
    return predict_languages(read_table(spark, folder, "documents"))


def document_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity grade of each document, learnt from the labelled ones."""
    return grade_severity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embedding vectors of one label with a cosine of 0.98 or more."""
    return vector_links(read_table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their 5-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of each document's text by word counts and by the language model."""
    return score_texts(read_table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations(read_table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without lines that repeat earlier ones but for a word."""
    return dedupe_lines(read_table(spark, folder, "documents"))


def token_count_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, from a first load of all documents."""
    totals = run_dir(spark, "token-totals")
    commit_changes(read_table(spark, folder, "documents").withColumn("sign", F.lit(1)), totals, "first load", token_vocabularies())
    return token_totals(spark, totals)
