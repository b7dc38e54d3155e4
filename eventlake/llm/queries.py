"""Corpus jobs over the tables of one folder: each applies one operator with its production settings to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import alignment, collocations, language, mixing, neighbours, packing, pages, passages, pseudo_likelihood, quality, simhash, vectors
from eventlake.llm.common import documents
from eventlake.sources.tables import load_table


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all documents takes from each: doc_id, size, source_size, target, taken (words), copies."""
    drawn = mixing.draws(documents(spark, tables_dir))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: doc_id, fingerprint (16 hexadecimal digits), component_id."""
    groups = simhash.near_duplicate_groups(documents(spark, tables_dir), shingle_words=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences of 2,048 tokens, one row for each piece."""
    return packing.pack(documents(spark, tables_dir), default_tokenizer())


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score, ambiguous. Held-out documents are never learned from."""
    docs = documents(spark, tables_dir)
    model = language.learn_languages(docs.where(~held_out()))
    return language.identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def held_out() -> Column:
    """A third of all documents, chosen by a checksum of the doc_id, that measure the accuracy of language identification."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts, base rules and the line labeller's verdict for every document."""
    docs = documents(spark, tables_dir)
    labels = load_table(spark, tables_dir, "labels").select("doc_id", "quality")
    return quality.judge(docs, quality.learn_line_labels(docs.select("doc_id", "text").join(labels, "doc_id")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page: page_id, url, text, n_chars."""
    return pages.main_texts(load_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of each embedding whose vec_id is divisible by 100: query_id, rank, vec_id, score."""
    return vectors.nearest(vectors.whole_vectors(load_table(spark, tables_dir, "embeddings")), F.col("vec_id") % 100 == 0, k=10)


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier ones, as sizes and a checksum."""
    return passages.repeated_passages(documents(spark, tables_dir))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a network trained on all documents."""
    return pseudo_likelihood.score_corpus(documents(spark, tables_dir))


def approximate_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest vectors found for each embedding whose vec_id is divisible by 20: query_id, rank, vec_id, score."""
    return neighbours.search(load_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece tokenizer correspond in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.align(documents(spark, tables_dir), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents: lang, rank, phrase, a, l, r, n, score."""
    return collocations.collocations(documents(spark, tables_dir))
