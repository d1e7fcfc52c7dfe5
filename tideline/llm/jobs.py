"""The corpus operators applied to whole tables of a folder, with production settings.

Every function takes a session and the folder that holds ``documents.parquet``,
``pages.parquet`` and ``embeddings.parquet``, and returns one row for each row of its table
unless its docstring says otherwise. Vocabulary files are found in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm import quality_rules
from tideline.llm.binary_packing import cut, number_sequences
from tideline.llm.cap_filters import near_vectors
from tideline.llm.chosen_path import near_duplicates
from tideline.llm.fuzzy_lines import drop_repeated_lines
from tideline.llm.maxent_lm import score_texts
from tideline.llm.rank_merge_counts import count_tokens
from tideline.llm.source_mixing import mix
from tideline.llm.stratified_shards import interleave
from tideline.llm.toxicity import score_toxicity
from tideline.llm.trie_codes import compress
from tideline.llm.url_filter import Rule, judge

#: Site rules that come before the URL model.
URL_RULES = [Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"), Rule("allow", "org/fr/")]
#: Groups of sources that share a top-level weight in the mixture: the last digit of the source's name.
DOMAINS = {"0": 2.0, "1": 1.5}
LANGUAGES = {"en": 2.0}


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def vocabulary(folder: str | None = None) -> str:
    return f"{folder or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """24 shards of equal row counts, each with the corpus's mixture of sources."""
    data = F.coalesce("text", F.lit("")).cast("binary")
    slim = _documents(spark, tables).select("doc_id", "source", (F.length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    placed = interleave(slim, F.col("source"), [F.col("doc_id"), F.col("text_crc32"), F.col("size")], 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Components of documents that share 80 % of their four-word shingles."""
    return near_duplicates(_documents(spark, tables), width=4, percent=80)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document, and whether it passes a context of 1,024 tokens."""
    counted = count_tokens(_documents(spark, tables).select("doc_id", "text"), vocabulary())
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > 1024).alias("over_limit"))


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """One row for each piece of a document; every piece is a sequence of its own, of power-of-two length."""
    pieces = cut(_documents(spark, tables), vocabulary())
    digest = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "part", "nth")
    return (number_sequences(digest).withColumn("offset", F.lit(0).cast("long"))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))


def mix_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents drawn to weighted domains, languages and sources, as many words as the corpus has.

    One row for each drawn copy of a document, numbered by ``epoch``.
    """
    return draw_mixture(_documents(spark, tables))


def draw_mixture(docs: DataFrame) -> DataFrame:
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^ \t-\r]+"))
    levels = [F.substring("source", -1, 1), F.col("lang"), F.col("source")]
    return mix(docs, levels, [DOMAINS, LANGUAGES, {}], words, [F.col("doc_id"), F.xxhash64("text")])


def judge_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, and whether the rules keep it."""
    docs = quality_rules.cascade(_documents(spark, tables).select("doc_id", "text"), quality_rules.default_rules(F.col("text")))
    counted = (docs.withColumn("words", quality_rules.words_of(F.col("text")))
               .select("doc_id", F.size("words").cast("long").alias("n_words"), quality_rules.count_word_chars(F.col("words")).alias("word_chars"),
                       quality_rules.count_symbols(F.col("text")).alias("n_symbols"), quality_rules.count_duplicate_lines(F.col("text")).alias("n_dup_lines"),
                       quality_rules.count_repeated_words(F.col("words")).alias("n_repeat_words"), "rejected_by"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (counted.withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("rejected_by").isNull())
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by"))


def link_near_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Components of embeddings whose cosine is 0.9 or more."""
    return near_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))


def judge_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict on every page's URL, by site rules or else by the words of its host and path."""
    judged = judge(spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def clean_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the lines that repeat, exactly or nearly, an earlier line of the corpus."""
    return drop_repeated_lines(_documents(spark, tables))


def score_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document's text, learned from six documents in seven."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    return score_texts(_documents(spark, tables), held_out)


def compress_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """An eight-byte code for every embedding, with its error and the codebooks' digest."""
    return compress(spark.read.parquet(f"{tables}/embeddings.parquet"))


def judge_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four documents in five."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    return score_toxicity(_documents(spark, tables), spark.read.parquet(f"{tables}/labels.parquet"), held_out)
