"""The corpus operators applied to the tables of a data folder.

Each function takes the session and the folder that holds ``documents.parquet`` and its
companions, runs one operator over the whole table and returns one row per document or page,
with digests in place of long texts.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickbars.llm import fingerprints, tokens
from tickbars.llm.alignment import with_link_support
from tickbars.llm.chat import format_reply_trees, masked_texts, read_turns
from tickbars.llm.decontamination import benchmark_matches
from tickbars.llm.html_text import extract_main_text
from tickbars.llm.near_dedup import near_duplicates
from tickbars.llm.neighbours import with_next
from tickbars.llm.passages import remove_repeated_passages
from tickbars.llm.quality import quality_score, train_quality
from tickbars.llm.sharding import hilbert_shards
from tickbars.llm.spelling import spelling_variants, word_counts
from tickbars.llm.surrogates import replace_personal_data
from tickbars.llm.url_filter import Rule, judge_urls, labels_by_host_words

#: A document is kept if it is good with at least this probability.
MIN_QUALITY = 0.3
SHARDS = 24
#: Surrogates depend on this key; set the variable to a secret of your own in production.
SURROGATE_KEY_VARIABLE = "SURROGATE_KEY"
VARIANT_MIN_LENGTH, VARIANT_MIN_COUNT = 5, 3
URL_RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def surrogate_key() -> str:
    return os.environ.get(SURROGATE_KEY_VARIABLE, "surrogates")


def ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def training_labels(labels: DataFrame) -> DataFrame:
    """Four fifths of the labels, by the checksum of the document id; the rest is held out for evaluation."""
    return labels.where(~held_out(F.col("doc_id")))


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """I-Match fingerprint of every document, and how it reacts to an edit.

    The edited text has its last quarter replaced by the beginning of the next document;
    ``near_edited`` and ``near_next`` tell how alike the fingerprints of the edited text and of
    the next document are to the document's own.
    """
    docs = _table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = fingerprints.build_lexicon(docs)
    own = docs.withColumn("print", fingerprints.fingerprint(F.col("text"), lexicon))
    paired = with_next(own, "doc_id", {"next_text": F.col("text"), "next_print": F.col("print")}) \
        .withColumn("n_chars", F.char_length("text").cast("long"))
    edited = paired.withColumn("edited", F.expr(
        "concat(left(text, CAST(n_chars - n_chars div 4 AS INT)), left(next_text, CAST(n_chars div 4 AS INT)))")) \
        .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "print", "next_print",
                fingerprints.fingerprint(F.col("edited"), lexicon).alias("edited_print"))
    return edited.select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.as_text(F.col("print")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_print")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        fingerprints.likeness(F.col("print"), F.col("next_print")).alias("near_next"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash of every document and the smallest id among its near-duplicates, chains included."""
    groups = near_duplicates(_table(spark, sf_dir, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def documents_with_surrogates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with personal data and secrets replaced by surrogates of the same kind."""
    return replace_personal_data(_table(spark, sf_dir, "documents").select("doc_id", "text"), surrogate_key())


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 or more words that occur elsewhere too."""
    stripped = remove_repeated_passages(_table(spark, sf_dir, "documents").select("doc_id", "text"), size=35)
    return stripped.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every web page."""
    return _table(spark, sf_dir, "pages").select("page_id", "url", extract_main_text(F.col("html")).alias("text")) \
        .withColumn("n_chars", F.char_length("text").cast("long"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; ``held_out`` marks those whose labels were not learnt from."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    model = train_quality(docs, training_labels(_table(spark, sf_dir, "labels")))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in documents: one row for each document and item, with the place and the similarity."""
    return benchmark_matches(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, and digests of its token ids and of the bytes decoded from them."""
    return coded_documents(_table(spark, sf_dir, "documents").select("doc_id", "text")).drop("ids", "decoded")


def coded_documents(docs: DataFrame) -> DataFrame:
    """Token ids of every document and the bytes decoded from them, with the count and digests of both."""
    coded = tokens.encode_and_decode(docs, ranks_file())
    return coded.select("doc_id", "ids", "decoded", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document in 24 shards of equal row counts, laid along a Hilbert curve over its metadata."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, sf_dir, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = hilbert_shards(docs, ["lang", "source", "size", "doc_id"], SHARDS, tie=["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL; the trees learn from labels by host words."""
    pages = _table(spark, sf_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES, labelled=labels_by_host_words(pages)) \
        .select("page_id", "host", "path", "rule", "verdict")


def _read_back(conversations: pa.Array) -> pa.Array:
    rows = []
    for conversation in conversations:
        own = conversation.as_py()
        turns, learnt = read_turns(own["text"]), "".join(masked_texts(own["text"], own["loss"]))
        rows.append({"n_turns": len(turns), "turns_sha256": hashlib.sha256("".join([f"{r}\n{t}\n" for r, t in turns]).encode()).hexdigest(),
                     "loss_chars": len(learnt), "loss_sha256": hashlib.sha256(learnt.encode()).hexdigest(), "formatted_chars": len(own["text"])})
    return pa.array(rows, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                                     ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Chats (conv_id, turn, role, text) formatted for training, and digests of what is read back from the result.

    In a chat each turn answers the turn before, so it is a reply tree with one branch.
    """
    turn = F.coalesce("turn", F.lit(-(1 << 63)))
    messages = conversations.select(F.col("conv_id").alias("tree"), turn.alias("id"), "role", "text")
    before = F.lag("id").over(Window.partitionBy("tree").orderBy("id"))
    replies = messages.select("tree", "id").distinct().select("tree", "id", before.alias("parent"))
    read_back = F.arrow_udf(_read_back, "struct<n_turns:long,turns_sha256:string,loss_chars:long,loss_sha256:string,formatted_chars:long>")
    return format_reply_trees(messages, replies).select(F.col("tree").alias("conv_id"), read_back("conversation").alias("back")) \
        .select("conv_id", "back.*")


def grouped_spellings(documents: DataFrame) -> DataFrame:
    """Every frequent word of the documents with the much more frequent spelling that it is one edit away from."""
    counts = word_counts(documents, min_length=VARIANT_MIN_LENGTH).where(F.col("n") >= VARIANT_MIN_COUNT)
    return spelling_variants(counts).select("word", "form", "root", "n", "n_near", "form_n")


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, and how well the corpus supports it."""
    return with_link_support(_table(spark, sf_dir, "documents").select("doc_id", "text"), ranks_file(), piece_model())
