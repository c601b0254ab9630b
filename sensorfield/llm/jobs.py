"""Jobs over stored tables: each applies one operator to its whole table and digests the output.

``root`` holds ``<table>.parquet`` for the tables a job reads. Vocabulary files come from a folder
that defaults to the environment variable ``TOKENIZER_DIR``; they are read once on the driver and
sent to the tasks, so only the driver needs them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorfield.llm import alignment, byte_pairs, chat, licenses, main_text, manifest, packing, repeats, repetition, simhash, token_files, toxicity, vector_search
from sensorfield.session import fresh_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> str:
    """Content of a public vocabulary file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def piece_model(folder: str | None = None) -> bytes:
    """Content of the public sentencepiece model."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def byte_pair_round_trip(spark: SparkSession, root: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Encode every text with the multilingual byte-level vocabulary, decode it, and digest both."""
    ranks = byte_pairs.parse_ranks(vocabulary("byte_bpe_multi_50k.tiktoken", vocabulary_dir))
    encoded = byte_pairs.encode_texts(_table(spark, root, "documents"), ranks, decode=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_files_read_back(spark: SparkSession, root: str, vocabulary_dir: str | None = None,
                          end_id: int = 2) -> DataFrame:
    """Write all documents' ids as compressed token files below the shared folder and read them back."""
    path = fresh_path(spark, "token-files")
    words = vocabulary("byte_bpe_50k.json", vocabulary_dir)
    token_files.write_token_files(_table(spark, root, "documents"), path, words, end_id)
    return token_files.read_token_files(spark, path)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and component of every document: four-word shingles, at most four differing bits."""
    found = simhash.near_copies(_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases, labels and a score for every document."""
    found = licenses.scan_licenses(_table(spark, root, "documents"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})


def repetition_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    return repetition.quality(_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), vocabulary("word_bpe_49k.json", vocabulary_dir))


def is_held_out() -> Column:
    """A third of the documents, by a checksum of their ids, whose labels measure accuracy and teach nothing."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, root: str) -> toxicity.Model:
    """Model from the stored labels of ``docs``, without those that are held out."""
    return toxicity.learn(docs, _table(spark, root, "labels").where(~is_held_out()))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document."""
    docs = _table(spark, root, "documents")
    return toxicity.score_texts(docs, toxicity_model(spark, docs, root)).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations stored as rows by turn, read them back, and digest turns and learned texts.

    Each row answers the one before it in its conversation; rows of one turn follow by role and text.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    messages = conversations.select(
        F.col("conv_id").alias("tree_id"), place.alias("message_id"), (place - 1).alias("parent_id"), "role", "text",
        F.lit(0.0).alias("score"))
    formatted = chat.format_conversations(messages)
    read = formatted.select(
        F.col("tree_id").alias("conv_id"), chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"), F.length("formatted").alias("size"))
    text = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.col("size").cast("long").alias("formatted_chars"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches among all embeddings for each one whose id is divisible by 100."""
    return vector_search.search(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def repeats_removed(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document without passages of 50 words that an earlier document holds too."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs, tidy=True).select("row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, root: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Byte-level tokens and pieces of every document, aligned and scored by the corpus's own links."""
    return alignment.align_tokens(
        _table(spark, root, "documents"), vocabulary("byte_bpe_50k.json", vocabulary_dir), piece_model(vocabulary_dir))


#: What a document's leaf in the dataset manifest covers, in this order.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def verify_documents(docs: DataFrame) -> DataFrame:
    """Proofs of all documents against their manifest, in which a third of the texts, by a checksum of the
    ids, have lost their capitals since."""
    third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = manifest.verify(docs, LEAF_COLUMNS, {"text": F.when(third, lowered).otherwise(F.col("text"))})
    written = {c: F.lower(F.hex(c)) for c in ("leaf", "subroot", "root", "folded_root")}
    return found.withColumns(written | {"proof": F.sha2(F.lower(F.hex("proof")), 256)}).withColumnRenamed("proof", "proof_sha256")


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Build the manifest of the stored documents and check changed copies of them against it."""
    return verify_documents(_table(spark, root, "documents"))


def extracted_pages(spark: SparkSession, root: str) -> DataFrame:
    """The article of every stored page."""
    pages = _table(spark, root, "pages")
    found = main_text.extract_main_text(pages.select(F.struct("page_id", "url").alias("page"), "html"), "page")
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
