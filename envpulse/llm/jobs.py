"""Named jobs over a folder of tables (``<folder>/<table>.parquet``).

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark``
(item_id, text), ``labels`` (doc_id, quality, toxic), ``embeddings`` (vec_id,
embedding, label).  Each job takes ``(spark, folder)`` and applies one operator
to the whole table.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envpulse.config import new_work_dir
from envpulse.llm import (decontamination, language_id, licenses, packing, passages, pseudonyms, quality, simhash, token_alignment,
                          token_files, toxicity, vector_search)
from envpulse.llm.batches import saved
from envpulse.sources.tables import table_path

#: Setting that holds the key of the pseudonyms, so that runs agree; unset: a new key for each run.
KEY_SETTING = "spark.envpulse.pseudonymKey"
#: Up to so many labels (some 100 MB) are sent to the texts; beyond it both sides are shuffled.
LABELS_SENT = 4_000_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column, folds: int) -> Column:
    """The share of the data that a document belongs to, by its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def held_out(doc_id: Column, folds: int, fold_no: int) -> Column:
    """Documents kept from learning; a row without id is never learned from nor held out."""
    return F.coalesce(fold(doc_id, folds) == fold_no, F.lit(False))


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, read them back: place, size and checksum of each document's ids."""
    docs, path = table(spark, folder, "documents"), new_work_dir(spark, "tokens")
    files = max(1, spark.read.parquet(table_path(folder, "documents")).rdd.getNumPartitions())
    token_files.write_tokens(docs, path, tokenizer_file("byte_bpe_50k.json"), files=files)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", token_files.ids_crc32(F.col("ids")).alias("ids_crc32"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with pseudonyms for personal data and the kinds found."""
    return pseudonyms.pseudonymise(table(spark, folder, "documents"), pseudonym_key(spark))


def pseudonym_key(spark: SparkSession) -> bytes:
    return spark.conf.get(KEY_SETTING, None).encode() if spark.conf.get(KEY_SETTING, None) else secrets.token_bytes(32)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return simhash.near_duplicates(docs).select("doc_id", "fingerprint", "component_id", "component")


def learned_languages(spark: SparkSession, folder: str) -> dict[str, bytes]:
    docs = table(spark, folder, "documents")
    return language_id.language_dictionaries(docs.where((fold(F.col("doc_id"), 3) != 1)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = language_id.identify_language(docs, learned_languages(spark, folder))
    return found.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_sure")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in benchmark items, and the items."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_matches(docs, table(spark, folder, "benchmark"))
    # The text goes before anything is derived from the matches, so that it isn't carried along.
    overlap = decontamination.benchmark_overlap(found.drop("text"))
    return overlap.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                          F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256).alias("items_sha256"), "contaminated", "matches")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in the packed training sequences."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of them is held out from learning."""
    docs, labels = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels")
    known = labels.where(fold(F.col("doc_id"), 4) != 2).select("doc_id", F.col("quality").alias("label"))
    sent = F.broadcast(known) if known.count() <= LABELS_SENT else known
    score = quality.fit_rules(docs.join(sent, "doc_id")).score(F.col("text"))
    scored = docs.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; the labels of a fifth are held out from learning.

    A fifth of the other texts isn't shown to the models as labelled, and sets the scale of the score.
    """
    docs, labels = table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "labels")
    known = labels.where(fold(F.col("doc_id"), 5) != 0).select("doc_id", "toxic")
    apart = F.pmod(F.xxhash64("text", F.lit("toxicity scale")), F.lit(5)) == 0
    sent = F.broadcast(known) if known.count() <= LABELS_SENT else known
    shown = docs.join(sent, "doc_id", "left").withColumn("toxic", F.when(~apart, F.col("toxic")))
    rated = toxicity.append_ratio(docs.withColumn("apart", apart), toxicity.learn_weights(shown))
    rated = saved(rated.select("doc_id", "apart", "toxic_ratio"))
    scale = toxicity.fit_scale(rated.where("apart").join(known, "doc_id"))
    scored = rated.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), scale.score(F.col("toxic_ratio")).alias("score"), "toxic_ratio")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_ratio")


def token_alignment_report(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = token_alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    checksum = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", checksum.alias("groups_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    return vector_search.nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too."""
    return passages.repeated_passages(table(spark, folder, "documents"))
