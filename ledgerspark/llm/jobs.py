"""The corpus operators over a folder of tables, each with standard parameters.

Every job takes ``(spark, tables_dir)`` and covers the whole table it names.
Vocabulary files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (contamination, licenses, main_text, manifest, mixing, near_vectors, periodic_runs, pieces, repeated_lines,
               simhash, token_files, toxicity, url_rules)

URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    """The path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_wording(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and templates found in every document."""
    return licenses.license_scan(_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more; the smallest id of each group is kept."""
    found = near_vectors.near_vector_groups(_table(spark, tables_dir, "embeddings"), min_cosine=0.95)
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                        (F.col("id") == F.col("component_id")).alias("kept"))


def held_out(id_col: str = "doc_id"):
    """Whether a document belongs to the third that no model may learn labels from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The model fitted without the held-out documents' labels."""
    return toxicity.fit_toxicity(docs, labels.filter(~held_out()))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; 0.7 and more is predicted toxic."""
    docs = _table(spark, tables_dir, "documents")
    scores = toxicity.score_toxicity(docs, toxicity_model(docs, _table(spark, tables_dir, "labels")))
    return scores.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, tables_dir, "pages")
    texts = main_text.extract_main_text(pages.withColumn("page", F.struct("page_id", "url")), id_col="page")
    return texts.select("id.page_id", "id.url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents contain, one row per document and item."""
    found = contamination.find_benchmark_passages(_table(spark, tables_dir, "documents"),
                                                  _table(spark, tables_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text decoded from them."""
    model = vocabulary("piece_bpe_32k.model")
    encoded = pieces.encode_pieces(_table(spark, tables_dir, "documents"), model)
    return pieces.decode_pieces(encoded, model).select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"), "ids", "text")


def lines_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that three or more share: line counts and a hash of what is left."""
    found = repeated_lines.drop_repeated_lines(_table(spark, tables_dir, "documents"))
    return found.select("row.doc_id", "n_lines", "n_dropped",
                        F.sha2(F.coalesce("row.text", F.lit("")), 256).alias("kept_sha256"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token files and read back: where each one lies, and a checksum of its ids."""
    path = token_files.write_token_files(_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups that links of two bits or fewer form."""
    found = simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for every page's URL."""
    return url_rules.judge_pages(_table(spark, tables_dir, "pages"), URL_RULES).withColumnRenamed("id", "page_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes that gives sources the weights 1, 2 and 3 in turn."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).alias("size"))
    mixed = mixing.mix_sources(docs, weights=(1, 2, 3), max_copies=3.0)
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "copies", "row.source")


def verified_manifest(docs: DataFrame, received_text: Column) -> DataFrame:
    """The manifest of all documents, grouped by source, checked against the texts that arrived.

    ``root`` is that of ``docs``; ``verified`` tells whether a document with
    ``received_text`` in place of its text still leads to it.
    """
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    original = manifest.row_hash(*columns, F.col("text"))
    received = F.when(received_text.eqNullSafe(F.col("text")), original).otherwise(manifest.row_hash(*columns, received_text))
    leaves = docs.select(F.col("doc_id").alias("id"), F.col("source").alias("group"), original.alias("leaf"),
                         received.alias("received"))
    checked = manifest.verify_documents(manifest.build_manifest(leaves), F.col("item.received"))
    return checked.select(F.col("id").alias("doc_id"), "leaf", "subroot", "root",
                          manifest.proof_hash(F.col("path")).alias("proof_sha256"), "folded_root", "verified")


def repeats_collapsed(docs: DataFrame) -> DataFrame:
    """The runs of every document: the longest one, and hashes of all of them and of the text without repeats."""
    found = periodic_runs.periodic_runs(docs)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    # The greatest of these has the greatest length, then the smallest start, then the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    found = found.withColumn("longest", longest)
    period = -F.col("longest.period")
    return found.select(F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"),
                        (-F.col("longest.start")).alias("start"), "longest.length", period.alias("period"),
                        F.floor(1000 * F.col("longest.length") / period).alias("exponent_milli"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256"))
