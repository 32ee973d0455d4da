"""The corpus operators applied to whole tables, with production parameters: functions of (spark, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanedrift.llm.lexical_search import rank_documents
from lanedrift.llm.line_dedup import dedup_lines
from lanedrift.llm.line_quality import fit_quality, score_quality
from lanedrift.llm.main_text import extract_main_text
from lanedrift.llm.mixing import mix_report
from lanedrift.llm.near_duplicates import near_duplicates
from lanedrift.llm.neighbours import nearest
from lanedrift.llm.personal_data import KINDS, find_personal_data, fit_spans, span_list
from lanedrift.llm.pieces import encode_texts, load_pieces
from lanedrift.llm.quality_rules import judge
from lanedrift.llm.sharding import deal_out
from lanedrift.llm.shared import new_folder
from lanedrift.llm.warc import read_warc, write_warc
from lanedrift.llm.whitening import whitened_components


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str = "piece_bpe_32k.model") -> str:
    """Path of a tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents grouped by nearly equal two-word shingle sets; one of each group is kept."""
    return near_duplicates(_table(spark, sf_dir, "documents"), width=2)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document already holds, and how many lines lost words."""
    return dedup_lines(_table(spark, sf_dir, "documents")).select("row.doc_id", "text", "deleted")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words taken of every document when sources are mixed to their target weights."""
    return mix_report(_table(spark, sf_dir, "documents"))


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, distances from the language's usual histograms, and verdict per document."""
    return judge(_table(spark, sf_dir, "documents")).select("row.doc_id", "*").drop("row")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one."""
    return nearest(_table(spark, sf_dir, "embeddings"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as its record tells it after a round trip through WARC archives."""
    archive = new_folder(spark, "archive")
    write_warc(_table(spark, sf_dir, "pages"), archive)
    page = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d*):", 1).try_cast("long")
    is_revisit = F.col("record_type") == "revisit"
    return read_warc(spark, archive).select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.when(is_revisit, F.col("payload_digest")).otherwise(F.sha1("payload")).alias("payload_digest"),
        "record_type", F.when(is_revisit, page("refers_to")).alias("refers_to"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out of the fit."""
    docs = _table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    field = fit_quality(docs, _table(spark, sf_dir, "labels").where(~held_out))
    return score_quality(docs, field).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(_table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of every document, and whether they decode to its very text."""
    encoded = encode_texts(_table(spark, sf_dir, "documents"), load_pieces(tokenizer_file()))
    return encoded.select("row.doc_id", "tokens", F.size("tokens").cast("long").alias("n_tokens"), "exact")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Addresses, IP, card and phone numbers in every document, with their places."""
    docs = _table(spark, sf_dir, "documents")
    found = find_personal_data(docs, fit_spans(docs))
    more = lambda kind: F.transform(F.filter("more", lambda x: x["kind"] == kind), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))
    places = lambda kind: F.transform(kind, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))
    return found.select(
        "row.doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(span_list(*[(kind, F.col(kind)) for kind in KINDS]), 256).alias("base_sha256"),
        span_list(*[(kind, F.array_sort(F.concat(places(kind), more(kind)))) for kind in KINDS]).alias("spans"),
        F.size("more").cast("long").alias("n_more"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document and its place there, in a uniformly random order of all documents."""
    text = F.coalesce("row.text", F.lit(""))
    return deal_out(_table(spark, sf_dir, "documents").select("doc_id", "text"), shards=16).select(
        "row.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by weighted terms."""
    return rank_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), k=10)


def whitened_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector along the four directions of most variance, scaled to variance one."""
    return whitened_components(_table(spark, sf_dir, "embeddings"))
