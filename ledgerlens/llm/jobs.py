"""Jobs that run the corpus operators over a folder of tables.

Each takes (spark, tables_dir) and reads whole tables: ``documents``,
``labels``, ``pages``, ``embeddings`` and ``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import bpe, line_duplicates, mixing, nearest, personal_data, quality, toxicity, warc
from ledgerlens.llm.embedding_duplicates import embedding_duplicate_groups
from ledgerlens.llm.lexical_search import best_documents
from ledgerlens.llm.near_duplicates import near_duplicate_groups
from ledgerlens.llm.repeated_passages import without_repeated_passages
from ledgerlens.session import scratch_dir

#: Exponent that evens out the shares of sources, languages and topics: large ones shrink,
#: rare ones grow, and most of the corpus stays.
BALANCE: mixing.Targets = {"source": 0.7, "lang": 0.7, "topic": 0.7}
#: Time of the first capture; pages carry none, so their ids stand for seconds, up to 34 years of them.
CRAWL_START = 1_700_000_000


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary_path() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out(id_col: str = "doc_id") -> Column:
    """A third of the documents, by the checksum of their id, that no model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def balanced_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents sampled to target shares of sources, languages and topics, with their weights."""
    mixed = mixing.mix(mixing.with_topic(_table(spark, tables_dir, "documents")), BALANCE)
    return mixed.select("doc_id", "source", "lang", "topic", "n_tokens", "weight", "probability")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near-duplicates."""
    return near_duplicate_groups(_table(spark, tables_dir, "documents"))


def _drawn(ids: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` of the documents in ``ids``, chosen by the hash of their id; all if there are fewer."""
    share = min(1.0, rows / max(1, ids.count()))
    return ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))


def _learnable(spark: SparkSession, tables_dir: str, label: str, rows: int, values: tuple[int, ...] = (0, 1)) -> DataFrame:
    """``text`` and ``label`` of about ``rows`` documents of each label that models may learn from.

    The ids are drawn first, so only the texts in use are fetched.
    """
    labels = _table(spark, tables_dir, "labels").where(~held_out()).select("doc_id", F.col(label).cast("int").alias("label"))
    drawn = [_drawn(labels.where(F.col("label") == value), rows) for value in values]
    chosen = drawn[0] if len(drawn) == 1 else drawn[0].union(drawn[1])
    return _table(spark, tables_dir, "documents").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def _predicted(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document, by a model that has not seen the held-out third."""
    model = toxicity.learn(_learnable(spark, tables_dir, "toxic", toxicity.ROWS_PER_LABEL))
    return _predicted(toxicity.score(_table(spark, tables_dir, "documents"), model), 0.7)


def quality_model(spark: SparkSession, tables_dir: str) -> quality.QualityModel:
    """Fit the quality model to trusted good documents and to documents without a label.

    If every document has a label, all that may be learnt from stand for the web text.
    """
    docs = _table(spark, tables_dir, "documents").where(~held_out()).select("doc_id", "text")
    web = _drawn(docs.select("doc_id").join(_table(spark, tables_dir, "labels"), "doc_id", "left_anti"), quality.WEB_ROWS)
    if web.isEmpty():
        web = _drawn(docs.select("doc_id"), quality.WEB_ROWS)
    return quality.learn(_learnable(spark, tables_dir, "quality", quality.TRUSTED_ROWS, (1,)),
                         docs.join(F.broadcast(web), "doc_id", "left_semi"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document, by a model that has not seen the held-out third."""
    model = quality_model(spark, tables_dir)
    return _predicted(quality.with_score(_table(spark, tables_dir, "documents"), model), 0.5)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that repeat earlier ones."""
    return line_duplicates.remove_repeated_lines(_table(spark, tables_dir, "documents"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of each document, and digests of its ids and of the decoded text."""
    path = vocabulary_path()
    decoded = bpe.decode_documents(bpe.encode_documents(_table(spark, tables_dir, "documents"), path), path)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the personal data in each document."""
    found = personal_data.personal_data(_table(spark, tables_dir, "documents"))
    base = personal_data.KINDS[:4]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}")
              for kind in base]
    return found.select("doc_id", *counts,
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    table = _table(spark, tables_dir, "embeddings")
    found = nearest.nearest_neighbours(table, table.where(F.col("vec_id") % 100 == 0))
    return found.select("query_id", "rank", "vec_id", "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files and report what their merged index says of each."""
    time = F.timestamp_seconds(F.lit(CRAWL_START) + F.pmod("page_id", F.lit(1 << 30)))
    pages = _table(spark, tables_dir, "pages").withColumn(
        "captured_at", F.date_format(time, "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    folder = scratch_dir(spark, "warc") + "/archives"
    warc.write_archives(pages, folder)
    return warc.capture_history(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's links and group of near-duplicates with the same label."""
    return embedding_duplicate_groups(_table(spark, tables_dir, "embeddings"))


def documents_like_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share the most telling terms with each benchmark item, to look for leaked tests."""
    return best_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages of 100 bytes or more that appeared earlier."""
    left = without_repeated_passages(_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
