"""The operators applied to a folder of corpus tables, one function per result.

Each takes a session and a folder that holds ``documents``, ``embeddings`` and
``benchmark`` as Parquet, and returns a row per document, vector or match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm import (
    decontamination,
    language_model,
    languages,
    licences,
    near_copies,
    passages,
    personal_data,
    phrases,
    pieces,
    search,
    secrets,
    shards,
    top_products,
)
from gamepulse.llm.labelled_lines import labelled_table


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 13 words that an earlier one has."""
    kept = passages.remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents; a seventh of them is kept out of training."""
    remainder = F.crc32(F.col("doc_id").cast("string")) % 7
    return language_model.score_texts(_table(spark, folder, "documents"), held_out=remainder == 2)


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by links of 90% similarity between their sets of three-word shingles."""
    return near_copies.link_near_copies(_table(spark, folder, "documents"), similarity=0.9, shingle=3)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them is kept out of fitting."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = languages.identify_languages(docs, languages.fit(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = licences.find_licences(_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("starts").cast("long").alias("n_base"),
        F.array_min("starts").alias("first_word"),
        F.array_max("starts").alias("last_word"),
        F.array_join("phrases", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that have at least 80% of a benchmark item's five-word shingles."""
    return decontamination.find_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, for shards of at most 64 MB of text."""
    return shards.assign_shards(_table(spark, folder, "documents"), max_bytes=64 << 20)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth embedding, the ten others with the largest inner product, in steps of 1/1024."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _table(spark, folder, "embeddings").where(usable).select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"),
    )
    found = top_products.top_inner_products(vectors.where("id % 100 = 0"), vectors)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def _count_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _joined(spans: Column | str) -> Column:
    """Kind, begin and end of each span as one text."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    docs = _table(spark, folder, "documents")
    found = secrets.find_secrets(docs, secrets.train(docs))
    base = F.filter("spans", lambda s: s["kind"] != "tagged")
    counts = [_count_of(kind) for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined("spans").alias("spans"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece numbers, with the digest of the text they decode to."""
    vocabulary = pieces.Vocabulary(pieces.default_vocabulary())
    encoded = pieces.encode_texts(_table(spark, folder, "documents"), vocabulary)
    decoded = pieces.decode_texts(encoded, vocabulary)
    return decoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.sha2("text", 256).alias("text_sha256"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 phrases of 2 to 5 words whose words attract each other most."""
    return phrases.find_collocations(_table(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    found = search.search_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), k=50)
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"), personal_data.train(labelled_table(spark)))
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.PATTERN_KINDS))
    counts = [_count_of(kind) for kind in personal_data.PATTERN_KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined("spans").alias("spans"))
