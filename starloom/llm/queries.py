"""Queries that run the operators on full tables in a directory, reducing large outputs to digests.

Digests make it cheap to compare two runs or two implementations. Call the operators directly to
get the full texts, ids and spans.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.extraction import extract_main_text, fit_weights
from starloom.llm.frames import text_or_empty
from starloom.llm.jaccard import JaccardJoin
from starloom.llm.neighbours import nearest_neighbours
from starloom.llm.packing import pack_documents
from starloom.llm.pieces import encode_pieces
from starloom.llm.quality import fit_quality_model
from starloom.llm.repeats import remove_duplicate_substrings
from starloom.llm.secret_examples import generate_synthetic_findings
from starloom.llm.secret_scan import MODEL_KIND, RULES, fit_secret_model, scan_secrets
from starloom.llm.segments import vocabulary_path

QUALITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def reference_sql(name: str) -> str:
    """Return the reference DuckDB statement, over table views, for a query expressible in SQL."""
    return (files("starloom.llm") / "sql" / f"{name}.sql").read_text("utf-8")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set reserved for measuring accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, without using held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = fit_quality_model(docs, training_labels(spark, data_dir)).score(docs)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 0.85 Jaccard similarity over four-word shingles."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), n=4, threshold=0.85
    ).classes()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_weights(pages)).select(
        "page_id", "url", "text"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of those with an id divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece token ids and decoded text."""
    model_path = vocabulary_path("piece_bpe_32k.model")
    encoded = encode_pieces(
        read_table(spark, data_dir, "documents"), model_path, round_trip=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's rule matches, plus all spans as a string."""
    docs = read_table(spark, data_dir, "documents")
    scanned = scan_secrets(docs, fit_secret_model(generate_synthetic_findings(docs)))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast(
            "long"
        )

    rule_matches = F.filter("secrets", lambda span: span["kind"] != MODEL_KIND)
    return scanned.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in RULES),
        F.sha2(format_spans(rule_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents and return word counts and a text digest."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), 13
    )
    normalized = F.trim(F.regexp_replace(text_or_empty("text"), r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2(normalized, 256).alias("kept_sha256")
    )


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4096-token sequences and add a checksum of each chunk's token ids."""
    chunks = pack_documents(
        docs, vocabulary_path("word_bpe_49k.json", tokenizer_dir), end_id=2
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return training_pieces(read_table(spark, data_dir, "documents")).drop("token_ids")
