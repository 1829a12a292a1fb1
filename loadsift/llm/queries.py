"""Corpus operators with their production settings. Each query takes a Spark session and the input table directory.

The `*_SQL` constants are DuckDB reference queries that the tests compare the results against.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsift.functions.sql import map_lookup
from loadsift.llm.chat import render_perspectives
from loadsift.llm.exact_dedup import find_exact_duplicates
from loadsift.llm.html_text import extract_main_text
from loadsift.llm.language import fit_language_id_model, identify_languages
from loadsift.llm.licenses import scan_licenses
from loadsift.llm.line_dedup import remove_repeated_lines
from loadsift.llm.minhash import MinHasher
from loadsift.llm.mixing import MixtureLevel, MixtureConfig, mix_sources
from loadsift.llm.near_dedup import find_near_duplicates
from loadsift.llm.pieces import SentencePieceCodec, encode_pieces
from loadsift.llm.top_k import quantize, top_inner_products

PIECE_MODEL_FILENAME = "piece_bpe_32k.model"

# The curated sources by domain; every other source is web text.
DOMAINS = {
    "encyclopedia": ("src1", "src2", "src3"),
    "books": ("src4", "src5", "src6", "src7"),
    "news": ("src8", "src9", "src10", "src11"),
}
DEFAULT_MIXTURE = MixtureConfig(
    levels=(
        MixtureLevel(
            "domain", {"web": 0.45, "encyclopedia": 0.2, "books": 0.2, "news": 0.15}
        ),
        MixtureLevel(
            "lang", {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}, default_weight=0.05
        ),
        MixtureLevel("source"),
    ),
    corpus_share=0.7,
    max_epochs=2,
    seed=1,
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table stored at `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def piece_model_path() -> Path:
    """Return the default SentencePiece model path: `PIECE_MODEL_FILENAME` under `$TOKENIZER_DIR`."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {PIECE_MODEL_FILENAME}"
        )
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILENAME)


def with_domain(documents: DataFrame) -> DataFrame:
    """Add a `domain` column derived from each document's source."""
    source_to_domain = {
        source: domain for domain, sources in DOMAINS.items() for source in sources
    }
    return documents.withColumn(
        "domain", F.expr(map_lookup("source", source_to_domain, "web"))
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language. A 20% `held_out` split is excluded from training to measure accuracy."""
    documents = read_table(spark, tables_dir, "documents").selectExpr(
        "doc_id", "crc32(string(doc_id)) % 5 = 0 AS held_out", "text", "lang"
    )
    model = fit_language_id_model(documents.filter("NOT held_out"))
    return identify_languages(documents.drop("lang"), model).drop("text")


def document_pieces(
    spark: SparkSession, tables_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document with SentencePiece, and check that its ids decode back to the original text."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_pieces(
        documents, SentencePieceCodec.load(model_path or piece_model_path())
    ).drop("text")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(
        read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    ).drop("html")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect license texts and notices in each document."""
    scanned = scan_licenses(
        read_table(spark, tables_dir, "documents").select("doc_id", "text")
    )
    return scanned.select(
        "doc_id", "license", "category", "dice", "licenses", "matches"
    )


EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM normalised
"""


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, and mark the longest in each group as kept."""
    return find_exact_duplicates(read_table(spark, tables_dir, "documents"))


def chat_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render each conversation once per participant, with a mask marking that participant's turns."""
    return render_perspectives(read_table(spark, tables_dir, "conversations"))


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, with components quantized to 1/256."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, 5)


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1), lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM texts
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster near-duplicates (5-word shingles, Jaccard >= 0.85), and mark the lowest id in each cluster as kept."""
    return find_near_duplicates(
        read_table(spark, tables_dir, "documents"), MinHasher(threshold=0.85)
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate repeated runs of lines in the documents, keeping the first occurrence."""
    return remove_repeated_lines(
        read_table(spark, tables_dir, "documents").select("doc_id", "text")
    )


def training_mix(
    spark: SparkSession, tables_dir: str, recipe: MixtureConfig = DEFAULT_MIXTURE
) -> DataFrame:
    """Sample documents to match the target token shares by domain, then language, then source."""
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    return mix_sources(with_domain(documents), recipe)
