"""Pipeline that turns raw documents into a tokenized training mixture.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the last return
the `documents` schema and ignore extra columns. Empty input passes through every stage and produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsift.filesystem import Folder
from loadsift.llm.language import fit_language_id_model, identify_languages
from loadsift.llm.line_dedup import remove_repeated_lines
from loadsift.llm.mixing import mix_sources
from loadsift.llm.near_dedup import drop_near_duplicates
from loadsift.llm.pieces import SentencePieceCodec, encode_pieces
from loadsift.llm.queries import (
    DEFAULT_MIXTURE,
    piece_model_path,
    read_table,
    with_domain,
)
from loadsift.scratch import resolve_output_folder
from loadsift.session import get_session

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set `lang` to the predicted language and drop documents whose text is null, has no letters or is ambiguous.

    The model is trained on the labelled documents. If there are none, only texts without letters can be rejected.
    """
    docs = docs.select(COLUMNS)
    model = fit_language_id_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    identified_df = identify_languages(docs, model).filter("NOT ambiguous")
    return identified_df.withColumn("lang", F.col("lang_pred")).select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate spans of lines, keeping the first occurrence, and drop documents that become blank as a result.

    `n_chars` is recomputed. Texts that were already null or empty are kept, and duplicate rows get the same result.
    """
    deduplicated_df = remove_repeated_lines(docs.select(COLUMNS))
    filtered_df = deduplicated_df.filter(
        (F.col("n_removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    return filtered_df.withColumn("n_chars", F.length("text").cast("long")).select(
        COLUMNS
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and all but the first of each near-duplicate cluster. Texts without words are all kept."""
    return drop_near_duplicates(docs.select(COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture, with one row per document per sampled epoch. Documents without words are dropped."""
    return mix_sources(with_domain(docs.select(COLUMNS)), DEFAULT_MIXTURE).select(
        COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with SentencePiece token ids, validated by a round trip. Null and empty texts get no tokens."""
    return encode_pieces(
        docs.select(COLUMNS), SentencePieceCodec.load(piece_model_path())
    ).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run the pipeline on `documents`. Each stage writes Parquet to a folder named after it, which the next one reads.

    The folders are created in `output_dir`, which defaults to a new folder under `spark.checkpoint.dir`. With `resume`,
    an interrupted run continues after its last completed stage. Existing output is never overwritten.
    """
    output_root = resolve_output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = Folder(spark, f"{output_root}/{name}")
        resume = resume and stage_dir.has("_SUCCESS")
        if not resume:
            if stage_dir.names():
                raise FileExistsError(f"{stage_dir.path} holds files of an earlier run")
            # Use append mode because a failed write leaves an empty folder behind.
            stage(spark, docs, sf_dir).write.mode("append").parquet(stage_dir.path)
        docs = spark.read.parquet(stage_dir.path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized training mix."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the results of the stages")
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that are complete in the output folder",
    )
    arguments = parser.parse_args()
    run(get_session(), arguments.tables, arguments.output, arguments.resume)
