"""Predefined corpus jobs over a data directory with ``documents`` and ``labels`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from tillwatch.llm.exact_dedup import find_exact_duplicates
from tillwatch.llm.jaccard_join import jaccard_join
from tillwatch.llm.language_id import fit_language_model, identify_languages
from tillwatch.llm.packing import pack_documents
from tillwatch.llm.quality_classifier import fit_quality_model, score_quality
from tillwatch.llm.quality_rules import apply_quality_rules
from tillwatch.llm.sentence_pieces import PieceVocabulary, encode_and_verify
from tillwatch.llm.token_counts import PieceCounter, count_tokens
from tillwatch.llm.token_files import read_token_files, write_token_files
from tillwatch.llm.tokens import ID_TYPE, DocumentEncoder, vocabulary_path
from tillwatch.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from tillwatch.llm.training import in_fold
from tillwatch.sources.tables import repartition_if_small_file, table_path
from tillwatch.workspace import new_workspace_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_ID = 1

# Minimum score for a document to be classified as high quality.
QUALITY_THRESHOLD = 0.3


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )


def load_document_encoder(tokenizer_dir: str | None = None) -> DocumentEncoder:
    """Load the tokenizer used for token files and training sequences."""
    return DocumentEncoder(vocabulary_path(WORD_VOCABULARY, tokenizer_dir), END_ID)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, holding out 25%."""
    labels_df = _read_training_labels(spark, data_dir, "toxic", _held_out_quarter())
    return fit_toxicity_model(read_documents(spark, data_dir), labels_df)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.8 on five-word shingles."""
    return jaccard_join(_read_repartitioned_documents(spark, data_dir)).drop(
        "is_first", "row_key"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 20% of labels."""
    labels_df = _read_training_labels(spark, data_dir, "quality", _held_out_fifth())
    model = fit_quality_model(read_documents(spark, data_dir), labels_df)
    scored_df = score_quality(_read_repartitioned_documents(spark, data_dir), model)
    return _with_prediction(scored_df, _held_out_fifth(), QUALITY_THRESHOLD)


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, training on ``lang`` with 20% of documents held out."""
    docs_df = _read_repartitioned_documents(spark, data_dir)
    predictions_df = identify_languages(
        docs_df, fit_language_model(docs_df.where(~_held_out_fifth()))
    )
    return predictions_df.select(
        "doc_id", _held_out_fifth(), "lang_pred", "score", "proportions"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, perplexity and whether it passes quality rules."""
    return apply_quality_rules(_read_repartitioned_documents(spark, data_dir)).drop(
        "row_key"
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files and read back each document's location and checksum."""
    path = output or new_workspace_path(spark, "tokens")
    write_token_files(
        _read_repartitioned_documents(spark, data_dir),
        load_document_encoder(tokenizer_dir),
        path,
    )
    return _with_checksum(read_token_files(spark, path))


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, checksum and round-trip check result."""
    vocabulary = PieceVocabulary(vocabulary_path(PIECE_VOCABULARY, tokenizer_dir))
    return encode_and_verify(
        _read_repartitioned_documents(spark, data_dir), vocabulary
    ).select(
        "doc_id",
        expr(f"length(ids) div {ID_TYPE.itemsize}").alias("n_pieces"),
        crc32("ids").alias("ids_crc32"),
        "round_trip",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out 25% of labels."""
    scored_df = score_toxicity(
        _read_repartitioned_documents(spark, data_dir),
        train_toxicity_model(spark, data_dir),
    )
    return _with_prediction(scored_df, _held_out_quarter(), THRESHOLD)


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count greedy word pieces per document to estimate token budgets without tokenizing."""
    counter = PieceCounter.from_sentence_pieces(
        vocabulary_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    return count_tokens(_read_repartitioned_documents(spark, data_dir), counter)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's position."""
    docs_df = read_documents(spark, data_dir)
    return _with_checksum(pack_documents(docs_df, load_document_encoder(tokenizer_dir)))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by whitespace-normalized text and flag the one to keep in each group."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("row_key")


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small_file(
        read_documents(spark, data_dir), table_path(data_dir, "documents")
    )


def _held_out_fifth() -> Column:
    return in_fold(5, 0).alias("held_out")


def _held_out_quarter() -> Column:
    return in_fold(4, 2).alias("held_out")


def _read_training_labels(
    spark: SparkSession, data_dir: str, name: str, held_out: Column
) -> DataFrame:
    labels_df = spark.read.parquet(table_path(data_dir, "labels"))
    return labels_df.where(~held_out).select("doc_id", col(name).alias("label"))


def _with_prediction(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", held_out, "score", predicted, *scored_df.columns[2:]
    )


def _with_checksum(tokens_df: DataFrame) -> DataFrame:
    return tokens_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
