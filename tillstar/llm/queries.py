"""Report queries that run the corpus operators on a data directory. Large outputs are reported as digests."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from tillstar.llm.encoding import encode
from tillstar.llm.jaccard import JaccardJoin
from tillstar.llm.language import identify_language, train_language_model
from tillstar.llm.licences import scan_licences
from tillstar.llm.neighbours import nearest_neighbours
from tillstar.llm.packing import pack_documents
from tillstar.llm.shingles import Similarity
from tillstar.llm.substrings import remove_repeated_passages
from tillstar.llm.tables import documents, stored
from tillstar.llm.token_counts import count_tokens

TOKEN_LIMIT = 512
NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50
NEAR_DUPLICATE_SIMILARITY = Similarity(shingle_words=3, threshold=Fraction(9, 10))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    pieces = pack_documents(documents(spark, data_dir)).withColumn(
        "ids_crc32", crc32("tokens")
    )
    return pieces.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the text decoded from them."""
    return encode(documents(spark, data_dir), round_trip=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
        "n_reused_bytes",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours among all embeddings for each one whose id is a multiple of 50."""
    embeddings = stored(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.where(col("vec_id") % QUERY_STRIDE == 0), embeddings, NUM_NEIGHBOURS
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. A quarter of them are marked `held_out` and excluded from training."""
    docs = documents(spark, data_dir).withColumn(
        "held_out", expr("crc32(string(doc_id)) % 4 <=> 2")
    )
    model = train_language_model(docs.where("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences that each document is the text of or declares, as a count and a comma-separated list."""
    return scan_licences(documents(spark, data_dir)).selectExpr(
        "doc_id",
        "text_licence",
        "size(licences) AS n_licences",
        "array_join(licences, ',') AS licences",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document duplicates from earlier ones and a digest of the remaining words."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    deduplicated = remove_repeated_passages(documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the token limit."""
    counts = count_tokens(documents(spark, data_dir))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def close_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.9 on three-word shingles."""
    return JaccardJoin(
        documents(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    ).components()
