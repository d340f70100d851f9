"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory. All but
the last preserve the input columns. The first stage drops null and empty texts and the second
removes duplicate rows. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.corpus import stored
from freshet.llm.packing import pack_documents
from freshet.llm.pii import mask_personal_data
from freshet.llm.quality_rules import apply_quality_rules
from freshet.llm.queries import default_encoder, ids_checksum, read_documents
from freshet.llm.repeats import remove_repeats
from freshet.llm.simhash import drop_near_duplicates


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return apply_quality_rules(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group. Texts with no words form one group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document. Rows are kept even if no text remains."""
    return _refresh_n_chars(remove_repeats(docs))


def mask_personal_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags. All rows are kept, and null text stays null."""
    return _refresh_n_chars(mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokens into sequences, returning one row per chunk with its token IDs and checksum."""
    return pack_documents(docs, default_encoder()).select(
        "doc_id",
        "start",
        "length",
        ids_checksum(),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", mask_personal_details),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate results to Parquet."""
    docs = read_documents(spark, sf_dir)
    *cleaning_stages, final_stage = [stage for _, stage in STAGES]
    for stage in cleaning_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
