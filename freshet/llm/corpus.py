"""Spark helpers shared by the operators: input columns, sampling and materialization."""

from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.sources.workspace import materialize

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_conf_lock = Lock()


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def version() -> Column:
    """Return a hash of the text, used to distinguish rows with the same ``doc_id``."""
    return F.xxhash64(text_or_empty())


def as_bytes(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` as non-null UTF-8 bytes, and ``extra_cols``."""
    return docs.select(
        doc_id(), text_or_empty().cast("binary").alias("text"), *extra_cols
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the shared directory and clean up its upstream shuffle files.

    A job with several large steps then only needs executor disk space for one step at a time.
    """
    conf = df.sparkSession.conf
    with _conf_lock:
        was_disabled = conf.get(_SHUFFLE_CLEANUP_KEY) == "false"
        conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(df)
    finally:
        if was_disabled:
            with _conf_lock:
                conf.set(_SHUFFLE_CLEANUP_KEY, "false")


def clean_labels(labels: DataFrame) -> DataFrame:
    """Deduplicate labels to one ``label``, 0 or 1, per ``doc_id``.

    Rows with a null id or any other label are dropped. Conflicting labels resolve to 1.
    """
    return (
        labels.select(doc_id(), F.col("label").cast("double"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_docs`` documents.

    Sampling uses only a hash of the id, so only the sampled texts are shuffled. Rows that share an
    id are deduplicated by keeping the minimum text.
    """
    sampled_labels = (
        clean_labels(labels)
        .join(docs.select(doc_id()).distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_docs)
    )
    return (
        docs.select(doc_id(), text_or_empty().alias("text"))
        .join(F.broadcast(stored(sampled_labels)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
