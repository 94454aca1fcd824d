"""From raw documents to packed training sequences, one stored table per stage.

Low-quality documents go first, then lines that many documents share, then
near-duplicates, then documents that hold benchmark items; what stays is tokenized
and packed.

Every row is judged by itself: rows without an id or with a repeated one are scored,
compared and removed like any other, and of rows repeated exactly one stays. Null and
empty texts hold no lines to drop and no words to compare, so only the quality stage
may remove them. Columns beside ``doc_id`` and ``text`` pass unchanged, whatever they are
called; only ``n_chars`` follows the text. An empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailcat.llm._tables import temporary_tables
from tailcat.llm.decontamination import find_benchmark_items
from tailcat.llm.line_dedup import drop_common_lines
from tailcat.llm.near_dedup import near_duplicates
from tailcat.llm.packing import default_tokenizer, pack_documents
from tailcat.llm.quality import score_quality, train_on
from tailcat.session import table_path
from tailcat.sources.tables import read_table


def _wrapped(docs: DataFrame) -> DataFrame:
    """The text, and all other columns as one, so that none is taken for a column that an operator adds."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))


def _unwrapped(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[F.col(c) if c == "text" else F.col("document")[c].alias(c) for c in columns])


def _numbered(docs: DataFrame) -> DataFrame:
    """Give every row a number of its own. The rows come from files, so a row keeps its number when it is read again."""
    return docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("document"), "text")


def _without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    return rows.join(gone, "row", "left_anti").select("document.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on ``labels``, scores at 0.5 or more."""
    model = train_on(docs, read_table(spark, data_dir, "labels"))
    return _unwrapped(score_quality(_wrapped(docs), model, keep_columns=True).where("score >= 0.5"), docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that at least three of them share, but for one copy."""
    return _with_length(_unwrapped(drop_common_lines(_wrapped(docs)), docs.columns))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and every document without any."""
    rows = _numbered(docs)
    return _without(rows, near_duplicates(rows, id_col="row").where("NOT kept").select("row"))


def drop_benchmark_holders(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    rows = _numbered(docs)
    return _without(rows, find_benchmark_items(rows, read_table(spark, data_dir, "benchmark"), id_col="row").select("row").distinct())


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of at most 2,048 ids, each from one document."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near dedup", keep_one_of_similar),
    ("decontamination", drop_benchmark_holders),
    ("packing", pack),
]


def _with_length(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a changed text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in docs.columns else docs


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every result is stored and read again by the next stage.

    What a stage keeps for itself is deleted once its result is written.
    """
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = table_path(spark, name.replace(" ", "_"), run_scoped=True)
        with temporary_tables(spark):
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
