"""Turn raw documents into packed training sequences.

Every stage takes the documents that the one before it kept and returns those it keeps
itself, with the same columns; the last returns where their tokens go.  Between stages
the documents are written as Parquet and read again, so a lost executor costs at most
one stage's work.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from station_climate.llm.decontamination import remove_contaminated
from station_climate.llm.line_dedup import remove_repeated_passages
from station_climate.llm.ngram_join import jaccard_classes
from station_climate.llm.packing import cut_documents, pack_pieces
from station_climate.llm.quality import score_quality
from station_climate.llm.tokens import read_vocabulary
from station_climate.session import scratch_path


def with_others_aside(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one, ``__others``, where an operator
    doesn't take them for its own."""
    others = [F.col(name) for name in documents.columns if name not in ("doc_id", "text")]
    return documents.select("doc_id", "text", F.struct(*others).alias("__others"))


def with_others_back(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The rows with their columns as they were before ``with_others_aside``."""
    others = F.col("__others")
    return rows.select(*[name if name in ("doc_id", "text") else others[name].alias(name) for name in columns])


def keep_good_documents(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects, empty ones included."""
    return with_others_back(score_quality(with_others_aside(documents)).where("accepted"), documents.columns)


def remove_shared_passages(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Take out passages that an earlier document holds, and documents of nothing else."""
    kept = remove_repeated_passages(with_others_aside(documents)).where("removed_words = 0 or text rlike '[^ \\n]'")
    kept = with_others_back(kept, documents.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in kept.columns else kept


def keep_one_of_near_copies(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest id.

    Rows are told apart by a hash of id and text, as ids may be missing or repeated.
    Only rows that agree in both share it, apart from rare collisions, which at worst
    leave a copy in.
    """
    keyed = documents.withColumn("__row", F.xxhash64("doc_id", "text"))
    classes = jaccard_classes(keyed.select(F.col("__row").alias("doc_id"), "text")).where("n_shingles > 0")
    rows = classes.groupBy(F.col("doc_id").alias("__row")).agg(F.min("component_id").alias("group"), F.count("*").alias("n")).checkpoint()
    ids = keyed.groupBy("__row").agg(F.min("doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "__row"))
    kept = rows.join(ids, "__row").groupBy("group").agg(first.alias("first")).select("first.__row")
    rest = keyed.join(rows.select("__row").join(kept, "__row", "left_anti"), "__row", "left_anti")
    repeated = rows.where("n > 1").select("__row")
    if not repeated.isEmpty():
        once = rest.join(repeated, "__row", "left_anti")
        rest = once.unionByName(rest.join(repeated, "__row", "left_semi").dropDuplicates(["doc_id", "text"]))
    return rest.select(*documents.columns)


def remove_benchmark_leaks(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return remove_contaminated(documents, spark.read.parquet(f"{tables}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_pieces(cut_documents(documents, read_vocabulary(spark)))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_shared_passages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, documents, tables).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
