"""Benchmark passages inside documents, as a prefix-filtered set join.

Every window of ``WINDOW_WORDS`` benchmark words is a set of word shingles, and a
document that holds the window holds all of them. One pass over the texts finds
where benchmark shingles occur. Each window is then joined by one necessary
token, its shingle that is rarest in the documents; length and position bounds
drop windows that would stick out of the text, and a window counts only if all
its shingles follow one another there, which is its exact sequence of words.

Documents are never shuffled with their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainledger.llm.tables import read_table
from chainledger.session import new_work_dir

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # once A-Z are lower-cased
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WINDOW_WORDS = 10
SHINGLE_WORDS = 3
BROADCAST_SHINGLES = 200_000  # shingles looked for in one pass, about 20 MB
KEY = ["__id", "__text"]  # one text of one document


def words_of(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; none for a null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NOT_WORD), "")


def item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Distinct windows of the items: ``window`` (its words), ``n`` and ``items`` (ids as text).

    An item of fewer words is one window; an item without words has none.
    """
    words = items.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window_words, F.lit(0)))
    return (
        words.where(F.size("words") > 0)
        .select("item_id", "words", F.explode(starts).alias("start"))
        .select("item_id", F.slice("words", F.col("start") + 1, window_words).alias("window"))
        .groupBy("window").agg(F.collect_set("item_id").alias("items"))
        .select(F.monotonically_increasing_id().alias("window_id"), "window", F.size("window").alias("n"), "items",
                F.least(F.size("window"), F.lit(SHINGLE_WORDS)).alias("size"))
    )


def shingle_hits(texts: DataFrame, shingles: DataFrame, size: int) -> DataFrame:
    """Positions ``at`` of ``texts`` where one of the ``shingles`` (of ``size`` words) starts.

    Each text also has a row for its first position, whether or not a shingle
    starts there (``shingle_id`` is then null). ``shingles`` is sent to every
    task; the caller bounds its size.
    """
    def hash_at(words: Column, at: Column) -> Column:
        return F.xxhash64(*[F.get(words, at + i) for i in range(size)])

    wanted = F.broadcast(shingles.select("shingle_id", "shingle", hash_at(F.col("shingle"), F.lit(0)).alias("__hash")))
    positions = texts.select("*", F.posexplode_outer("words").alias("at", "__word"))
    same = (hash_at(F.col("words"), F.col("at")) == F.col("__hash")) & (
        F.slice("words", F.col("at") + 1, size) == F.col("shingle"))
    found = positions.join(wanted, same, "left").where("shingle_id is not null or at is null or at = 0")
    return found.select("doc_id", *KEY, "n_words", "at", "shingle_id")


def windows_in(hits: DataFrame, windows: DataFrame, tokens: DataFrame) -> DataFrame:
    """Where whole windows occur: text key, ``start``, ``n`` and ``items``.

    ``tokens`` lists the shingles of each window with their ``offset``.
    """
    frequency = hits.groupBy("shingle_id").agg(F.count("*").alias("frequency"))
    # A window with a shingle that no document has cannot occur; the inner join leaves it a smaller count.
    ranked = tokens.join(frequency, "shingle_id").groupBy("window_id").agg(
        F.count("*").alias("present"), F.min_by(F.struct("shingle_id", "offset"), F.struct("frequency", "offset")).alias("t"))
    prefix = ranked.join(windows, "window_id").where(F.col("present") == F.col("n") - F.col("size") + 1).select(
        "window_id", "t.shingle_id", "t.offset", "n")
    start = F.col("at") - F.col("offset")
    inside = (start >= 0) & (start + F.col("n") <= F.col("n_words"))
    candidates = hits.join(prefix, "shingle_id").where(inside).select(*KEY, start.alias("start"), "window_id")
    expected = candidates.join(tokens, "window_id").withColumn("at", F.col("start") + F.col("offset"))
    whole = expected.join(hits.select(*KEY, "at", "shingle_id"), [*KEY, "at", "shingle_id"]).groupBy(
        *KEY, "start", "window_id").agg(F.count("*").alias("found"))
    return whole.join(windows, "window_id").where(F.col("found") == F.col("n") - F.col("size") + 1).select(
        *KEY, "start", "n", "items")


def contamination(docs: DataFrame, items: DataFrame, work_dir: str, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its words, words inside benchmark windows, and the items found.

    ``items`` has item_id and text. Returns doc_id, ``n_words``, ``n_hit`` and
    ``items`` (ids as text, sorted). Null and wordless texts have no words and no
    hits; repeated rows each get their result; other columns are not read. The
    shingles found are written below ``work_dir``. A benchmark of any size is
    searched whole, in passes over a bounded number of its shingles.
    """
    spark = docs.sparkSession
    texts = docs.select(
        "doc_id", F.coalesce("doc_id", F.lit(0)).alias("__id"), F.xxhash64("doc_id", "text").alias("__text"),
        words_of(F.col("text")).alias("words"),
    ).withColumn("n_words", F.size("words").cast("bigint"))
    item_windows(items, window_words).write.parquet(f"{work_dir}/windows")
    windows = spark.read.parquet(f"{work_dir}/windows")
    tokens = windows.withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("n") - F.col("size")))).select(
        "window_id", "offset", "size", F.slice("window", F.col("offset") + 1, F.col("size")).alias("shingle"))
    tokens.groupBy("shingle", "size").agg(F.count("*").alias("uses")).select(
        F.monotonically_increasing_id().alias("shingle_id"), "shingle", "size").write.parquet(f"{work_dir}/shingles")
    shingles = spark.read.parquet(f"{work_dir}/shingles")
    # Few numbers: how many shingles there are of one, two and three words.
    sizes = {row["size"]: row["count"] for row in shingles.groupBy("size").count().collect()} or {1: 1}
    passes = [(size, part, -(-count // BROADCAST_SHINGLES))
              for size, count in sorted(sizes.items()) for part in range(-(-count // BROADCAST_SHINGLES))]
    for number, (size, part, parts) in enumerate(passes):
        wanted = shingles.where((F.col("size") == size) & (F.pmod(F.xxhash64("shingle"), F.lit(parts)) == part))
        shingle_hits(texts, wanted, size).write.parquet(f"{work_dir}/hits/pass={number}")
    found = spark.read.parquet(f"{work_dir}/hits")
    hits = found.where("shingle_id is not null").select(*KEY, "n_words", "at", "shingle_id").distinct()
    inside = windows_in(hits, windows, tokens.join(shingles, ["shingle", "size"]).select(
        "window_id", "offset", "shingle_id"))
    covered = inside.select(*KEY, F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("at"))
    n_hit = covered.distinct().groupBy(*KEY).agg(F.count("*").alias("n_hit"))
    named = inside.select(*KEY, F.explode("items").alias("item")).distinct().groupBy(*KEY).agg(
        F.array_sort(F.collect_list("item")).alias("items"))
    rows = found.where("pass = 0 and (at is null or at = 0)").select("doc_id", *KEY, "n_words")
    return rows.join(n_hit, KEY, "left").join(named, KEY, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its words inside benchmark passages and a digest of the items found."""
    found = contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"),
                          new_work_dir(spark, "decontamination"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
