"""Spelling variants: frequent words one letter apart, and the usual form of each.

Words are searched in a trie that is a table: an edge leads from a node, known by
the letters before it, over the next letters to a longer node. A frontier of states
(word, position, node, edits) is joined with the edges level by level. A state may
differ from its word once, by a replaced or an inserted letter; what it has at the
end of a word is a neighbour. A missing letter is an inserted one seen from the other word.

Two such words agree in the first or in the last half of the shorter one. States
therefore start at the middle, in the trie of the words and in that of the words
read backwards, where few edges leave a node. Each edge also tells what follows it,
so that most wrong turns are never taken.

Edges hold one letter. Those of words beyond ``LEVELS`` letters hold several, so that
a word of any length ends after as many levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainledger.session import new_work_dir

LEVELS = 64
LEAST_COUNT = 5
LEAST_LETTERS = 6
FORM_RATIO = 5  # so many times as frequent is a word's usual form
KEYS = ["backward", "width", "node"]
STATE = ["word", "position", *KEYS, "edits"]


def text_words(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """(doc_id, word): every run of at least so many Latin letters in ``text``, with only A-Z in lower case.

    A null text has no words; repeated rows count again.
    """
    found = docs.select("doc_id", F.explode(
        F.regexp_extract_all("text", F.lit(f"([A-Za-zÀ-ÿ]{{{least_letters},}})"), F.lit(1))).alias("run"))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    plain = F.octet_length("run") == F.char_length("run")  # then the quicker lower() changes the same letters
    return found.select("doc_id", F.when(plain, F.lower("run")).otherwise(
        F.translate("run", capitals, capitals.lower())).alias("word"))


def _width(letters: Column) -> Column:
    """Letters on an edge of words of this length."""
    return F.ceil(letters / LEVELS).cast("int")


def _bit(number: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), number.cast("int") % 64)


def _both_ways(words: DataFrame) -> DataFrame:
    """Each word forwards and backwards, for each width that words as long or one letter longer have."""
    letters = F.char_length("word")
    return words.select("word", F.explode(F.array(F.lit(False), F.lit(True))).alias("backward")).select(
        F.when(F.col("backward"), F.reverse("word")).otherwise(F.col("word")).alias("word"), "backward", letters.alias("letters"),
        F.explode(F.array_distinct(F.array(_width(letters), _width(letters + 1)))).alias("width"))


def _letter(position: Column) -> Column:
    """The word's letter after so many; an empty text behind its end."""
    return F.substring("word", position.cast("int") + 1, F.lit(1))


def trie_edges(words: DataFrame) -> DataFrame:
    """Edges of the tries of ``words``: node, the letters on the edge, and the first letter after them.

    ``lengths`` has a bit for each number of letters that may follow the edge. The edge
    without letters marks the end of a word. Only nodes from the middle of a word on
    are ever looked up.
    """
    width, depth = F.col("width"), F.col("depth").cast("int")
    # The shortest partner of a word has one letter less.
    first = F.floor(F.floor((F.col("letters") - 1) / 2) / width) * width
    last = F.ceil(F.col("letters") / width) * width
    steps = _both_ways(words).select("*", F.explode(F.sequence(first, last, width)).alias("depth"))
    return steps.groupBy(
        "backward", "width", F.substring("word", F.lit(1), depth).alias("node"),
        F.substring("word", depth + 1, width).alias("piece"), _letter(depth + width).alias("next")
    ).agg(F.max("depth").alias("depth"), F.bit_or(_bit(F.greatest(F.col("letters") - depth - width, F.lit(0)))).alias("lengths"))


def _start(words: DataFrame) -> DataFrame:
    """Each word at its middle."""
    letters, width = F.col("letters"), F.col("width")
    position = (F.floor(F.floor(letters / 2) / width) * width).cast("int")
    return _both_ways(words).select(
        "word", position.alias("position"), "backward", "width", F.substring("word", F.lit(1), position).alias("node"), F.lit(0).alias("edits"))


def _step(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """The states one edge further, and whether they have reached the end of a word.

    A state looks for edges that lead to the letter it needs next: its own letters, or
    others in their place (``extra`` 0), or with one letter inserted (``extra`` 1). The
    letter is part of the join key, which also spreads the words that share a frequent ending.
    """
    width, position, piece, letters, extra = F.col("width"), F.col("position"), F.col("piece"), F.char_length("piece"), F.col("extra")
    unchanged = F.col("edits") == 0
    wanted = frontier.withColumn("extra", F.explode(F.when(unchanged, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))).withColumns({
        "next": _letter(position + width - extra), "ahead": F.substring("word", position + 1, width)})
    own = (extra == 0) & (F.col("ahead") == piece)
    beside = F.substring("word", position + 1, letters - extra)
    after = position + letters - extra
    changed = unchanged & (F.col("ahead") != piece) & (piece != "") & (F.char_length(beside) == letters - extra) & (
        (width == 1) | (F.levenshtein(beside, piece, 1) == 1))
    left = F.greatest(F.char_length("word") - after, F.lit(0))
    fits = (unchanged & own & (piece != "")) | ((changed | (own & ~unchanged)) & (F.col("lengths").bitwiseAND(_bit(left)) != 0))
    return wanted.join(edges, [*KEYS, "next"]).where(fits).select(
        "word", after.alias("position"), "backward", "width", F.concat("node", "piece").alias("node"),
        F.when(own, F.col("edits")).otherwise(1).alias("edits"), (piece == "").alias("ended"))


def near_words(words: DataFrame) -> DataFrame:
    """Both directions (word, near) of all pairs of the distinct ``words`` that differ by one letter."""
    spark = words.sparkSession
    work = new_work_dir(spark, "spelling")
    trie_edges(words).write.parquet(f"{work}/edges")
    edges = spark.read.parquet(f"{work}/edges")
    frontier, found, level = _start(words), [], 0
    while True:
        _step(frontier, edges.where(F.col("depth") >= level)).write.parquet(f"{work}/level-{level}")
        reached = spark.read.parquet(f"{work}/level-{level}")
        found.append(f"{work}/level-{level}")
        frontier = reached.where("not ended").select(*STATE)
        level += 1
        if frontier.isEmpty():
            break
    near = [F.when(F.col("backward"), F.reverse(c)).otherwise(F.col(c)) for c in ("word", "node")]
    pairs = spark.read.parquet(*found).where("ended").select(F.inline(F.array(
        F.struct(near[0].alias("word"), near[1].alias("near")), F.struct(near[1].alias("word"), near[0].alias("near")))))
    return pairs.distinct()


def _roots(forms: DataFrame, work: str) -> DataFrame:
    """(word, root): the end of each chain of forms. Each round doubles the steps that are taken at once.

    A form is more frequent than its word, so that chains are short and end.
    """
    spark, found, number = forms.sparkSession, forms.select("word", F.col("form").alias("root")), 0
    while True:
        found.write.parquet(f"{work}/roots-{number}")
        found = spark.read.parquet(f"{work}/roots-{number}")
        further = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if found.join(further, "root", "left_semi").isEmpty():
            return found
        found = found.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        number += 1


def spelling_variants(occurrences: DataFrame, least_count: int = LEAST_COUNT, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """word, form, root, n, n_near and form_n of every frequent word in the ``word`` column of ``occurrences``.

    Words with fewer occurrences or letters are left out; so are nulls. ``n_near`` counts
    the words one letter apart. Of these the most frequent one (of equal ones the
    first in code-point order) is the ``form`` if it is ``FORM_RATIO`` times as frequent. ``root``
    is the end of the chain of forms, or the word itself.
    """
    spark = occurrences.sparkSession
    work = new_work_dir(spark, "variants")
    occurrences.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(
        F.col("n") >= least_count).write.parquet(f"{work}/words")
    words = spark.read.parquet(f"{work}/words")
    best = near_words(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").groupBy(
        "word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    usual = -F.col("best.col1") >= FORM_RATIO * F.col("n")
    words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.col1")).alias("form_n")).write.parquet(f"{work}/forms")
    forms = spark.read.parquet(f"{work}/forms")
    return forms.join(_roots(forms.where("form is not null"), work), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
