"""Group the spelling variants of words by sorted rotations of the words.

A word of n letters, ended by a mark, has n + 1 rotations (``cat$``, ``at$c``,
``t$ca``, ``$cat``).  Two words that differ in one letter share the rotation that
ends at that letter, up to the letter itself.  All words that differ from each
other in one place therefore lie next to each other among the sorted rotations:
the range of one prefix holds the word without the edited letter and the words
with any letter in its place.  A range has at most one word per letter of the
alphabet and one more, however many words there are, and each of its words
gathers from it how many neighbours it has and which is the most frequent, so
no pairs are written out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msgflow.llm.scratch import stored

#: Ends a word in its rotations; no word holds it.
MARK = "$"
LETTERS = "a-zÀ-ÿ"


def noisy_words(docs: DataFrame, one_in: int = 31, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """Count the words of whole texts, with a letter dropped from one in ``one_in`` of them.

    ``docs`` needs ``doc_id`` and ``text``; null texts and tables without rows give no
    words.  Words are runs of Latin letters, with A-Z lower-cased.  Which words lose a
    letter, and which letter, depends on a checksum of the document's id and the word,
    so the typing errors are the same in every run.  Returns ``word`` and ``n`` for
    words of at least ``least_length`` letters and ``least_count`` occurrences.
    """
    text = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{least_length},}}+"), F.lit(0))
    found = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.explode(runs).alias("run"))
    draw = F.crc32(F.concat("id", F.lit(":"), "run").cast("binary"))
    at = (F.col("draw") % F.length("run")).cast("int")
    short = F.concat(F.substr("run", F.lit(1), at), F.substr("run", at + 2))
    word = F.when(F.col("draw") % one_in == 0, short).otherwise(F.col("run"))
    words = found.withColumn("draw", draw).select(word.alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return words.where((F.length("word") >= least_length) & (F.col("n") >= least_count))


def neighbours(words: DataFrame) -> DataFrame:
    """For each word with a near word: ``n_near`` near words, and ``best``, the most frequent one (``rank``, ``word``).

    ``words`` has distinct ``word`` and ``n``.  Near words differ in exactly one inserted,
    deleted or replaced letter.  Ties go to the smaller word.
    """
    turned = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at")).select(
        "word", "n", "at", F.concat(F.substr("word", F.col("at") + 1), F.lit(MARK), F.substr("word", F.lit(1), "at")).alias("rotation")
    )
    # A rotation begins the range of words with one letter more, and lies in the range that skips its last letter.
    whole = F.struct(F.col("rotation").alias("prefix"), F.lit(None).cast("string").alias("edited"))
    cut = F.struct(F.substr("rotation", F.lit(1), F.length("word")).alias("prefix"), F.right("rotation", F.lit(1)).alias("edited"))
    places = F.when(F.col("at") > 0, F.array(whole, cut)).otherwise(F.array(whole))
    rows = turned.select("word", "n", F.inline(places))
    # Within a run of equal letters, dropping any of them gives the same word: only the first counts.
    again = F.coalesce(F.col("edited") == F.right("prefix", F.lit(1)), F.lit(False))
    order = Window.partitionBy("prefix").orderBy(F.desc("n"), "word")
    group = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry = F.struct((-F.col("n")).alias("rank"), "word")
    scanned = rows.select(
        "word", "edited", again.alias("again"), F.row_number().over(order).alias("place"),
        F.first(entry).over(order).alias("first"), F.lead(entry).over(order).alias("next"),
        F.count("*").over(group).alias("size"), F.count("edited").over(group).alias("edits"),
        F.count_if(again).over(group).alias("repeats"),
    ).where("size > 1")
    centred = F.col("size") > F.col("edits")
    near: Column = F.when(F.col("edited").isNull(), F.col("edits") - F.col("repeats")).otherwise(
        F.col("edits") - 1 + (centred & ~F.col("again")).cast("int")
    )
    other = F.when(F.col("place") == 1, F.col("next")).otherwise(F.col("first"))
    return scanned.groupBy("word").agg(F.sum(near).alias("n_near"), F.min(other).alias("best"))


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Give every word the more frequent word it is probably a variant of.

    ``words`` has distinct ``word`` and ``n``.  A word's ``form`` is its most frequent near
    word if that occurs at least ``times`` times as often, else null.  ``root`` is where
    following forms ends, the word itself if it has none.  Returns ``word``, ``form``,
    ``root``, ``n``, ``n_near`` and ``form_n``; a table without words gives no rows.
    """
    words = stored(words.select("word", "n"))
    found = words.join(neighbours(words), "word", "left")
    is_form = -F.col("best.rank") >= times * F.col("n").cast("decimal(38,0)")
    found = stored(found.select(
        "word", F.when(is_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.rank")).alias("form_n"),
    ))
    links = found.where("form is not null").select("word", F.col("form").alias("root"))
    # Counts grow with every step, so chains are short; each join doubles the steps taken.
    longest, reach = found.agg(F.max("n")).first()[0] or 1, 1
    while times ** reach <= longest:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root")))
        reach *= 2
    return found.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
