"""Quality of documents from their words and from lines that a host repeats everywhere.

Menus, banners and notices stand on many pages of one host. Lines are
normalised and hashed, the documents of each host that hold a line are counted,
and lines above the limits are taken out. A document that loses most of its
words that way is depleted and rejected. All of it is DataFrame expressions;
after one pass over the texts only hashes and counts move, and the texts
themselves only if they are asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.workspace import job_dir

_SPACES = r"' \t\n\u000b\u000c\r'"
_GAP = r"'[\\x20\\x09-\\x0D]+'"
# White space and case do not tell lines apart.
_HASH_OF_WORDS = "xxhash64(lower(array_join({}, ' ')))"


def _word_counts(docs: DataFrame) -> DataFrame:
    """Counts of every text, and its lines as (hash, words)."""
    lines = docs.withColumn("lines", F.expr(f"filter(split(text, '\\n'), x -> btrim(x, {_SPACES}) <> '')"))
    split = lines.withColumn("line_words", F.expr(f"transform(lines, x -> split(btrim(x, {_SPACES}), {_GAP}))"))
    words = split.withColumn("words", F.flatten("line_words")).withColumn("n_words", F.size("words"))
    windows = words.select(
        "row", "id", "host", "n_words", *(c for c in docs.columns if c == "whole_text"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.expr(f"transform(line_words, x -> struct({_HASH_OF_WORDS.format('x')} AS hash, size(x) AS words))").alias("lines"),
        F.length(F.bin("n_words")).alias("bits"),
        F.expr("transform(slice(words, 1, greatest(n_words - 2, 0)), (w, i) -> xxhash64(w, words[i + 1], words[i + 2]))").alias("windows"))
    # Each window is one number, its hash above its place, so that sorting puts
    # equal windows side by side. Texts without equal windows skip this.
    placed = windows.withColumn("places", F.expr(
        "CASE WHEN size(array_distinct(windows)) < size(windows)"
        " THEN sort_array(transform(windows, (h, i) -> shiftleft(h, bits) | cast(i AS bigint)))"
        " ELSE cast(array() AS array<bigint>) END")).drop("windows")
    again = placed.withColumn("again", F.expr(
        "transform(filter(places, (x, i) ->"
        " (i > 0 AND shiftright(places[greatest(i - 1, 0)], bits) = shiftright(x, bits))"
        " OR (i < size(places) - 1 AND shiftright(places[least(i + 1, size(places) - 1)], bits) = shiftright(x, bits))),"
        " x -> x & (shiftleft(1L, bits) - 1))")).drop("places", "bits")
    return again.withColumn("n_repeat_words", F.expr(
        "size(array_distinct(flatten(transform(again, x -> array(x, x + 1, x + 2)))))")).drop("again")


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                    min_words: int = 50, max_repeated: float = 0.5, max_documents: int = 10,
                    max_share: float = 0.01, max_lost: float = 0.5, with_text: bool = True) -> DataFrame:
    """Word statistics, a verdict and the text without frequent lines for every document.

    A document fails at once with fewer than ``min_words`` words or with more
    than ``max_repeated`` of them in repeated three-word windows. A line is
    taken out on a host where more than ``max_documents`` documents and more
    than ``max_share`` of all hold it, and a document that loses more than
    ``max_lost`` of its words is rejected too.

    Returns the id, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``n_lost_words``, ``base_failed`` and
    ``kept``, one row per row of ``docs``, and unless ``with_text`` is false the
    text without the lines taken out. A null text has no words and stays null;
    documents without a host are one host. Other columns are not read.
    """
    spark = docs.sparkSession
    path = job_dir(spark, "line-frequency", fresh=True)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.coalesce(F.concat(F.lit("="), F.col(host_col).cast("string")), F.lit("")).alias("host"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       *([F.col(text_col).alias("whole_text")] if with_text else []))
    _word_counts(rows).write.parquet(path)
    known = spark.read.parquet(path)

    held = known.select("host", F.explode(F.array_distinct("lines.hash")).alias("hash")).groupBy("host", "hash").count()
    hosts = known.groupBy("host").agg((F.count("*") * max_share).alias("share"))
    frequent = (held.where(F.col("count") > max_documents).join(hosts, "host")
                .where(F.col("count") > F.col("share")).select("host", "hash"))
    lost = (known.select("row", "host", F.explode("lines").alias("line"))
            .select("row", "host", "line.hash", "line.words").join(frequent, ["host", "hash"])
            .groupBy("row").agg(F.sum("words").alias("n_lost_words"), *([F.collect_set("hash").alias("gone")] if with_text else [])))
    judged = (known.join(lost, "row", "left").withColumn("n_lost_words", F.coalesce("n_lost_words", F.lit(0)))
              .withColumn("base_failed", (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words"]
    line = _HASH_OF_WORDS.format(f"split(btrim(x, {_SPACES}), {_GAP})")
    text = [F.expr("CASE WHEN gone IS NULL THEN whole_text ELSE array_join("
                   f"filter(split(whole_text, '\\n'), x -> NOT array_contains(gone, {line})), '\\n') END").alias(text_col)] if with_text else []
    return judged.select(F.col("id").alias(id_col), *(F.col(c).cast("long") for c in counts), "base_failed",
                         (~F.col("base_failed") & (F.col("n_lost_words") <= max_lost * F.col("n_words"))).alias("kept"), *text)
