"""Quality rules on a text's words and lines, and on lines that many documents of one host share.

DataFrame functions only. A line is known by a hash of its host and its normalised characters, so one
grouping counts the documents of all hosts; a text known already from the same host isn't counted
again. Joins on lines and texts are salted: one line or text may belong to a third of all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words: the space and the controls from tab to carriage return.
WHITE_SPACE = "[ \\t-\\r]+"
SYMBOL = "[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
#: Largest share of words, in percent, that may stand in repeated windows.
MAX_REPEATED = 20
#: A line on more documents of one host than this is removed.
MAX_DOCUMENTS = 20
#: Smallest share of a document's characters that removal may leave.
MIN_LEFT = 0.5
SALTS = 8


def _let(value: Column, body) -> Column:
    """`body(value)`, with the value computed once however often the body looks at it."""
    return F.transform(F.array(value), body)[0]


def _solid(text: Column) -> Column:
    return F.regexp_replace(text, WHITE_SPACE, "")


def _repeated_words(words: Column) -> Column:
    """How many words stand in a window that the text has twice or more."""
    at = F.sequence(F.lit(0), F.greatest(F.size(words) - WINDOW, F.lit(0)))
    windows = F.transform(at, lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(WINDOW))))

    def positions(ordered: Column) -> Column:
        def repeated(window: Column, i: Column) -> Column:
            same = [F.get(ordered, i + j)["window"].eqNullSafe(window["window"]) for j in (-1, 1)]
            return same[0] | same[1]

        return F.sort_array(F.transform(F.filter(ordered, repeated), lambda w: w["i"]))

    def covered(found: Column) -> Column:
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        grown = F.aggregate(
            _let(F.sort_array(F.transform(found, lambda w, i: F.struct(w.alias("window"), i.alias("i")))), positions),
            start,
            lambda seen, i: F.struct((i + WINDOW).alias("end"), (seen["n"] + i + WINDOW - F.greatest(seen["end"], i)).alias("n")),
        )
        return F.when(F.size(F.array_distinct(found)) < F.size(found), grown["n"]).otherwise(0)

    return F.when(F.size(words) > WINDOW, _let(windows, covered)).otherwise(0)


def text_measures(text: Column) -> Column:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text, as one struct."""
    text = F.coalesce(text, F.lit(""))
    counted = _let(
        F.array_remove(F.split(text, WHITE_SPACE), ""),
        lambda words: F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            _repeated_words(words).alias("n_repeat_words"),
        ),
    )
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    return F.struct(
        counted["n_words"].cast("long").alias("n_words"),
        counted["word_chars"].cast("long").alias("word_chars"),
        (F.size(F.split(text, SYMBOL)) - 1).cast("long").alias("n_symbols"),
        _let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("n_dup_lines"),
        counted["n_repeat_words"].cast("long").alias("n_repeat_words"),
    )


def _without(lines: Column, places: Column) -> Column:
    """The lines but for those at the sorted `places`, as one text."""
    cuts = F.concat(F.array(F.lit(-1)), places, F.array(F.size(lines)))
    spans = F.transform(
        F.sequence(F.lit(1), F.size(places) + 1),
        lambda i: F.slice(lines, F.get(cuts, i - 1) + 2, F.get(cuts, i) - F.get(cuts, i - 1) - 1),
    )
    return F.array_join(F.flatten(spans), "\n")


def line_rules(
    docs: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    min_left: float = MIN_LEFT,
    doc_id: str = "doc_id",
    host: str = "source",
    text: str = "text",
) -> DataFrame:
    """For every row: doc_id, the measures of its text, base_failed, removed_chars, cleaned_text and kept.

    `base_failed`: fewer than 10 words, or over a fifth of them in repeated five-word windows. A line is
    removed when more than `max_documents` different texts of its host have it, whatever its case and
    white space. A document is kept if it passes the base rules and at least the share `min_left` of its
    characters remains; white space doesn't count. Null text counts as empty. Documents without host
    belong to one host together. Repeated rows are judged alike and count as one text.
    """
    own_host, own_text = F.coalesce(F.col(host), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    key = F.struct(F.xxhash64(own_host, own_text).alias("a"), F.xxhash64(F.lit(1), own_text, own_host).alias("b"))
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))

    def known(solid: Column) -> Column:
        return F.struct(F.when(solid != "", F.xxhash64(own_host, solid)).alias("line"), F.length(solid).alias("n"))

    lines = F.transform(F.transform(F.split(own_text, "\n"), lambda line: F.lower(_solid(line))), known)
    texts = docs.select(key.alias("key"), lines.alias("lines")).distinct()
    # Outer forms add no conditions of their own, so that both uses of the texts share one shuffle.
    counts = texts.select(F.explode_outer(F.array_distinct("lines.line")).alias("line")).groupBy("line").count()
    common = counts.filter((F.col("count") > max_documents) & F.col("line").isNotNull()).select("line", salts.alias("salt"))
    placed = texts.select("key", F.posexplode_outer("lines").alias("at", "l")).select("key", "at", "l.line", "l.n")
    own = F.coalesce(F.pmod("key.a", F.lit(SALTS)).cast("int"), F.lit(0))  # never null, so the join adds no condition
    found = placed.withColumn("salt", own).join(common, ["line", "salt"])
    removed = found.groupBy("key").agg(F.sum("n").alias("removed"), F.sort_array(F.collect_list("at")).alias("places"))
    removed = removed.withColumn("salt", salts)

    own_salt = (F.spark_partition_id() % SALTS).alias("salt")
    rows = docs.select(F.col(doc_id).alias("doc_id"), own_text.alias("text"), key.alias("key"), own_salt, text_measures(own_text).alias("m"))
    gone = F.coalesce("removed", F.lit(0))
    enough = F.col("word_chars") - gone >= min_left * F.col("word_chars")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    cleaned = F.when(F.col("places").isNull(), F.col("text")).otherwise(
        _let(F.split("text", "\n"), lambda lines: _without(lines, F.col("places")))
    )
    joined = rows.join(removed, ["key", "salt"], "left").select("doc_id", "m.*", "removed", "places", "text")
    return joined.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & enough).alias("kept"),
        gone.alias("removed_chars"),
        cleaned.alias("cleaned_text"),
    )
