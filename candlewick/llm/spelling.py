"""Group spelling variants: words one letter apart, each with its much more frequent form.

Every beginning of a word is a node of a trie, every ending one of the trie of
reversed words, and nodes have integer numbers. A word cut at a place is a pair
(node before it, node after it); with a letter skipped there it is another
pair. Two words that share a skipping pair differ in that letter, and a skipping
pair of one that is a plain pair of the other shows the inserted letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.session import reliable

LETTERS = "[a-z\\u00C0-\\u00FF]+"
MIN_LETTERS, MIN_COUNT, RATIO = 6, 5, 5
# A beginning or ending of up to seven bytes is its own number; longer ones are numbered from here on.
SHORT_BYTES, FIRST_LONG = 7, 1 << 56


def word_runs(docs: DataFrame) -> DataFrame:
    """doc_id and word: one row per run of letters (A-Z, a-z, U+00C0 to U+00FF), with A-Z in lower case.

    A null or empty text has none.
    """
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))


def _nodes(words: DataFrame) -> DataFrame:
    """w and its trie nodes in order: ``before`` and ``after`` each place, and whether the letter there ends a run."""
    places = words.select("w", "word", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("place"))
    letter, following = (F.col("word").substr(F.col("place") + k, F.lit(1)) for k in (1, 2))
    sides = F.array(F.struct(F.lit(0).alias("side"), F.col("word").substr(F.lit(1), F.col("place")).alias("part")),
                    F.struct(F.lit(1).alias("side"), F.col("word").substr(F.col("place") + 1, F.length("word")).alias("part")))
    rows = places.select("w", "place", (letter != following).alias("run_end"), F.inline(sides))
    is_short = F.octet_length("part") <= SHORT_BYTES
    own = F.when(F.col("part") == "", 0).otherwise(F.conv(F.hex("part"), 16, 10).cast("long"))
    short = rows.where(is_short).select("w", "place", "run_end", "side", own.alias("node"))
    # Long parts go by a digest where that is shorter.
    part = F.when(F.octet_length("part") > 32, F.md5("part")).otherwise(F.col("part"))
    long = rows.where(~is_short).select("w", "place", "run_end", "side", part.alias("part"))
    numbers = reliable(long.select("part").distinct().withColumn("node", F.monotonically_increasing_id() + FIRST_LONG))
    every = short.unionByName(long.join(numbers, "part").drop("part"))
    node = F.struct("place", "node", "run_end")
    return every.groupBy("w").agg(*[F.array_sort(F.collect_list(F.when(F.col("side") == side, node))).alias(name)
                                    for side, name in enumerate(("before", "after"))])


def near_words(words: DataFrame) -> DataFrame:
    """w and near: every ordered pair of words one inserted, deleted or replaced letter apart, once.

    ``words`` has distinct words under distinct numbers ``w``. A pair of nodes
    is shared by at most one word as it is, and by one for each letter that can
    stand in the skipped place, so no group grows with the number of words.
    """
    def pair(row: Column, after: Column, kind: int) -> Column:
        return F.struct(row["node"].alias("before"), after["node"].alias("after"), F.lit(kind).alias("kind"),
                        row["run_end"].alias("run_end"))

    whole = F.transform("before", lambda row, k: pair(row, F.get("after", k), 0))
    skipping = F.transform(F.slice("before", F.lit(1), F.size("before") - 1), lambda row, k: pair(row, F.get("after", k + 1), 1))
    pairs = _nodes(words).select("w", F.inline(F.concat(whole, skipping)))
    groups = pairs.groupBy("before", "after").agg(F.collect_list(F.struct("w", "kind", "run_end")).alias("members"),
                                                  F.max("kind").alias("kind")).where("kind = 1 and size(members) > 1")
    both = groups.select("members", F.explode("members").alias("one")).select("one", F.explode("members").alias("other"))
    # Deleting any letter of a run like "ll" gives the same word; its last letter stands for the run.
    replaced = (F.col("one.kind") == 1) & (F.col("other.kind") == 1) & (F.col("one.w") != F.col("other.w"))
    deleted = (F.col("one.kind") != F.col("other.kind")) & F.when(F.col("one.kind") == 1, F.col("one.run_end")).otherwise(
        F.col("other.run_end"))
    return both.where(replaced | deleted).select(F.col("one.w").alias("w"), F.col("other.w").alias("near"))


def spelling_variants(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      ratio: int = RATIO) -> DataFrame:
    """word, n, n_near, form, form_n and root of every distinct word of enough letters and occurrences.

    ``words`` has one row per occurrence in its column ``word``; nulls and
    other columns are ignored. ``form`` is the most frequent near word (ties:
    the first by code points) if it occurs ``ratio`` times as often, else null.
    ``root`` follows forms to the last one. An empty table gives no rows.
    """
    counted = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    known = reliable(counted.where(F.col("n") >= min_count).withColumn("w", F.monotonically_increasing_id()))
    other = known.select(F.col("w").alias("near"), F.struct((-F.col("n")).alias("less"), "word").alias("candidate"))
    best = near_words(known).join(other, "near").groupBy("w").agg(
        F.count("*").alias("n_near"), F.min("candidate").alias("best"))
    form_n = -F.col("best.less")
    is_form = form_n >= ratio * F.col("n")
    forms = reliable(known.join(best, "w", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.word")).alias("form"),
        F.when(is_form, form_n).alias("form_n")))

    # Each round doubles the way that is followed. Forms are ever more frequent, so it soon ends.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = reliable(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")))
        roots = step.drop("moved")
        if step.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n",
                                                    F.coalesce("root", "word").alias("root"))
