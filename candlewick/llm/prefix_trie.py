"""The trie of shared conversation beginnings, with the tokens that a prefix cache saves.

Conversations are given as recipes: the first turns of one stored conversation,
followed by what another has after as many turns. Their texts are never put
together. A run of turns has a fingerprint ``(length, value)``, and two runs in
a row have ``(m + n, v + B**m * w)``; so the fingerprint of every beginning of a
recipe follows from those of the stored conversations. Beginnings of equal
fingerprint form a node once their last turns and their parents prove equal.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.digests import joined_digests
from candlewick.session import reliable

PRIME = (1 << 31) - 1
# Four values below 2**31 each, so that equal fingerprints of different turns stay unlikely in any corpus.
BASES = (48_271, 16_807, 69_621, 1_343_714_438)
VALUES = [f"f{k}" for k in range(len(BASES))]
# Turns, or depths, of one conversation that are summed in one task.
BLOCK = 4096
# Range of conversation ids whose list is built as one text.
ID_BLOCK = 1 << 15
NODE = ["depth", *VALUES]
PARENT = [f"parent_{v}" for v in VALUES]


def power(base: int, exponent: Column) -> Column:
    """``base ** exponent`` modulo PRIME for exponents from 0 to 2**32 - 1."""
    out = F.lit(1).cast("long")
    for byte in range(4):
        table = F.lit([pow(base, digit << 8 * byte, PRIME) for digit in range(256)]).cast("array<bigint>")
        digit = F.shiftright(exponent.cast("long"), 8 * byte).bitwiseAND(F.lit(255)).cast("int")
        out = out * F.get(table, digit) % PRIME
    return out


def _before(column: str, window) -> Column:
    """The sum of a column over the rows before this one."""
    return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def fingerprints(turns: DataFrame, seed: int = 0) -> DataFrame:
    """conv_id, place (from 1), ref, words and the fingerprint of the first ``place`` turns.

    ``ref`` is the SHA-256 of the turn's role and text and stands for both. A
    long conversation is cut into blocks of turn numbers; the blocks' own
    fingerprints are then combined, so no task needs all of its turns.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.select(
        "conv_id", "turn", F.sha2(F.concat(F.length(role).cast("string"), F.lit("\n"), role, text), 256).alias("ref"),
        F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")).cast("long").alias("words"),
        F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(1 << 62))).alias("block"))
    inside = Window.partitionBy("conv_id", "block").orderBy(F.col("turn").asc_nulls_first(), "ref")
    rows = rows.withColumn("place", F.row_number().over(inside).cast("long"))
    terms = [(F.pmod(F.xxhash64("ref", F.lit(k + len(BASES) * seed)), F.lit(PRIME)) * power(base, F.col("place")) % PRIME)
             .alias(VALUES[k]) for k, base in enumerate(BASES)]
    rows = rows.select("conv_id", "block", "turn", "ref", "words", "place", *terms)
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("conv_id", "block", "ref", "words", "place",
                       *[(F.sum(v).over(upto) % PRIME).alias(v) for v in VALUES])

    blocks = rows.groupBy("conv_id", "block").agg(F.max("place").alias("size"), *[F.max_by(v, "place").alias(v) for v in VALUES])
    along = Window.partitionBy("conv_id").orderBy("block")
    blocks = blocks.withColumn("before", _before("size", along))
    blocks = blocks.select("conv_id", "block", "before", *[(F.col(v) * power(b, F.col("before")) % PRIME).alias(v)
                                                           for v, b in zip(VALUES, BASES, strict=True)])
    blocks = blocks.select("conv_id", "block", "before", *[(_before(v, along) % PRIME).alias(f"{v}_before") for v in VALUES])
    later = blocks.where("before > 0")  # none for most conversations
    shift = F.coalesce("before", F.lit(0))
    return rows.join(later, ["conv_id", "block"], "left").select(
        "conv_id", (F.col("place") + shift).alias("place"), "ref", "words",
        *[((F.coalesce(f"{v}_before", F.lit(0)) + power(b, shift) * F.col(v)) % PRIME).alias(v)
          for v, b in zip(VALUES, BASES, strict=True)])


def beginnings(stored: DataFrame, recipes: DataFrame) -> DataFrame:
    """Every beginning of every recipe: conv_id, depth, fingerprint, ref and words of its last turn, ``last``.

    ``last`` marks the whole conversation. Depth 0 is the empty beginning.
    """
    ask = recipes.select("conv_id", "base_id", F.greatest(F.coalesce("head", F.lit(0)), F.lit(0)).cast("long").alias("head"))
    values = F.struct(*VALUES)
    heads = ask.join(stored.withColumnRenamed("conv_id", "base_id"), "base_id").where("place <= head")
    heads = heads.select("conv_id", F.col("place").alias("depth"), *VALUES, "ref", "words")
    taken = heads.groupBy("conv_id").agg(F.max("depth").alias("taken"), F.max_by(values, "depth").alias("head_value"))
    skipped = stored.withColumn("head", F.col("place")).select("conv_id", "head", values.alias("skipped_value"))
    sizes = stored.groupBy("conv_id").agg(F.max("place").alias("size"))
    plan = ask.select("conv_id", "head").join(taken, "conv_id", "left").join(skipped, ["conv_id", "head"], "left").join(
        sizes, "conv_id", "left").fillna(0, ["taken", "size"])
    plan = plan.withColumn("total", F.col("taken") + F.greatest(F.col("size") - F.col("head"), F.lit(0)))
    zero = F.lit(0).cast("long")

    def part(of: str, name: str) -> Column:
        return F.coalesce(F.col(of).getField(name), zero)

    # The own turns behind the skipped ones, moved to where the head ends.
    own = stored.join(plan.select("conv_id", "head", "taken", "head_value", "skipped_value"), "conv_id").where("place > head")
    tails = own.select(
        "conv_id", (F.col("place") - F.col("head") + F.col("taken")).alias("depth"),
        *[((part("head_value", v) + power(b, F.col("taken")) * (
            power(pow(b, -1, PRIME), F.col("head")) * F.pmod(F.col(v) - part("skipped_value", v), F.lit(PRIME)) % PRIME))
           % PRIME).alias(v) for v, b in zip(VALUES, BASES, strict=True)], "ref", "words")
    roots = ask.select("conv_id", zero.alias("depth"), *[zero.alias(v) for v in VALUES], F.lit("").alias("ref"),
                       zero.alias("words"))
    every = heads.unionByName(tails).unionByName(roots)
    return every.join(plan.select("conv_id", "total"), "conv_id").withColumn("last", F.col("depth") == F.col("total")).drop("total")


def _with_parents(rows: DataFrame, seed: int) -> DataFrame:
    """Add the fingerprint without the last turn; null at depth 0."""
    last = [F.pmod(F.xxhash64("ref", F.lit(k + len(BASES) * seed)), F.lit(PRIME)) * power(b, F.col("depth")) % PRIME
            for k, b in enumerate(BASES)]
    return rows.select("*", *[F.when(F.col("depth") > 0, F.pmod(F.col(v) - t, F.lit(PRIME))).alias(p)
                              for v, p, t in zip(VALUES, PARENT, last, strict=True)])


def _above(nodes: DataFrame) -> DataFrame:
    """conv_id, depth and ``above``: what the conversation's own nodes nearer to the root save."""
    rows = nodes.select("conv_id", "depth", "saved", F.floor(F.col("depth") / BLOCK).alias("block"))
    blocks = rows.groupBy("conv_id", "block").agg(F.sum("saved").alias("saved"))
    blocks = blocks.select("conv_id", "block", _before("saved", Window.partitionBy("conv_id").orderBy("block")).alias("more"))
    inside = Window.partitionBy("conv_id", "block").orderBy("depth")
    return rows.withColumn("above", _before("saved", inside)).join(blocks.where("more > 0"), ["conv_id", "block"], "left").select(
        "conv_id", "depth", (F.col("above") + F.coalesce("more", F.lit(0))).alias("above"))


def prefix_trie(turns: DataFrame, recipes: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations that ``recipes`` describe.

    ``turns`` has conv_id, turn, role and text; turns go by ``turn`` (null
    first), and a null role or text is empty. ``recipes`` has one row per
    conversation: its conv_id, and ``head``: how many turns it takes from the
    start of base_id instead of its own first ones. An absent base gives none.
    Other columns are ignored. Without recipes there are no rows.

    Output: conv_id (the smallest with this beginning), depth, parent_conv_id
    (the parent node's conv_id), n_convs, n_children, n_leaves (childless nodes
    at or below it), saved_tokens (words that need no second reading, summed
    over the node and all below it) and ends_sha256, the SHA-256 of the
    comma-joined conv_ids that end here.
    """
    for seed in count():
        stored = reliable(fingerprints(turns, seed))
        rows = reliable(_with_parents(beginnings(stored, recipes), seed))
        ends = [F.min("ref").alias("ref"), F.max("ref").alias("other_ref"),
                *[F.max(p).alias(p) for p in PARENT], *[F.min(p).alias(f"other_{p}") for p in PARENT]]
        nodes = reliable(rows.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                                 F.max("words").alias("words"), *ends))
        # Equal last turns and equal parents make equal beginnings. Other values tell apart what met by chance.
        if nodes.where(" or ".join(f"{c} != other_{c}" for c in ["ref", *PARENT])).isEmpty():
            break
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), *[
        F.col(p).alias(v) for p, v in zip(PARENT, VALUES, strict=True)]).agg(F.count("*").alias("n_children"))
    nodes = reliable(nodes.join(children, NODE, "left").select(
        *NODE, *PARENT, "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved")))

    # A node belongs to its smallest conversation. What lies below a node belongs to its members: all
    # that they own, less what its own conversation owns above it.
    owned = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = rows.select("conv_id", *NODE).join(owned, "conv_id").groupBy(*NODE).agg(
        F.sum("saved").alias("below"), F.sum("leaves").alias("n_leaves"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), *[F.col(v).alias(p) for v, p in zip(VALUES, PARENT, strict=True)],
                           F.col("conv_id").alias("parent_conv_id"))
    finished = rows.where("last").select(*NODE, "conv_id", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).groupBy(
        *NODE, "block").agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ends_sha256"))
    digests = joined_digests(finished, NODE, "block", ["ends_sha256"], ",")
    return (nodes.join(below, NODE).join(digests, NODE, "left").join(_above(nodes), ["conv_id", "depth"])
            .join(parents, ["depth", *PARENT], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    (F.col("below") - F.col("above")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
