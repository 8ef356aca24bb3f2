"""Replace personal data in texts by keyed surrogates of the same kind.

Mail addresses, telephone and card numbers, IP addresses, social security
numbers, secrets and titled names are found by patterns. A surrogate is drawn
from a keyed hash of the entity, so the same entity gets the same surrogate in
every document, and keeps what a reader needs: layout, letter case, country
code, check digit, script and gender. Once a titled name is found, its parts are
replaced wherever else they stand in the document. A check over the whole corpus
finds entities that would share a surrogate, or get another entity's real value,
and redraws them. All of it is DataFrame expressions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import corpus
from candlewick.session import new_run_dir, reliable

# Titles before a name, by gender.
MALE = ["Mr", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Signor", "Г-н", "Господин", "Κύριος"]
FEMALE = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Signora", "Г-жа", "Госпожа", "Κυρία"]
EITHER = ["Dr", "Prof", "Professor", "Doctor", "Доктор", "Δρ"]
CAPITAL = ["MR", "MRS", "MISS", "DR", "PROF", "HERR", "FRAU"]  # before names in capitals

_MAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
_ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)"
_CARD = r"(?<!\d)\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?!\d)"
_PHONE = (r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,5}(?:[ .-]?\d{2,5}){1,3}(?!\d)"
          r"|\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-])")
_SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
_SECRET = r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)(?![0-9A-Za-z])"
# Access keys that services mark by how they begin.
_KEY = (r"(?<![0-9A-Za-z])(?:AKIA[0-9A-Z]{16}|AIza[0-9A-Za-z_-]{35}|gh[a-z]_[0-9A-Za-z]{36}|xox[a-z]-[0-9A-Za-z-]{10,}+"
        r"|sk-[0-9A-Za-z_-]{20,}+|eyJ[0-9A-Za-z_-]{10,}+\.[0-9A-Za-z_-]++\.[0-9A-Za-z_-]++)(?![0-9A-Za-z])")
_TITLE = r"(?<!\p{L})(?:(?:" + "|".join(MALE + FEMALE + EITHER) + r")\.? |(?:" + "|".join(CAPITAL) + r")\.? (?=\p{Lu}{2}))"
_NAME = _TITLE + r"\p{Lu}[\p{L}'’-]+(?: \p{Lu}[\p{L}'’-]+){0,2}"
PATTERN = "|".join([_MAIL, _CARD, _ADDRESS, _SECRET, _KEY, _PHONE, _SOCIAL, _NAME])
# Every entity holds one of these, which is quicker to look for than the patterns.
_HINT = r"[0-9@]|" + _TITLE

# Syllables for invented names, by script.
_SYLLABLES = {
    "latin": "ba be bi da de di do fa fe ga go ka ke ki la le li lo ma me mi na ne no ra re ri ro sa se ta to".split(),
    "cyrillic": "ба бе ви га да де до за ка ки ла ле ли ло ма ме ми на не но па ра ре ри ро са се та ти то ва ве".split(),
    "greek": "βα γα δα δε δι θα κα κε κι λα λε λι λο μα με μι να νε νο πα ρα ρε ρι ρο σα σε τα τε τι το φα φι".split(),
}
_ENDINGS = {"latin": ("n", "na"), "cyrillic": ("н", "на"), "greek": ("ς", "νη")}


def _stream(seed: Column, key: str, attempt: Column) -> Column:
    """128 hex digits that only depend on the key, the seed and the attempt."""
    return F.sha2(F.concat_ws("|", F.lit(key), attempt.cast("string"), seed), 512)


def _number(stream: Column, k: Column, below: int) -> Column:
    """The k-th number of a stream, from 0 to below - 1."""
    return F.conv(F.substring(stream, (k * 3) % 126 + 1, F.lit(3)), 16, 10).cast("int") % below


def canonical(entity: Column) -> Column:
    """An entity without layout and letter case: two spellings of a number are one entity."""
    return F.lower(F.regexp_replace(entity, r"[^\p{L}\p{N}@.]|(?<=\p{L})\.(?= )", ""))


def _redrawn(entity: Column, stream: Column, kept: Column) -> Column:
    """The entity with every digit and letter after the first ``kept`` characters replaced by another of its class."""
    hexadecimal = entity.rlike("^[0-9a-fA-F]{32,}$")

    def character(c: Column, i: Column) -> Column:
        place = F.length(F.regexp_replace(F.substring(entity, F.lit(1), i), r"[^\p{L}\p{N}]", ""))
        letter = F.chr(F.lit(97) + F.when(hexadecimal, _number(stream, place, 6)).otherwise(_number(stream, place, 26)))
        return (F.when(i < kept, c).when(c.rlike("[0-9]"), _number(stream, place, 10).cast("string"))
                .when(c.rlike(r"\p{Lu}"), F.upper(letter)).when(c.rlike(r"\p{L}"), letter).otherwise(c))

    return F.array_join(F.transform(F.split(entity, ""), character), "")


def _check_sum(digits: Column) -> Column:
    """The Luhn sum modulo 10 of 16 digits."""
    def term(c: Column, i: Column) -> Column:
        d = c.cast("int")
        return F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    return F.aggregate(F.transform(F.split(digits, ""), term), F.lit(0), lambda a, b: a + b) % 10


def _card(entity: Column, stream: Column) -> Column:
    """Another card number in the same layout whose check digit is as right or wrong as before."""
    drawn = _redrawn(entity, stream, F.lit(0))
    start = F.substring(drawn, F.lit(1), F.length(drawn) - 1)
    rest = _check_sum(F.regexp_replace(F.concat(start, F.lit("0")), "[^0-9]", ""))
    wanted = _check_sum(F.regexp_replace(entity, "[^0-9]", ""))
    return F.concat(start, F.pmod(wanted - rest, F.lit(10)).cast("string"))


def name_parts(entity: Column) -> Column:
    """The words of a titled name behind its title."""
    return F.split(F.regexp_replace(entity, "^" + _TITLE, ""), " ")


def _name(entity: Column, key: str, attempt: Column) -> Column:
    """An invented name after the same title. Each part depends on itself alone, so a surname keeps its surrogate."""
    title, parts = F.regexp_extract(entity, "^" + _TITLE, 0), name_parts(entity)

    def titled(titles: list[str]) -> Column:
        return F.lower(title).rlike("^(?:" + "|".join(titles).lower() + r")\.? $")

    def part(word: Column, i: Column) -> Column:
        stream = _stream(F.lower(word), key, attempt)

        def made(script: str) -> Column:
            syllables = F.array(*map(F.lit, _SYLLABLES[script]))
            drawn = [F.get(syllables, _number(stream, F.lit(k), 32)) for k in range(4)]
            his, hers = _ENDINGS[script]
            given = i < F.size(parts) - 1
            ending = F.when(given & titled(FEMALE), hers).when(given & titled(MALE), his).otherwise("")
            return F.initcap(F.concat(*drawn, ending))

        name = F.when(word.rlike(r"\p{IsCyrillic}"), made("cyrillic")).when(
            word.rlike(r"\p{IsGreek}"), made("greek")).otherwise(made("latin"))
        return F.when(word.rlike(r"^\p{Lu}{2,}$"), F.upper(name)).otherwise(name)

    return F.concat(title, F.array_join(F.transform(parts, part), " "))


def surrogate(entity: Column, key: str, attempt: Column) -> Column:
    """The replacement of one entity found by ``PATTERN``."""
    stream = _stream(canonical(entity), key, attempt)
    local, domain = F.substring_index(entity, "@", 1), F.substring_index(entity, "@", -1)
    host = F.concat(F.lit("@m"), F.substring(_stream(F.lower(domain), key, attempt), 1, 10), F.lit(".example.com"))
    octets = F.transform(F.split(entity, r"\."), lambda _, i: (_number(stream, i, 254) + 1).cast("string"))
    country = F.length(F.regexp_extract(entity, r"^\+\d{1,3}(?=[ .(-])|^\+\d", 0))
    return (F.when(entity.contains("@"), F.concat(_redrawn(local, stream, F.lit(0)), F.when(
                domain == F.upper(domain), F.upper(host)).otherwise(host)))
            .when(entity.rlike(f"^(?:{_ADDRESS})$"), F.array_join(octets, "."))
            .when(entity.rlike(f"^(?:{_CARD})$"), _card(entity, stream))
            .when(entity.rlike("^" + _TITLE), _name(entity, key, attempt))
            .when(entity.rlike(f"^(?:{_KEY})$"), _redrawn(entity, stream, F.lit(4)))
            .otherwise(_redrawn(entity, stream, country)))


def found_in(text: Column) -> Column:
    """The entities of a text in order."""
    return F.when(text.rlike(_HINT), F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0))).otherwise(
        F.array().cast("array<string>"))


def _elsewhere(text: Column, found: Column, replaced) -> Column:
    """``text`` with the parts of the titled names in ``found`` replaced, as they are, capitalised or in capitals."""
    def both(name: Column) -> Column:
        return F.arrays_zip(name_parts(name).alias("old"), name_parts(replaced(name)).alias("new"))

    def forms(pair: Column) -> Column:
        return F.array(*[F.struct(form(pair["old"]).alias("old"), form(pair["new"]).alias("new"))
                         for form in (lambda c: c, F.initcap, F.upper)])

    names = F.filter(found, lambda e: e.rlike("^" + _TITLE))
    pairs = F.array_distinct(F.flatten(F.transform(F.flatten(F.transform(names, both)), forms)))
    return F.aggregate(pairs, text, lambda done, pair: F.regexp_replace(
        done, F.concat(F.lit(r"(?<!\p{L})\Q"), pair["old"], F.lit(r"\E(?!\p{L})")), pair["new"]))


def redrawn_entities(entities: DataFrame, key: str) -> DataFrame:
    """Which entities need a later draw so that all surrogates are distinct: canonical form and attempt.

    ``entities`` has one column, entity. Two entities never get the same
    surrogate, and none gets the real value of another.
    """
    def claim(rows: DataFrame) -> DataFrame:
        return rows.withColumn("taken", canonical(surrogate(F.col("entity"), key, F.col("attempt"))))

    rows = reliable(claim(entities.groupBy(canonical(F.col("entity")).alias("own")).agg(F.min("entity").alias("entity"))
                          .withColumn("attempt", F.lit(0))))
    while True:
        claims = rows.select(F.col("own").alias("value"), F.struct(F.lit(0).alias("kind"), "own").alias("by")).union(
            rows.select("taken", F.struct(F.lit(1), "own")))
        contested = claims.groupBy("value").agg(F.min("by").alias("by"), F.count("*").alias("n")).where("n > 1")
        losers = reliable(rows.join(contested, rows["taken"] == contested["value"])
                          .where((F.col("by.kind") == 0) | (F.col("by.own") != F.col("own")))
                          .select(F.col("own").alias("loser")))
        if losers.isEmpty():
            return rows.where("attempt > 0").select("own", "attempt")
        again = F.col("attempt") + F.col("loser").isNotNull().cast("int")
        rows = reliable(claim(rows.join(losers, F.col("own") == F.col("loser"), "left")
                              .select("own", "entity", again.alias("attempt"))))


def replace_entities(docs: DataFrame, key: str | None = None) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced; all other columns and clean texts stay as they are.

    Null and empty texts stay. ``key`` keeps surrogates from being traced back
    and should be a secret; another key gives other surrogates. Without one a
    random key is drawn, which nobody knows later. After "Mr Brown" the word
    "Brown" is replaced in the whole document, whatever it means there.
    """
    key = key or secrets.token_hex(16)
    spark, text = docs.sparkSession, F.col("text")
    folder = new_run_dir(spark, "entities")
    docs.select("doc_id", F.explode(F.array_distinct(found_in(text))).alias("entity")).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    moved = redrawn_entities(found.select("entity"), key)
    # Few entities need a second draw. Their table is written, so that Spark knows its size when it plans the join.
    (found.join(moved, canonical(F.col("entity")) == F.col("own")).groupBy("doc_id")
     .agg(F.map_from_entries(F.collect_set(F.struct("own", "attempt"))).alias("attempts"))
     .write.parquet(f"{folder}/again"))
    again = spark.read.parquet(f"{folder}/again").select(F.col("doc_id").alias("_again_id"), "attempts")

    def replaced(entity: Column) -> Column:
        return surrogate(entity, key, F.coalesce(F.col("again.attempts")[canonical(entity)], F.lit(0)))

    text = F.col("docs.text")
    around = F.split(text, PATTERN, -1)
    masked = F.array_join(F.zip_with(around, F.transform(found_in(text), replaced),
                                     lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    masked = F.when(text.rlike(_TITLE), _elsewhere(masked, found_in(text), replaced)).otherwise(masked)
    rows = docs.alias("docs").join(again.alias("again"), F.col("docs.doc_id").eqNullSafe(F.col("again._again_id")), "left")
    return rows.select(*[F.when(text.rlike(_HINT), masked).otherwise(text).alias(c) if c == "text" else F.col(f"docs.`{c}`")
                         for c in docs.columns])


def private_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with their personal data replaced."""
    return replace_entities(corpus.table(spark, base_dir, "documents")).select("doc_id", "text")
