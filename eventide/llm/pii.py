"""Replacement of personal data by surrogates that keep a text usable.

Every e-mail address, phone number, IPv4 address, payment card, hexadecimal
secret and titled person name gets a made-up value of the same type, format,
script and, for given names, gender. Equal entities get equal surrogates in all
documents, however they are written; different entities get different ones.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.staging import written
from eventide.session import table_path

WOMEN = "Mrs|Ms|Frau|Señora|Madame|Signora|Госпожа"
MEN = "Mr|Herr|Señor|Monsieur|Signor|Господин"
TITLE = rf"(?:{WOMEN}|{MEN})\b\.?"
LETTERS = r"[\p{L}\p{M}]++"
# A possessive s does not belong to a name.
JOINED = rf"(?:['’](?=\p{{L}}{{2}})|-){LETTERS}"
NAME = rf"\p{{Lu}}(?:{LETTERS}(?:{JOINED})*+|(?:{JOINED})++|\.)"
PARTICLE = "(?:van|von|der|den|de|da|di|del|della|dos|du|la|le|ter|zu|bin|ibn|al|el)"
TITLED_NAME = rf"{TITLE}(?:(?: {PARTICLE})*+ {NAME})++"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
EMAIL = r"[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}"
# Numbers with an area code in brackets, with a country code, and two national forms:
# three groups as in North America, and groups after a leading 0.
PHONE = "|".join((
    r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)",
    r"\+(?=(?:[ .()-]{0,2}\d){7})\d{1,3}(?:[ .-]?\(0\))?(?:[ .-]?\d)?(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    r"(?<!\d[.-])(?:1[ .-])?[2-9]\d{2}[ .-]\d{3}[ .-]\d{4}(?![.-]?\d)",
    r"(?<!\d[.-])0(?:\d(?:[ .-]\d{2}){4}|\d[ .-]\d{4}[ .-]\d{4}|\d{2,4}(?:[ .-]\d{2}){3,4}"
    r"|\d{2,4}[ ./-]\d{3,4}[ .-]?\d{3,4})(?![.-]?\d)"))
IPV4 = rf"(?<!\.)(?:{OCTET}\.){{3}}{OCTET}(?!\.?\d)"
CARD = r"[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\d)"
SECRET = r"[0-9A-Fa-f]{32,128}\b"
# An entity never starts inside a word or number.
ENTITY = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join((PHONE, IPV4, CARD, SECRET, EMAIL, TITLED_NAME))})"
# Every entity holds or follows one of these, which are much faster to look for.
HINTS = ("@", *WOMEN.split("|"), *MEN.split("|"))

# Surrogates that one task draws.
DRAWN_ROWS = 2000

# For each script: a letter test, its consonants and vowels, and the endings of
# made-up women's names, men's names and surnames.
SCRIPTS = (
    (r"\p{IsCyrillic}", "бвгдзклмнпрст", "аеиоу", "на", "мир", "енко"),
    (r"\p{IsGreek}", "βγδζκλμνπρστ", "αειου", "να", "νος", "ιδης"),
    (r"\p{L}", "bdfgklmnprstvz", "aeiou", "na", "ron", "man"),
)


def surrogate_key(spark: SparkSession) -> str:
    """The secret in ``spark.eventide.surrogateKey``, or a fresh one that makes surrogates differ between runs."""
    return spark.conf.get("spark.eventide.surrogateKey", None) or secrets.token_hex(32)


def entity_kind(value: Column) -> Column:
    """The type of a string that ``ENTITY`` matched; null for digits that are no card number, and "name" for whole names."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (F.when(value.contains("@"), "email").when(value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"), "ip")
            .when(value.rlike(rf"^(?:{PHONE})$"), "phone").when(value.rlike("^[0-9A-Fa-f]{32,}$"), "secret")
            .when(value.rlike(r"^[0-9 -]+$"), F.when(F.call_function("luhn_check", digits), "card"))
            .otherwise("name"))


def entity_parts(value: Column) -> Column:
    """What gets a surrogate of its own, as a list of ``kind`` and ``part``; joined, the parts are the value.

    A titled name gives its title, each given name and each surname, with the space or
    hyphen behind it. Titles, particles and initials have no kind and stay.
    """
    kind, words = entity_kind(value), F.split(value, "(?<=[ -])", -1)
    given = F.when(value.rlike(rf"^(?:{WOMEN})\b"), "woman").otherwise("man")

    def part(word, i):
        stays = (i == 0) | word.rlike(rf"^(?:{PARTICLE}|\p{{Lu}}\.) ?$")
        more = F.exists(F.slice(words, i + 1, F.size(words)), lambda later: later.endswith(" "))
        return F.struct(F.when(~stays, F.when(more, given).otherwise("surname")).alias("kind"), word.alias("part"))

    return F.when(kind == "name", F.transform(words, part)).otherwise(
        F.array(F.struct(kind.alias("kind"), value.alias("part"))))


def entity_core(kind: Column, value: Column) -> Column:
    """What stays the same however an entity is written: its letters and digits in lower case."""
    return F.when(kind == "ip", value).otherwise(F.lower(F.regexp_replace(value, r"[^\p{L}\p{N}]", "")))


def each_char(text: Column, change) -> Column:
    """Apply ``change(character, place from 1)`` to every character."""
    return F.when(F.length(text) == 0, "").otherwise(F.array_join(F.transform(
        F.sequence(F.lit(1), F.length(text)), lambda i: change(F.substring(text, i, F.lit(1)), i)), ""))


def draw(key: str, kind: Column, core: Column, ending: Column, attempt: int) -> Column:
    """A surrogate core; each ``attempt`` gives another one. ``ending`` is how many last characters to keep.

    Later attempts make longer names and e-mail addresses, so there are always enough of
    them. Values of all other kinds have at least eight digits to vary.
    """
    seed = F.concat_ws("|", F.lit(key), kind, core, F.lit(attempt))
    stream = F.concat(*[F.sha2(F.concat(F.lit(key), F.sha2(F.concat(seed, F.lit(f"|{k}")), 256)), 256) for k in range(4)])

    def number(place):
        return F.conv(F.substring(stream, (place * 2) % 256 + 1, F.lit(2)), 16, 10).cast("int")

    def pick(letters, place):
        return F.substring(F.lit(letters), number(place) % len(letters) + 1, F.lit(1))

    def by_script(char, make):
        chosen = F.lit(None).cast("string")
        for script in reversed(SCRIPTS):
            chosen = F.when(char.rlike(script[0]), make(*script[1:])).otherwise(chosen)
        return chosen

    kept_start = F.when(
        kind == "phone", F.greatest(F.length(core) - 10, core.startswith("0").cast("int"))).when(kind == "card", 1).otherwise(0)

    def like(char, i):
        letter = F.when(kind == "secret", pick("abcdef", i)).otherwise(
            by_script(char, lambda consonants, vowels, *_: pick(consonants + vowels, i)))
        return F.when((i <= kept_start) | (i > F.length(core) - ending), char).when(
            char.rlike("[0-9]"), (number(i) % 10).cast("string")).otherwise(F.coalesce(letter, char))

    same_form = each_char(core, like)
    body = F.substring(same_form, F.lit(1), F.length(core) - 1)
    card = F.concat(body, F.filter(F.array(*[F.lit(str(d)) for d in range(10)]),
                                   lambda d: F.call_function("luhn_check", F.concat(body, d)))[0])
    longer = F.concat(*[pick("bdfgklmnprstvz", F.lit(200 + k)) for k in range(attempt)], F.lit(""), same_form)
    name = by_script(core, lambda consonants, vowels, woman, man, surname: F.concat(
        *[pick(letters, F.lit(2 * k + j)) for k in range(2 + attempt) for j, letters in enumerate((consonants, vowels))],
        F.when(kind == "woman", woman).when(kind == "man", man).otherwise(surname)))
    address = F.concat_ws(".", *[number(F.lit(k)).cast("string") for k in range(4)])
    return F.when(kind == "ip", address).when(kind == "card", card).when(
        kind.isin("woman", "man", "surname"), name).when(kind == "email", longer).otherwise(same_form)


def written_like(kind: Column, value: Column, core: Column) -> Column:
    """Write a surrogate core with the separators and capitals of the original value.

    Letters that an e-mail address has got in addition come first.
    """
    more = F.greatest(F.length(core) - F.length(F.regexp_replace(value, r"[^\p{L}\p{N}]", "")), F.lit(0))

    def place(i):
        return F.length(F.regexp_replace(F.substring(value, F.lit(1), i), r"[^\p{L}\p{N}]", ""))

    def change(char, i):
        new = F.substring(core, more + place(i), F.lit(1))
        return F.when(~char.rlike(r"[\p{L}\p{N}]"), char).when(char != F.lower(char), F.upper(new)).otherwise(new)

    name = F.when(value.rlike(r"^\p{Lu}{2,}[ -]?$"), F.upper(core)).when(
        value.rlike(r"^\p{Lu}"), F.initcap(core)).otherwise(core)
    return F.when(kind == "ip", core).when(kind.isin("woman", "man", "surname"), F.concat(
        name, F.regexp_extract(value, "([ -]?)$", 1))).otherwise(
        F.concat(F.substring(core, F.lit(1), more), each_char(value, change)))


def surrogates(values: DataFrame, key: str) -> DataFrame:
    """``value`` and its ``surrogate`` for a table of distinct matched strings; those that are no entity map to themselves.

    A drawn surrogate is taken if no entity of the corpus and no other surrogate of
    its type has it. The others are drawn again until every entity has one of its own.
    """
    ending = F.when(F.col("kind") == "email", F.length(F.regexp_extract("part", r"\.(\p{L}+)$", 1))).otherwise(0)
    parts = values.select("value", F.posexplode(entity_parts(F.col("value"))).alias("place", "_part"))
    known = written(parts.select("value", "place", "_part.*").withColumn(
        "core", entity_core(F.col("kind"), F.col("part"))).withColumn("ending", ending), "entities")
    cores = written(known.where("kind is not null").groupBy("kind", "core").agg(F.min("ending").alias("ending")),
                    "entity-cores")
    taken, pending, attempt = None, cores, 0
    while left := pending.count():
        # Rows are short, but drawing takes long.
        drawn = pending.repartition(-(-left // DRAWN_ROWS)).withColumn("new", draw(key, F.col("kind"), F.col("core"), F.col("ending"), attempt))
        free = drawn.groupBy("kind", "new").agg(F.min("core").alias("core")).join(
            cores.select("kind", F.col("core").alias("new")), ["kind", "new"], "left_anti")
        if taken is not None:
            free = free.join(taken, ["kind", "new"], "left_anti")
        free = free.select("kind", "core", "new")
        taken = written(free if taken is None else taken.unionByName(free), "surrogates")
        pending = written(cores.join(taken, ["kind", "core"], "left_anti"), "entities-left")
        attempt += 1
    found = known.join(taken, ["kind", "core"], "left") if taken is not None else known.withColumn(
        "new", F.lit(None).cast("string"))
    new = F.when(F.col("new").isNull(), F.col("part")).otherwise(
        written_like(F.col("kind"), F.col("part"), F.col("new"))).alias("new")
    return found.select("value", F.struct("place", new).alias("_part")).groupBy("value").agg(
        F.array_join(F.array_sort(F.collect_list("_part"))["new"], "").alias("surrogate"))


def replace_entities(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with every entity in ``text_col`` replaced; all other columns and texts stay as they are.

    The same ``key`` gives the same surrogates for the same corpus. Null and empty texts
    stay, repeated rows change alike, and an empty table stays empty.
    """
    text = F.col(text_col)
    hinted = reduce(Column.__or__, map(text.contains, HINTS), text.rlike("[0-9]"))
    has_entity = F.coalesce(hinted & text.rlike(ENTITY), F.lit(False))
    # Rows travel as one column, so their columns may have any names.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    found = docs.where(has_entity).select(row, F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)).alias("found"))
    # Texts with the same entities in the same order share one row here.
    lists = written(found.select("found").distinct(), "entity-lists")
    values = lists.select(F.explode("found").alias("value")).distinct()
    placed = lists.select("found", F.posexplode("found").alias("place", "value")).join(surrogates(values, key), "value")
    new = placed.groupBy("found").agg(F.array_sort(F.collect_list(F.struct("place", "surrogate"))).alias("new"))
    between = F.split(F.col("row")[text_col], ENTITY, -1)
    changed = F.array_join(F.transform(between, lambda part, i: F.concat(
        part, F.coalesce(F.get(F.col("new.surrogate"), i), F.lit("")))), "")
    replaced = found.join(new, "found").select(
        *[(changed if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])
    return docs.where(~has_entity).unionByName(replaced)


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with surrogates in place of personal data."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return replace_entities(docs.select("doc_id", "text"), surrogate_key(spark))
