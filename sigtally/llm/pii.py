"""Replace personal data and secrets with consistent surrogates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigtally.llm.work import stored

TITLES = {
    "m": "Mr Herr Monsieur Señor Господин".split(),
    "f": "Mrs Ms Miss Frau Madame Señora Госпожа".split(),
    "x": "Dr Prof".split(),
}
# Country calling codes.
CODE = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d{2})"
MARKS = r"[ .()/-]{0,3}"
PHONES = [
    # International; where the length is fixed, a number that follows is left alone.
    rf"\+(?:[17](?:{MARKS}\d){{10}}|3[34] ?(?:\(0\))?(?:{MARKS}\d){{9}}|44 ?(?:\(0\))?(?:{MARKS}\d){{10}}|{CODE}(?:{MARKS}\d){{6,12}})",
    # Any three groups.
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3,4}[ .-]\d{3,4}",
    # National ones do not start within a date, a time or a decimal number.
    r"(?<!\d[.,/:-])(?:"
    + "|".join(
        [
            r"0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}|\d{8})",  # French
            r"\(?0[1-9]\d{1,3}\)?[ /-]{0,3}(?:\d{3,4}[ -]?\d{2,5}|\d\d(?: \d\d){2,3})",  # German, British
            r"(?:1[ .-]?\(?\d|\(?[2-9])\d\d\)?[ .-]?\d{3}[ .-]?\d{4}",  # North American
            r"[6-9]\d\d(?:[ .-]?\d{3}){2}|[6-9]\d\d(?:[ .-]\d\d){3}|[89]\d[ .-]\d{3}(?:[ .-]\d\d){2}",  # Spanish
            r"(?:8[ -]?\(?\d{3}\)?|\(\d{3}\))[ -]?\d{3}[ -]?\d\d[ -]?\d\d",  # Russian
        ]
    )
    + ")",
]
NAME = r"\p{Lu}[\p{L}'-]+"

# A token starts where no token character stands before it, so that each is tried once.
# A host has at most 127 labels, which also bounds how deep the match goes.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+){1,126}",
    "secret": r"(?<![\p{L}\p{N}_-])(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?:sk|pk|ghp|AKIA)[A-Za-z0-9_-]{16,})(?![\p{L}\p{N}_-])",
    "ip": r"(?<![\p{L}\p{N}.])\d{1,3}(?:\.\d{1,3}){3}(?![\p{L}\p{N}]|\.\d)",
    "phone": rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(PHONES)})(?![\p{{L}}\p{{N}}])",
    "card": r"(?<![\p{L}\p{N}])\d(?:[ -]?\d){12,18}(?![\p{L}\p{N}])",
    "person": rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(t for group in TITLES.values() for t in group)})\.? {NAME}(?: {NAME})?",
}
ANY = "|".join(PATTERNS.values())
# Cheap test that every text with an entity passes.
HINT = rf"[0-9@]|(?:sk|pk|ghp|AKIA)[A-Za-z_-]{{16}}|[a-f]{{32}}|[A-F]{{32}}|{'|'.join(t for group in TITLES.values() for t in group)}"

SYLLABLES = {
    "latin": "ba de fi go ka le mi no pa re si to va we xi zo".split(),
    "cyrillic": "ба де фи го ка ле ми но па ре си то ва ме хи зо".split(),
}
SYLLABLE_COUNT = 5
ENDINGS = {"latin": {"m": "n", "f": "na", "x": "l"}, "cyrillic": {"m": "н", "f": "на", "x": "л"}}


def kind_of(mention: Column) -> Column:
    """The first pattern that the whole mention matches."""
    return F.coalesce(*[F.when(mention.rlike(f"^(?:{p})$"), F.lit(kind)) for kind, p in PATTERNS.items()])


def entity_of(mention: Column) -> Column:
    """What all mentions of one entity share: digits of numbers, the family name of persons, else lower case."""
    digits = F.regexp_replace(mention, r"\D", "")
    value = lambda kind: F.when(kind.isin("phone", "card"), digits).when(kind == "person", F.substring_index(mention, " ", -1))
    return bound(kind_of(mention), lambda kind: F.concat(kind, F.lit(":"), F.lower(F.coalesce(value(kind), mention))))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed, and held in the plan, only once."""
    return F.get(F.transform(F.array(value), lambda x: use(x)), F.lit(0))


def surrogate(mention: Column, key: str, attempt: Column) -> Column:
    """The replacement of ``mention``: of the same kind, script, gender and format."""
    facts = F.struct(kind_of(mention).alias("kind"), entity_of(mention).alias("entity"), attempt.alias("attempt"))

    def drawn(known: Column) -> Column:
        parts = lambda value: F.concat_ws("|", F.lit(key), known["attempt"].cast("string"), value)
        digest = lambda value: F.sha2(parts(value).cast("binary"), 512)
        return bound(digest(known["entity"]), lambda stream: _drawn(mention, known["kind"], stream, digest, known["attempt"]))

    return bound(facts, drawn)


def _drawn(mention: Column, kind: Column, stream: Column, digest: Callable[[Column], Column], attempt: Column) -> Column:
    octet = lambda i: (F.conv(F.substring(stream, 2 * i + 1, 2), 16, 10).cast("int") % 254 + 1).cast("string")
    address = F.concat(
        F.translate(F.substring(stream, 1, 12), "0123456789", "ghijklmnop"), F.lit("."), _figures(stream, F.lit(20), 2), F.lit("@example.org")
    )
    return (
        F.when(kind == "email", address)
        .when(kind == "ip", F.concat_ws(".", *[octet(i) for i in range(4)]))
        .when(kind == "person", _name(mention, digest, attempt))
        .otherwise(_reshaped(mention, kind, stream))
    )


def _figures(stream: Column, start: Column, length: int = 1) -> Column:
    return F.translate(F.substr(stream, start, F.lit(length)), "abcdef", "012345")


def _reshaped(mention: Column, kind: Column, stream: Column) -> Column:
    """Other figures and letters in the same places; a country code, trunk figure and key prefix stay.

    The n-th figure or letter depends on n and not on the marks between them,
    so one number gets one surrogate however it is punctuated."""
    start = lambda pattern: F.regexp_extract(mention, pattern, 0)
    head = F.when(kind == "phone", start(rf"^(?:\+{CODE}|\(?0?[1-9]?)")).otherwise(start("^(?:sk|pk|ghp|AKIA|)"))
    letter = lambda i: F.translate(F.substr(stream, i, F.lit(1)), "0123456789", "abcdefabcd")
    before = lambda i: F.length(F.regexp_replace(F.substr(mention, F.lit(1), i), "[^0-9A-Za-z]", ""))
    at = lambda i: before(i) % 128 + 1
    swap = lambda c, i: (
        F.when(i < F.length(head), c)
        .when(c.rlike("[0-9]"), _figures(stream, at(i)))
        .when(c.rlike("[a-z]"), letter(at(i)))
        .when(c.rlike("[A-Z]"), F.upper(letter(at(i))))
        .otherwise(c)
    )
    return F.array_join(F.transform(F.split(mention, ""), swap), "")


def _name(mention: Column, digest: Callable[[Column], Column], attempt: Column) -> Column:
    """The title as it was, then a name for each name; given names show the title's gender.

    Names grow longer with each attempt, so that there are always enough."""
    words = F.split(mention, " ")
    pick = lambda of: F.when(mention.rlike(r"\p{IsCyrillic}"), of("cyrillic")).otherwise(of("latin"))
    title = F.regexp_replace(F.get(words, F.lit(0)), r"\.$", "")
    gender = lambda s: F.when(title.isin(TITLES["m"]), ENDINGS[s]["m"]).when(title.isin(TITLES["f"]), ENDINGS[s]["f"]).otherwise(ENDINGS[s]["x"])
    syllables = pick(lambda s: F.array(*map(F.lit, SYLLABLES[s])))
    size = SYLLABLE_COUNT + 5 * F.least(attempt, F.lit(2))

    def made(word: Column, ending: Column) -> Column:
        bits = F.substr(digest(F.concat(F.lit("person:"), F.lower(word))), F.lit(1), size)
        spelled = F.transform(F.split(bits, ""), lambda bit: F.get(syllables, F.conv(bit, 16, 10).cast("int")))
        return F.concat(F.initcap(F.array_join(spelled, "")), ending)

    given = F.when(F.size(words) > 2, made(F.get(words, F.lit(1)), pick(gender)))
    return F.concat_ws(" ", F.get(words, F.lit(0)), given, made(F.element_at(words, -1), F.lit("")))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace e-mail and IP addresses, phone and card numbers, secrets and titled names.

    ``docs`` needs doc_id and text; all columns stay, text is rewritten, and
    n_replaced is added.  A surrogate depends on ``key`` and the entity alone,
    so every mention in any document gets the same one.  All entities of the
    table are checked for surrogates that two of them share or that are
    themselves an entity of the table; such entities draw again until none is
    left.  Persons are told apart by family name, and only names after a title
    are found.  A null text stays null; texts without entities stay as they
    are, to the byte; rows with the same doc_id are treated alike."""
    mentions = F.when(F.col("text").rlike(HINT), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    found = docs.select("doc_id", F.explode(mentions).alias("mention"))
    found = stored(found.select("doc_id", entity_of(F.col("mention")).alias("entity"), "mention"), "entities")
    redrawn = _redrawn(found, key)
    again = found.join(redrawn, "entity").groupBy("doc_id").agg(
        F.map_from_entries(F.collect_set(F.struct("entity", "attempt"))).alias("_attempts")
    )
    again = stored(again.withColumnRenamed("doc_id", "_doc"), "redrawn-by-document")
    joined = docs.join(again, F.col("doc_id") == F.col("_doc"), "left").withColumn("_mentions", mentions)
    attempt = lambda m: F.coalesce(F.try_element_at("_attempts", entity_of(m)), F.lit(0))
    filled = F.zip_with(
        F.split("text", ANY, -1),
        F.transform("_mentions", lambda m: surrogate(m, key, attempt(m))),
        lambda plain, new: F.concat(plain, F.coalesce(new, F.lit(""))),
    )
    some = F.size("_mentions") > 0
    return joined.withColumns(
        {
            "text": F.when(some, F.array_join(filled, "")).otherwise(F.col("text")),
            "n_replaced": F.when(some, F.size("_mentions")).otherwise(0).cast("long"),
        }
    ).drop("_doc", "_attempts", "_mentions")


def _redrawn(found: DataFrame, key: str) -> DataFrame:
    """Entities whose first surrogate is taken, with the attempt that is free."""
    entities = found.groupBy("entity").agg(F.min("mention").alias("mention")).withColumn("attempt", F.lit(0))
    while True:
        drawn = entities.withColumn("new", entity_of(surrogate(F.col("mention"), key, F.col("attempt"))))
        drawn = stored(drawn, "surrogates")
        taken = drawn.groupBy("new").agg(F.min("entity").alias("owner"), F.count("*").alias("n")).where("n > 1")
        real = drawn.select(F.col("entity").alias("new"), F.lit(None).cast("string").alias("owner"))
        clash = drawn.join(taken.select("new", "owner").union(real), "new").where("owner IS NULL OR entity != owner")
        clash = stored(clash.select("entity").distinct(), "clashes")
        if clash.isEmpty():
            return drawn.where("attempt > 0").select("entity", "attempt")
        entities = drawn.join(clash.withColumn("hit", F.lit(1)), "entity", "left").select(
            "entity", "mention", (F.col("attempt") + F.coalesce("hit", F.lit(0))).alias("attempt")
        )
