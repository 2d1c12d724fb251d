"""Replace personal data in texts by surrogates of the same kind.

Every entity has one surrogate, drawn from a keyed digest: the same in all texts, so
that references stay together, and of the same format. Names keep their gender and
script, card numbers their check digit. Surrogates that meet are drawn again until
no two entities share one and none is an entity of the corpus itself.

A person is found by a title before the full name, or by a common given name. What the same
text says of that person elsewhere, by full, family or given name, gets the same part of the surrogate.
Places named like people, such as a Paul Street, are replaced too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityflow.llm.frames import stored

TITLES = {"man": r"Mr\.|Mr|Herr|Monsieur|Señor|г-н", "woman": r"Mrs\.|Mrs|Ms\.|Ms|Frau|Madame|Señora|г-жа"}
# In capitals, MS without a full stop mostly begins the name of a product.
CAPITALS = {kind: titles.upper().replace("|MS|", "|") for kind, titles in TITLES.items()}
NAME = r"\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)* \p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)*"
NAME_IN_CAPITALS = r"\p{Lu}{2,}(?:-\p{Lu}{2,})* \p{Lu}{2,}(?:-\p{Lu}{2,})*(?!\p{L})"
# Given names by which people are found without a title. Names that are also common words aren't among them.
COMMON = {
    "man": "Andrew Anthony Brian Charles Christopher Daniel David Edward George Hans James Jean John Joseph Jürgen Kevin Klaus Michael Miguel Paul Peter"
    " Philippe Pierre Richard Robert Stefan Steven Thomas Timothy William Wolfgang".split(),
    "woman": "Amanda Angela Anna Barbara Carmen Catherine Claire Deborah Elizabeth Emily Emma Jennifer Jessica Julia Karen Laura Linda Lisa Margaret Maria"
    " Mary Michelle Monika Nancy Patricia Petra Rebecca Sabine Sandra Sarah Susan Ursula".split(),
}
UNTITLED = rf"(?<![\p{{L}}\p{{N}}-])(?=\p{{Lu}}\p{{Ll}}+[ -]\p{{Lu}}\p{{Ll}})(?=(?:{'|'.join(n for names in COMMON.values() for n in names)})[ -]){NAME}"
# The looks at a single character come first: they spare the longer looks back at most places.
PERSON = {
    kind: rf"(?=\p{{Lu}})(?<= )(?:(?<=\b(?:{TITLES[kind]}) ){NAME}|(?<=\b(?:{CAPITALS[kind]}) ){NAME_IN_CAPITALS})" for kind in TITLES
}
TITLED = rf"\b(?:{'|'.join(TITLES.values())}) {NAME}|\b(?:{'|'.join(CAPITALS.values())}) {NAME_IN_CAPITALS}|{UNTITLED}"

KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)",
    "account": r"\b[A-Z]{2}\d{2}(?: ?(?=[A-Z]{0,3}\d)[A-Z0-9]{4}| ?[A-Z]{4}(?= ?\d{4})){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "phone": r"\+\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,3}(?!\d)|(?<![\d.(-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![.-]?\d)",
    "card": r"(?<!\d)\d{4}(?:[ -]?\d{4}){3}(?!\d)",
    "access": r"\bAKIA[0-9A-Z]{16}\b",
    "secret": r"(?<=[=:] {0,1}[\"']{0,1})(?<=\b(?i:password|token|secret|api_key) {0,1}[=:] {0,1}[\"']{0,1})(?:[A-Za-z0-9_-]{12,}|(?=[A-Za-z_-]*\d)[A-Za-z0-9_-]{6,})",
    **PERSON,
    "person": UNTITLED,
}
ANY = "|".join(f"(?:{p})" for p in KINDS.values())

# Given and family names for surrogates, by gender and script.
GIVEN = {
    ("man", "latin"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leo Martin Noah Oscar Paul".split(),
    ("woman", "latin"): "Anna Berta Clara Diana Emma Flora Greta Hanna Ida Julia Klara Laura Maria Nina Olga Paula".split(),
    ("man", "cyrillic"): "Алексей Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Семён Юрий".split(),
    ("woman", "cyrillic"): "Анна Вера Галина Дарья Елена Жанна Зоя Ирина Ксения Лариса Мария Нина Ольга Полина Софья Юлия".split(),
}
SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga go ha he ka ke la le ma me na ne pa pe ra re sa se ta te va ve wa we".split(),
    "cyrillic": "ба бе бо да де до фа фе га го ха хе ка ке ла ле ма ме на не па пе ра ре са се та те ва ве жа же".split(),
}

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def kind_of(entity: Column) -> Column:
    """Kind of a found entity that is no person."""
    kind = F.when(entity.contains("@"), "email")
    kind = kind.when(entity.rlike(r"^(?:\d{1,3}\.){3}\d{1,3}$"), "address").when(entity.rlike(r"^\+|^\(?\d{3}[) .-]+\d{3}[ .-]\d{4}$"), "phone")
    kind = kind.when(entity.rlike(r"^[A-Z]{2}\d{2}[A-Z0-9 ]{8,}$"), "account")
    return kind.when(entity.rlike(r"^\d{4}(?:[ -]?\d{4}){3}$"), "card").when(entity.rlike("^AKIA[0-9A-Z]{16}$"), "access").otherwise("secret")


def _in_title_case(name: Column) -> Column:
    hyphens = F.replace(F.initcap(F.replace(name, F.lit("-"), F.lit("- "))), F.lit("- "), F.lit("-"))
    return F.when(name == F.upper(name), hyphens).otherwise(name)


def title_kind(before: Column) -> Column:
    """Whether a title at the end of ``before`` is a woman's or a man's; null if there is none."""
    ends = lambda kind: before.rlike(rf"\b(?:{TITLES[kind]}|{CAPITALS[kind]}) $")
    return F.when(ends("woman"), "woman").when(ends("man"), "man")


def given_kind(name: Column) -> Column:
    """Whether the common given name at the start of ``name`` is a woman's or a man's."""
    given = F.regexp_extract(name, r"^\p{L}+", 0)
    return F.when(given.isin(COMMON["woman"]), "woman").when(given.isin(COMMON["man"]), "man")


def people(text: Column) -> Column:
    """``kind`` and ``name`` of each person that the text names with a title or a common given name, in text order."""

    def person(titled: Column) -> Column:
        name = F.substring_index(titled, " ", -2)
        kind = F.coalesce(title_kind(titled.substr(F.lit(1), F.length(titled) - F.length(name))), given_kind(name))
        return F.struct(kind.alias("kind"), _in_title_case(name).alias("name"))

    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TITLED), F.lit(0)), person))


def entity_pattern(people: Column) -> Column:
    """The pattern of all personal data in a text that names ``people``: their full names come before their parts."""
    names = F.transform(people, lambda p: p["name"])
    parts = F.flatten(F.transform(names, lambda n: F.split(n, " ")))
    mentions = F.concat(names, parts)
    mentions = F.array_join(F.array_distinct(F.concat(mentions, F.transform(mentions, F.upper))), "|")
    return F.when(F.size(people) > 0, F.concat(F.lit(ANY + r"|(?<![\p{L}\p{N}])(?:"), mentions, F.lit(r")(?![\p{L}\p{N}])"))).otherwise(ANY)


def person_of(entity: Column, before: Column, people: Column) -> Column:
    """The one of ``people`` whom a found entity names in full or in part; a title ``before`` it decides between namesakes."""
    name = _in_title_case(entity)
    same = F.filter(people, lambda p: (p["name"] == name) | F.array_contains(F.split(p["name"], " "), name))
    return F.coalesce(F.get(F.filter(same, lambda p: p["kind"] == title_kind(before)), F.lit(0)), F.get(same, F.lit(0)))


def as_mentioned(surrogate: Column, name: Column, mention: Column) -> Column:
    """The part of a person's surrogate that stands for ``mention``, in capitals where the mention is."""
    part = F.when(mention.contains(" "), surrogate)
    part = part.when(F.substring_index(name, " ", -1) == _in_title_case(mention), F.substring_index(surrogate, " ", -1))
    part = part.otherwise(F.substring_index(surrogate, " ", 1))
    return F.when(mention == F.upper(mention), F.upper(part)).otherwise(part)


def _pick(choices: list[str] | str, number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, choices)), (F.pmod(number, F.lit(len(choices))) + 1).cast("int"))


def _same_format(text: Column, seed: Column) -> Column:
    """Each digit and letter replaced by another of its class; other characters stay."""

    def other(c: Column, i: Column) -> Column:
        n = F.xxhash64(seed, i)
        new = F.when(c.rlike("[0-9]"), F.substring(F.lit(DIGITS), (F.pmod(n, F.lit(10)) + 1).cast("int"), F.lit(1)))
        new = new.when(c.rlike("[a-z]"), F.substring(F.lit(LOWER), (F.pmod(n, F.lit(26)) + 1).cast("int"), F.lit(1)))
        return new.when(c.rlike("[A-Z]"), F.substring(F.lit(UPPER), (F.pmod(n, F.lit(26)) + 1).cast("int"), F.lit(1))).otherwise(c)

    return F.array_join(F.transform(F.split(text, ""), other), "")


def _with_check_digit(number: Column) -> Column:
    """A card number of 16 digits, in any grouping, with its last digit made to fit the others."""
    digits = F.split(F.substring(F.regexp_replace(number, "[^0-9]", ""), 1, 15), "")
    double = lambda d, i: F.when(i % 2 == 1, d).when(d > 4, d * 2 - 9).otherwise(d * 2)
    total = F.aggregate(F.transform(digits, lambda d, i: double(d.cast("int"), i)), F.lit(0), lambda a, d: a + d)
    return F.concat(F.expr("substring(drawn, 1, length(drawn) - 1)"), F.pmod(-total, F.lit(10)).cast("string"))


def _with_check_number(account: Column) -> Column:
    """A bank account number with the two digits after its country made to fit the others."""
    bare = F.replace(account, F.lit(" "), F.lit(""))
    characters = F.split(F.concat(F.substring(bare, 5, 40), F.substring(bare, 1, 2), F.lit("00")), "")

    def add(rest: Column, c: Column) -> Column:
        return F.when(c == "", rest).when(c.rlike("[0-9]"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97)

    check = F.lpad((98 - F.aggregate(characters, F.lit(0), add)).cast("string"), 2, "0")
    return F.concat(F.substring(account, 1, 2), check, F.substring(account, 5, 60))


def draw_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Add ``surrogate`` to ``(kind, entity, attempt)``; another attempt gives another surrogate."""
    seed = F.sha2(F.concat_ws("|", F.lit(key), "kind", "entity", "attempt"), 256)
    script = F.when(F.col("entity").rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    family = {s: F.initcap(F.concat(*[_pick(SYLLABLES[s], F.xxhash64("seed", F.lit(i))) for i in range(4)])) for s in SYLLABLES}
    name = F.lit(None).cast("string")
    for (gender, written), names in GIVEN.items():
        full = F.concat_ws(" ", _pick(names, F.xxhash64("seed")), family[written])
        name = F.when((F.col("kind") == gender) & (F.col("script") == written), full).otherwise(name)
    octets = F.concat_ws(".", *[(F.pmod(F.xxhash64("seed", F.lit(i)), F.lit(254)) + 1).cast("string") for i in range(4)])
    drawn = F.when(F.col("kind") == "address", octets).when(F.col("kind").isin("man", "woman"), name)
    drawn = drawn.otherwise(F.concat("head", _same_format(F.expr("substring(entity, length(head) + 1, length(entity) - length(head) - length(tail))"), F.col("seed")), "tail"))
    head = F.regexp_extract("entity", r"^(?:AKIA|\+\d{1,3}(?=[ (-])|)", 0)
    head = F.when(F.col("kind") == "account", F.substring("entity", 1, 2)).otherwise(head)
    tail = F.when(F.col("kind") == "email", F.regexp_extract("entity", r"\.[A-Za-z0-9-]+$", 0)).otherwise("")
    checked = F.when(F.col("kind") == "card", _with_check_digit(F.col("drawn"))).when(F.col("kind") == "account", _with_check_number(F.col("drawn")))
    return (
        entities.withColumn("seed", seed)
        .withColumn("script", script)
        .withColumn("head", head)
        .withColumn("tail", tail)
        .withColumn("drawn", drawn)
        .withColumn("surrogate", checked.otherwise(F.col("drawn")))
        .select("kind", "entity", "attempt", "surrogate")
    )


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``(kind, entity, surrogate)``: surrogates that no other entity has and that are no entity themselves."""
    names = entities.select(F.col("entity").alias("taken")).distinct()
    now = stored(draw_surrogates(entities.withColumn("attempt", F.lit(0)), key), "surrogates")
    while True:
        keeps = now.groupBy(F.col("surrogate").alias("met")).agg(F.min(F.struct("entity", "kind")).alias("keeps"), F.count(F.lit(1)).alias("n"))
        keeps = keeps.join(names, F.col("met") == F.col("taken"), "left").where("n > 1 or taken is not null")
        again = keeps.select("met", F.when(F.col("taken").isNull(), F.col("keeps")).alias("keeps"))
        clash = now.join(again, F.col("surrogate") == F.col("met"), "left").withColumn(
            "redo", F.col("met").isNotNull() & ~F.coalesce(F.struct("entity", "kind") == F.col("keeps"), F.lit(False))
        )
        if clash.where("redo").isEmpty():
            return now.select("kind", "entity", "surrogate")
        redrawn = clash.select("kind", "entity", (F.col("attempt") + F.col("redo").cast("int")).alias("attempt"))
        now = stored(draw_surrogates(redrawn, key), "surrogates")


def _row_mark(key: str, text: str) -> Column:
    """128 bits that stand for a key and text in joins."""
    return F.struct(*[F.xxhash64(F.lit(i), key, text).alias(f"half_{i}") for i in range(2)])


def replace_personal_data(docs: DataFrame, secret: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text with its personal data replaced.

    Returns ``row`` (the whole input row), ``clean`` (the new text) and
    ``replaced``: kind and surrogate of each entity in text order. Who has
    ``secret`` can draw the same surrogates again. Null texts stay null, texts without
    personal data stay as they are, rows that share a key and text share their result, and an empty table gives no
    rows.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    found = docs.where(F.col(text).rlike(ANY)).select(_row_mark(key, text).alias("of"), F.col(text).alias("text"), people(F.col(text)).alias("people"))
    found = found.dropDuplicates(["of"]).withColumn("pattern", entity_pattern(F.col("people")))
    found = found.select(
        "of", "people", F.split("text", F.col("pattern")).alias("gaps"), F.posexplode(F.regexp_extract_all("text", F.col("pattern"), F.lit(0))).alias("at", "mention")
    ).withColumn("person", person_of(F.col("mention"), F.get("gaps", F.col("at")), F.col("people")))
    entity = F.coalesce("person.name", "mention").alias("entity")
    found = stored(found.select("of", "people", "at", "mention", entity, F.coalesce("person.kind", kind_of(F.col("mention"))).alias("kind")), "entities")
    surrogates = distinct_surrogates(found.select("kind", "entity").distinct(), secret)
    shown = F.when(F.col("kind").isin(*TITLES), as_mentioned(F.col("surrogate"), F.col("entity"), F.col("mention"))).otherwise(F.col("surrogate"))
    replaced = found.join(surrogates, ["kind", "entity"]).groupBy("of").agg(
        F.first("people").alias("people"), F.array_sort(F.collect_list(F.struct("at", "kind", shown.alias("surrogate")))).alias("replaced")
    )
    joined = rows.withColumn("id", _row_mark("key", "text")).join(replaced, F.col("id") == F.col("of"), "left")
    gaps = F.split("text", entity_pattern(F.col("people")))
    pieces = F.zip_with(gaps, "replaced", lambda gap, r: F.concat(gap, F.coalesce(r["surrogate"], F.lit(""))))
    none = F.array().cast("array<struct<at:int,kind:string,surrogate:string>>")
    return joined.select(
        "row",
        F.when(F.col("replaced").isNull(), F.col("text")).otherwise(F.array_join(pieces, "")).alias("clean"),
        F.transform(F.coalesce("replaced", none), lambda r: F.struct(r["kind"].alias("kind"), r["surrogate"].alias("surrogate"))).alias("replaced"),
    )
