"""Private data: people, addresses and secrets in texts, replaced by keyed surrogates of the same kind and form.

Everything runs as column expressions. A surrogate depends only on the key and on what it replaces, so equal
entities get equal surrogates in all documents. Different entities that would share one are told apart by drawing
again for all but one of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.operators.groups import stored
from weft.sources.files import read_table

# Titles that announce a name and its gender, in English, German, French, Spanish and Russian.
MALE_TITLES = ("Mr", "Sir", "Herr", "Monsieur", "Señor", "Sr", "Господин", "г-н")
FEMALE_TITLES = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "г-жа")

_NAME = r"\p{Lu}[\p{Ll}\p{M}]+(?:[-'’]\p{Lu}[\p{Ll}\p{M}]+)?"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# Beginnings that mark a key, however short the rest is; surrogates keep them.
_KEY_PREFIX = r"(?:A[KS]IA|AIza|gh[opsur]_|github_pat_|glpat-|xox[abeprs]-|[rs]k_(?:live|test)_|sk-(?:ant|proj)-)"
# Numbers may follow a dot after a letter, as in "No.", but don't begin inside decimals, versions or file names.
_APART = r"(?<![_%+-])(?<![^\p{L}]\.)"
# National phone numbers: area code in brackets (no year), North American groups, leading zero with a longer area code
# and 9 to 12 digits in all, and pairs of digits.
_LOCAL_PHONES = (
    r"(?:1[ .-]?)?\((?!(?:19|20)\d\d\))\d{2,5}\)[ .-]?(?=\d(?:[ .-]?\d){5,8}(?![ .-]?\d))\d{2,9}(?:[ .-]\d{2,5}){0,3}",
    r"(?:1[ .-])?[2-9]\d\d[ .-][2-9]\d\d[ .-]\d{4}",
    r"(?=\d(?:[ /-]?\d){8,11}(?![ /-]?\d))0[1-9]\d{1,3}[ /-]\d{2,8}(?:[ -]\d{2,4}){0,3}",
    r"0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})",
)
# What each kind looks like. Longer or stricter forms come first, as the first that fits wins.
FORMS = {
    "email": r"(?<![._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "name": rf"(?:{'|'.join(MALE_TITLES + FEMALE_TITLES)})\.? {_NAME}(?: {_NAME}){{0,2}}",
    "secret": rf"(?:{_KEY_PREFIX}[A-Za-z0-9_-]{{16,}}+|(?=[A-Za-z]*\d)(?=\d*[A-Za-z])[A-Za-z0-9]{{32,}}+)(?![\p{{L}}\p{{N}}])",
    "iban": _APART + r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "ip": rf"{_APART}{_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "phone": r"(?<!\+)\+(?=\d(?:[ .()-]{0,3}\d){6})\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)",
    "ssn": _APART + r"\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": _APART + r"\d(?:[ -]?\d){12,18}(?!\d)",
    "local phone": rf"{_APART}(?:{'|'.join(_LOCAL_PHONES)})(?![\p{{L}}\p{{N}}]|[.-]\d)",
}
# Draws for an entity before its form counts as crowded.
ATTEMPTS = 8
_ANY = r"(?<![\p{L}\p{N}])(?:" + "|".join(FORMS.values()) + ")"

_LETTERS = {
    "[a-z]": "abcdefghijklmnopqrstuvwxyz",
    "[A-Z]": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    r"[\p{IsCyrillic}&&\p{Ll}]": "абвгдежзиклмнопрстуфхцчшэюя",
    r"[\p{IsCyrillic}&&\p{Lu}]": "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ",
    r"[\p{IsGreek}&&\p{Ll}]": "αβγδεζηθικλμνξοπρστυφχψω",
    r"[\p{IsGreek}&&\p{Lu}]": "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
    r"\p{Lu}": "ÀÁÂÄÇÈÉÊËÍÎÑÓÔÖÚÛÜ",
    r"\p{L}": "àáâäçèéêëíîñóôöúûü",
}
# Syllables of made-up names and their endings by gender; a surname has no gender.
_SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga go ka ke la le li lo ma me mi mo na ne ni no ra re ri ro sa se ta te".split(),
    "cyrillic": "ба бе бо да де до фа фе га го ка ке ла ле ли ло ма ме ми мо на не ни но ра ре ри ро са се та те".split(),
}
_ENDINGS = {
    "latin": {"male": "rn ld ns rt".split(), "female": "na lia ra sa".split(), "surname": "ll nd rk st".split()},
    "cyrillic": {"male": "рн лд нс рт".split(), "female": "на лия ра са".split(), "surname": "лл нд рк ст".split()},
}


def _pick(values: list[str], number: Column) -> Column:
    return F.get(F.array(*map(F.lit, values)), (number % len(values)).cast("int"))


def _draw(digest: Column, i: Column | int) -> Column:
    """The ``i``-th number from 0 to 65,535 of a digest of 128 hex digits; they repeat after 31."""
    return F.conv(F.substring(digest, (F.lit(i) % 31) * 4 + 1, F.lit(4)), 16, 10).cast("int")


def _same_form(value: Column, digest: Column, keep: Column | int = 0) -> Column:
    """``value`` with each digit and letter after the first ``keep`` characters replaced by one of its own sort."""

    def other(char: Column, i: Column) -> Column:
        number = _draw(digest, i)
        drawn = F.when(char.rlike(r"^\d$"), (number % 10).cast("string"))
        for sort, letters in _LETTERS.items():
            drawn = drawn.when(char.rlike(f"^{sort}$"), F.substring(F.lit(letters), number % len(letters) + 1, F.lit(1)))
        return F.when(i < keep, char).otherwise(drawn.otherwise(char))

    return F.array_join(F.transform(F.split(value, ""), other), "")


def _luhn(value: Column) -> Column:
    """The Luhn sum, modulo 10, of the digits in a card number; 0 if it is valid."""
    digits = F.reverse(F.split(F.regexp_replace(value, r"\D", ""), ""))

    def weight(digit: Column, i: Column) -> Column:
        twice = digit.cast("int") * (i % 2 + 1)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.transform(digits, weight), F.lit(0), lambda a, b: a + b) % 10


def _card(value: Column, digest: Column) -> Column:
    """Another number of the same form, which passes the Luhn check if the original does."""
    drawn = _same_form(value, digest)
    start, last = F.substring(drawn, F.lit(1), F.length(drawn) - 1), F.substring(drawn, -1, 1).cast("int")
    valid = F.concat(start, F.pmod(last - _luhn(drawn), F.lit(10)).cast("string"))
    return F.when(_luhn(value) == 0, valid).otherwise(drawn)


def _made_up_name(kind: Column, value: Column, digest: Column, attempt: Column) -> Column:
    """A name in the script of the original with the ending of its gender, longer after each attempt."""

    def named(script: str) -> Column:
        syllables = F.transform(F.sequence(F.lit(1), attempt + 3), lambda i: _pick(_SYLLABLES[script], _draw(digest, i)))
        ending = reduce(
            lambda rest, gender: F.when(kind == gender, _pick(_ENDINGS[script][gender], _draw(digest, 0))).otherwise(rest),
            ("male", "female"),
            _pick(_ENDINGS[script]["surname"], _draw(digest, 0)),
        )
        return F.initcap(F.concat(F.array_join(syllables, ""), ending))

    return F.when(value.rlike(r"\p{IsCyrillic}"), named("cyrillic")).otherwise(named("latin"))


def _secret(value: Column, digest: Column) -> Column:
    """Another key of the same length and prefix; one of hexadecimal digits stays hexadecimal, in the same case."""
    drawn = F.substring(F.repeat(digest, (F.length(value) / 128).cast("int") + 1), F.lit(1), F.length(value))
    lower, upper = value.rlike("^[0-9a-f]+$"), value.rlike("^[0-9A-F]+$")
    prefix = F.length(F.regexp_extract(value, f"^{_KEY_PREFIX}", 0))
    return F.when(lower, drawn).when(upper, F.upper(drawn)).otherwise(_same_form(value, digest, prefix))


def surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """What stands for an entity: another of its kind, drawn by a keyed digest.

    Phones keep their country code or leading zero, cards stay valid, hexadecimal keys stay hexadecimal, and mail goes to hosts below
    the reserved domain ``example``.
    """
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, value, attempt.cast("string")), 512)
    octets = F.transform(F.split(value, r"\."), lambda _, i: (_draw(digest, i) % 254 + 1).cast("string"))
    # Mail addresses grow after the first attempts, so short ones never run out.
    longer = F.substring(digest, F.lit(1), F.greatest(attempt - 2, F.lit(0)) * 2)
    mail = F.concat(longer, _same_form(F.regexp_replace(value, r"\.[^.@]*$", ""), digest), F.lit(".example"))
    country = F.length(F.regexp_extract(value, r"^(?:\+\d{1,3}|\(?0)", 0))
    return (
        F.when(kind == "email", mail)
        .when(kind == "ip", F.array_join(octets, "."))
        .when(kind.isin("phone", "local phone"), _same_form(value, digest, country))
        .when(kind == "card", _card(value, digest))
        .when(kind == "secret", _secret(value, digest))
        .when(kind.isin("male", "female", "surname"), _made_up_name(kind, value, digest, attempt))
        .otherwise(_same_form(value, digest))
    )


def _entity(found: Column) -> Column:
    """A match as its title, if it is a name, and its parts: the words of a name, else the whole match."""
    kind = reduce(lambda rest, k: F.when(found.rlike(f"^(?:{FORMS[k]})$"), k).otherwise(rest), reversed(FORMS), F.lit("secret"))
    title = F.when(kind == "name", F.regexp_extract(found, r"^\S+ ", 0)).otherwise("")
    gender = F.when(F.regexp_replace(title, r"\.? $", "").isin(*FEMALE_TITLES), "female").otherwise("male")
    words = F.split(F.substring(found, F.length(title) + 1, F.length(found)), " ")
    name = F.transform(
        words,
        lambda word, i: F.struct(F.when(i == F.size(words) - 1, "surname").otherwise(gender).alias("kind"), word.alias("value")),
    )
    whole = F.array(F.struct(kind.alias("kind"), found.alias("value")))
    return F.struct(title.alias("title"), F.when(kind == "name", name).otherwise(whole).alias("parts"))


def entities(text: Column) -> Column:
    """All private entities of a text, in order."""
    return F.transform(F.regexp_extract_all(text, F.lit(_ANY), 0), _entity)


def _form(kind: Column, value: Column) -> Column:
    """What an entity shares with all values that may stand for it: kind, kept beginning, layout and check digit."""
    phone = F.regexp_extract(value, r"^(?:\+\d{1,3}|\(?0)", 0)
    kept = F.when(kind.isin("phone", "local phone"), phone).when(kind == "secret", F.regexp_extract(value, f"^{_KEY_PREFIX}", 0))
    kept = kept.otherwise("")
    layout = F.substring(value, F.length(kept) + 1, F.length(value))
    for sort, one in ((r"\d", "0"), (r"\p{Ll}", "a"), (r"\p{Lu}", "A")):
        layout = F.regexp_replace(layout, sort, one)
    layout = F.when(kind.isin("ip", "email", "male", "female", "surname"), "").otherwise(layout)
    return F.concat_ws("|", kind, kept, layout, F.when(kind == "card", _luhn(value) == 0).cast("string"))


def redrawn(found: DataFrame, key: str, attempts: int = ATTEMPTS) -> DataFrame:
    """Entities ``(kind, value)`` whose first surrogate is taken, with the ``surrogate`` that is theirs alone.

    A surrogate is taken if another entity has it or if it is itself an entity of the corpus; its entity then draws
    again. A form with few values, such as numbers that differ in two digits, can run out of free ones. If one of its
    entities finds none in ``attempts`` draws, all entities of that form exchange their values in a ring, in keyed order:
    each still gets one of its own, and never the original.
    """
    real = found.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real"))
    drawn = found.withColumn("attempt", F.lit(0))
    for last in range(attempts):
        drawn = drawn.withColumn("surrogate", surrogate(F.col("kind"), F.col("value"), F.col("attempt"), key))
        drawn = stored(drawn.select("kind", "value", "attempt", "surrogate"), "surrogates")
        same = Window.partitionBy("kind", "surrogate").orderBy("attempt", "value")
        ranked = drawn.withColumn("rank", F.row_number().over(same)).join(real, ["kind", "surrogate"], "left")
        taken = (F.col("rank") > 1) | F.col("real").isNotNull()
        if ranked.where(taken).isEmpty():
            return drawn.where("attempt > 0").select("kind", "value", "surrogate")
        if last < attempts - 1:
            drawn = ranked.select("kind", "value", (F.col("attempt") + taken.cast("int")).alias("attempt"))
    formed = drawn.withColumn("form", _form(F.col("kind"), F.col("value")))
    crowded = ranked.where(taken).select(_form(F.col("kind"), F.col("value")).alias("form")).distinct()
    everyone = Window.partitionBy("form").orderBy(F.sha2(F.concat(F.lit(key), "value"), 256), "value")
    ring = formed.join(crowded, "form").withColumn("surrogate", F.coalesce(F.lead("value").over(everyone), F.first("value").over(everyone)))
    free = formed.join(crowded, "form", "left_anti").where("attempt > 0")
    return free.select("kind", "value", "surrogate").unionByName(ring.select("kind", "value", "surrogate"))


def _woven(rest: Column, between: Column) -> Column:
    """One text of the pieces in ``rest`` with those of ``between``, one fewer, in their gaps."""
    return F.array_join(F.zip_with(rest, between, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def _names(found: Column) -> Column:
    """The different names among the entities of a text, each with its surrogate."""
    parts = F.flatten(F.transform(found, lambda e: e["parts"]))
    return F.array_distinct(F.filter(parts, lambda p: p["kind"].isin("male", "female", "surname")))


def _mentions(texts: Column, names: Column) -> Column:
    """Each text as ``names``, all words in it that are one of the names, and ``rest``, the pieces around them."""
    # In descending order a longer name comes before one that it begins with.
    either = F.array_join(F.sort_array(F.transform(names, lambda n: n["value"]), False), "|")
    word = F.concat(F.lit(r"(?<![\p{L}\p{M}\p{N}])(?:"), either, F.lit(r")(?![\p{L}\p{M}\p{N}])"))
    return F.transform(
        texts, lambda t: F.struct(F.split(t, word, -1).alias("rest"), F.regexp_extract_all(t, word, F.lit(0)).alias("names"))
    )


def replace_private(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id``, ``text`` with surrogates for all private data, and ``replaced``, their number.

    Detected are mail and IP addresses, phone, card, bank account and social security numbers, keys with a known prefix
    or of 32 or more letters and digits, and names after a title. A phone number without a country code needs brackets
    or gaps, as unbroken digits may be any number. Each word of such a name is also replaced wherever else the same text has it, so
    that all mentions of a person agree. Texts without any, null and empty ones stay as they are. Repeated rows
    and ids, null ones too, are treated alike. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    parts = docs.select("doc_id", F.explode(entities(F.col("text"))).alias("e")).select("doc_id", F.explode("e.parts").alias("p"))
    parts = stored(parts.select("doc_id", "p.*").distinct(), "entities")
    moved = stored(redrawn(parts.select("kind", "value").distinct(), key), "moved")

    if moved.isEmpty():
        docs = docs.withColumn("others", F.lit(None).cast("map<string, string>"))
    else:
        others = parts.join(moved, ["kind", "value"]).groupBy(F.col("doc_id").alias("id"))
        entry = F.struct(F.concat_ws("|", "kind", "value"), "surrogate")
        # Few entities are drawn again. Once this table is written its size is known, and Spark only broadcasts it,
        # instead of moving all texts, if it is below the session's threshold.
        others = stored(others.agg(F.map_from_entries(F.collect_list(entry)).alias("others")), "other-surrogates")
        docs = docs.join(others, F.col("doc_id").eqNullSafe(F.col("id")), "left").drop("id")

    def stand_in(part: Column) -> Column:
        other = F.try_element_at("others", F.concat_ws("|", part["kind"], part["value"]))
        drawn = F.coalesce(other, surrogate(part["kind"], part["value"], F.lit(0), key))
        return F.struct(part["kind"].alias("kind"), part["value"].alias("value"), drawn.alias("drawn"))

    found = F.transform(
        entities(F.col("text")), lambda e: F.struct(e["title"].alias("title"), F.transform(e["parts"], stand_in).alias("parts"))
    )
    docs = docs.withColumn("found", F.when(F.col("text").rlike(_ANY), found))
    between = F.when(F.col("found").isNotNull(), F.split("text", _ANY, -1))
    docs = docs.withColumn("names", _names(F.col("found"))).withColumn("between", between)
    docs = docs.withColumn("mentions", F.when(F.size("names") > 0, _mentions(F.col("between"), F.col("names"))))

    def named(mention: Column) -> Column:
        drawn = F.transform(mention["names"], lambda m: F.get(F.filter("names", lambda n: n["value"] == m), 0)["drawn"])
        return _woven(mention["rest"], drawn)

    between = F.when(F.col("mentions").isNull(), F.col("between")).otherwise(F.transform("mentions", named))
    whole = F.transform("found", lambda e: F.concat(e["title"], F.array_join(F.transform(e["parts"], lambda p: p["drawn"]), " ")))
    later = F.aggregate("mentions", F.lit(0), lambda n, m: n + F.size(m["names"]))
    return docs.select(
        "doc_id",
        F.when(F.col("found").isNull(), F.col("text")).otherwise(_woven(between, whole)).alias("text"),
        (F.coalesce(F.size("found"), F.lit(0)) + F.coalesce(later, F.lit(0))).cast("long").alias("replaced"),
    )


def document_surrogates(spark: SparkSession, sf_dir: str, key: str = "corpus") -> DataFrame:
    """All documents with their private data replaced."""
    return replace_private(read_table(spark, sf_dir, "documents"), key)
