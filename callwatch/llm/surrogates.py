"""Replace private data by surrogates of the same kind and format, in Spark expressions only.

E-mail addresses, phone numbers, IP addresses, long account numbers and names after a title
are found in whole texts. What a value stands for gets one surrogate, drawn by a keyed hash: a
surname, the digits of a number, an address in lower case. So the same person or number reads
the same everywhere, and each value keeps its own way of writing. Digits stay digits, letters stay letters
of their case and script, and a given name keeps the gender of its title. Surrogates that
two of them share, or that are real themselves, are drawn again until none are left.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callwatch.llm.columns import read_documents, text_key

TITLES_MALE = ("Mr", "Herr", "Monsieur", "Señor", "Господин")
TITLES_FEMALE = ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Госпожа")
GIVEN_NAMES = {
    ("latin", "male"): ("Adam", "Bruno", "David", "Erik", "Felix", "Hugo", "Leon", "Martin", "Oscar", "Paul"),
    ("latin", "female"): ("Alice", "Clara", "Diana", "Emma", "Julia", "Laura", "Maria", "Nora", "Olivia", "Sofia"),
    ("cyrillic", "male"): ("Антон", "Борис", "Иван", "Олег", "Павел"),
    ("cyrillic", "female"): ("Анна", "Вера", "Елена", "Мария", "Ольга"),
}
ALPHABETS = (
    "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "абвгдежзиклмнопрстуфхцчшэюя", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ",
    "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
)
#: The repeated group is possessive, which Java matches without recursion however long the text is.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
#: With a country code; with an area code in brackets; three, three and four digits; with a leading 0.
PHONE = (r"(?<![0-9A-Za-z])\+[0-9]{1,3}[ .-]?\(?[0-9]{1,4}\)?(?:[ .-]?[0-9]{2,4}){2,5}(?![0-9])"
         r"|(?<![0-9A-Za-z+])(?<![0-9][ .-])(?:(?:1[ .-]?)?\([0-9]{2,5}\)[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}"
         r"|(?:1[ .-])?[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}|0[0-9](?:[ .-][0-9]{2}){4}"
         r"|0[0-9]{2,4}[ -][0-9]{3,4}[ -][0-9]{3,4}|0[0-9]{2,4}[ /-][0-9]{6,8})(?![0-9A-Za-z]|[ .-][0-9])")
ACCOUNT = r"(?<![0-9A-Za-z])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9A-Za-z])"
NAME = r"\b(?:" + "|".join(TITLES_MALE + TITLES_FEMALE) + r")\.? \p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?"
KINDS = {"email": EMAIL, "ip": ADDRESS, "phone": PHONE, "account": ACCOUNT, "name": NAME}
PRIVATE = "|".join(f"(?:{p})" for p in KINDS.values())
#: After each four draws without success a surrogate may be longer, so every shape has enough of them.
DRAWS_PER_LENGTH = 4
MAX_DRAWS = 60


def _byte(draw: Column, at: Column) -> Column:
    """One of the 32 bytes of a hexadecimal digest, in turn."""
    return F.conv(F.substring(draw, F.pmod(at, F.lit(32)) * 2 + 1, F.lit(2)), 16, 10).cast("int")


def _same_format(value: Column, draw: Column) -> Column:
    """Every digit and letter replaced by one of its kind; everything else stays."""
    def replace(char: Column, at: Column) -> Column:
        byte = _byte(draw, at)
        out = F.when(char.between("0", "9"), F.when(at == 0, byte % 9 + 1).otherwise(byte % 10).cast("string"))
        for letters in ALPHABETS:
            out = out.when(F.contains(F.lit(letters), char), F.substring(F.lit(letters), byte % len(letters) + 1, F.lit(1)))
        return out.otherwise(F.when(char.rlike(r"\p{L}"), F.lit("x")).otherwise(char))

    return F.array_join(F.transform(F.split(value, ""), replace), "")


def _name_parts(value: Column) -> tuple[Column, Column, Column]:
    """Title with its space, given name or null, and surname."""
    title = F.regexp_extract(value, r"^\S+ ", 0)
    words = F.split(F.substring(value, F.char_length(title) + 1, F.char_length(value)), " ")
    return title, F.when(F.size(words) > 1, F.get(words, F.lit(0))), F.element_at(words, -1)


def _is_female(title: Column) -> Column:
    return F.regexp_replace(title, r"[. ]", "").isin(*TITLES_FEMALE)


def entity(value: Column, kind: Column) -> Column:
    """What a value stands for, however it is written."""
    return (F.when(kind == "email", F.lower(value)).when(kind == "name", _name_parts(value)[2])
            .when(kind.isin("phone", "account"), F.regexp_replace(value, "[^0-9]", "")).otherwise(value))


def surrogate(real: Column, kind: Column, key: str, attempt: Column) -> Column:
    """The ``attempt``-th surrogate of an entity under ``key``."""
    draw = F.sha2(F.concat_ws("\x1f", F.lit(key), attempt.cast("string"), real), 256)
    more = F.floor(attempt / DRAWS_PER_LENGTH).cast("int")
    network = F.when(more == 0, F.lit(10)).otherwise(F.lit(240) + _byte(draw, F.lit(4)) % 16)
    address = F.concat_ws(".", network, *[(_byte(draw, F.lit(k)) % 254 + 1).cast("string") for k in range(3)])
    local = _same_format(F.split_part(real, F.lit("@"), F.lit(1)), draw)
    domain = F.translate(F.substring(draw, F.lit(57), more + 4), "0123456789", "ghijklmnop")
    letter = F.when(real.rlike(r"\p{IsCyrillic}$"), "а").when(real.rlike(r"\p{IsGreek}$"), "α").otherwise("a")
    name = _same_format(F.concat(real, F.repeat(letter, more)), draw)
    return (F.when(kind == "email", F.concat(local, F.lit("@"), domain, F.lit(".example.com")))
            .when(kind == "ip", address).when(kind == "name", name).otherwise(_same_format(real, draw)))


def _given_name(person: Column, surname: Column, female: Column) -> Column:
    """Given name of the ``person``-th bearer of a surname; after the single names come double ones."""
    cyrillic = surname.rlike(r"\p{IsCyrillic}$")
    given = F.lit(None).cast("string")
    for (script, gender), names in GIVEN_NAMES.items():
        fits = (cyrillic == F.lit(script == "cyrillic")) & (female == F.lit(gender == "female"))
        digits = F.split(F.conv(person.cast("string"), 10, len(names)), "")
        choice, size = F.array(*map(F.lit, names)), F.lit(len(names))
        own = F.transform(digits, lambda d: F.get(choice, F.pmod(d.cast("int") + F.crc32(surname), size).cast("int")))
        given = F.when(fits, F.array_join(own, "-")).otherwise(given)
    return given


def _written_like(value: Column, kind: Column, drawn: Column, person: Column) -> Column:
    """The surrogate ``drawn`` for the entity of ``value``, in the format of ``value``."""
    def digit(char: Column, at: Column) -> Column:
        before = F.char_length(F.regexp_replace(F.substring(value, F.lit(1), at), "[^0-9]", ""))
        return F.when(char.between("0", "9"), F.substring(drawn, before + 1, F.lit(1))).otherwise(char)

    def letter(char: Column, at: Column) -> Column:
        own = F.substring(value, at + 1, F.lit(1))
        return F.when((at < F.instr(value, "@")) & own.between("A", "Z"), F.upper(char)).otherwise(char)

    title, given, _ = _name_parts(value)
    name = F.concat(title, F.when(given.isNotNull(), F.concat(_given_name(person, drawn, _is_female(title)), F.lit(" "))).otherwise(""), drawn)
    return (F.when(kind == "name", name).when(kind == "email", F.array_join(F.transform(F.split(drawn, ""), letter), ""))
            .when(kind == "ip", drawn).otherwise(F.array_join(F.transform(F.split(value, ""), digit), "")))


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``value, kind, surrogate`` of every ``value, kind``; values of one entity share its surrogate."""
    title, given, _ = _name_parts(F.col("value"))
    bearers = Window.partitionBy("entity", "female").orderBy(F.xxhash64("given"), "given")
    group = F.when(F.col("kind").isin("phone", "account"), "number").otherwise(F.col("kind"))
    known = values.withColumn("entity", entity(F.col("value"), F.col("kind"))).withColumn("group", group)
    names = (known.where("kind = 'name'").withColumn("given", given).withColumn("female", _is_female(title))
             .withColumn("person", F.dense_rank().over(bearers) - 1).drop("given", "female"))
    known = names.unionByName(known.where("kind <> 'name'").withColumn("person", F.lit(0)))
    drawn = _distinct_surrogates(known.select(F.col("entity").alias("value"), F.col("group").alias("kind")).distinct(), key)
    drawn = drawn.select(F.col("value").alias("entity"), F.col("kind").alias("group"), F.col("surrogate").alias("drawn"))
    return known.join(drawn, ["entity", "group"]).select(
        "value", "kind", _written_like(F.col("value"), F.col("kind"), F.col("drawn"), F.col("person")).alias("surrogate"))


def _distinct_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``value, kind, surrogate`` with distinct surrogates that are no values themselves.

    Of several values that draw the same surrogate the first in order keeps it and the others
    draw again, as does every value whose surrogate is a real value.
    """
    real = values.select(F.col("value").alias("surrogate"), F.lit(True).alias("real")).checkpoint()
    drawn = values.withColumn("attempt", F.lit(0))
    for _ in range(MAX_DRAWS):
        drawn = drawn.withColumn("surrogate", surrogate(F.col("value"), F.col("kind"), key, F.col("attempt"))).checkpoint()
        owner = drawn.groupBy("surrogate").agg(F.min(F.struct("attempt", "value")).alias("owner"))
        checked = (drawn.join(owner, "surrogate").join(real, "surrogate", "left")
                   .withColumn("again", F.col("real").isNotNull() | (F.col("owner.value") != F.col("value"))))
        if checked.where("again").isEmpty():
            return drawn.select("value", "kind", "surrogate")
        drawn = checked.select("value", "kind", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))
    raise RuntimeError(f"values without a surrogate of their own after {MAX_DRAWS} draws")


def replace_private_data(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with private values in ``text`` replaced, and ``n_replaced`` added.

    Null and empty texts stay as they are with 0 replacements; repeated rows are treated alike.
    """
    text = F.col("text")
    kept = [c for c in documents.columns if c != "n_replaced"]
    own = documents.select(*kept, text_key(text).alias("_key"))
    found = own.where(text.rlike(PRIVATE)).select("_key", F.explode(F.array_distinct(
        F.regexp_extract_all("text", F.lit(PRIVATE), F.lit(0)))).alias("value")).distinct().checkpoint()
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(KINDS.items()):
        kind = F.when(F.col("value").rlike(f"^(?:{pattern})$"), F.lit(name)).otherwise(kind)
    values = found.select("value").distinct().withColumn("kind", F.coalesce(kind, F.lit("account")))
    mapping = assign_surrogates(values, key)
    per_text = found.join(mapping, "value").groupBy("_key").agg(
        F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("_map"))

    joined = own.join(per_text, "_key", "left")
    values_here = F.regexp_extract_all("text", F.lit(PRIVATE), F.lit(0))
    pieces = F.zip_with(F.split("text", PRIVATE, -1), values_here, lambda gap, value: F.concat(
        gap, F.coalesce(F.element_at("_map", value), F.lit(""))))
    changed = F.when(F.col("_map").isNull(), text).otherwise(F.array_join(pieces, ""))
    count = F.when(F.col("_map").isNull(), F.lit(0)).otherwise(F.size(values_here)).cast("long")
    return joined.select(*[changed.alias("text") if c == "text" else F.col(c) for c in kept], count.alias("n_replaced"))


def documents_with_surrogates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document with its private data replaced by surrogates.

    The key is the session's ``callwatch.surrogates.key``. Without one a random key is drawn for
    the run: surrogates then can't be traced by trying values, and differ from run to run.
    """
    key = spark.conf.get("callwatch.surrogates.key", None) or secrets.token_hex(16)
    return replace_private_data(read_documents(spark, table_dir).select("doc_id", "text"), key)
