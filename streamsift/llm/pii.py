"""Personal data replaced by surrogates.

Detected entities are e-mail addresses, international and grouped national
phone numbers, IPv4 and IPv6 addresses, card numbers, IBANs, secrets that
follow a word such as ``token =``, and names of people that a title or a
common given name marks, with up to three words after it.  Not detected are
people without such a mark, phone numbers written as one run of digits without
a plus sign, postal addresses, dates of birth and identity numbers.  Each
entity gets a replacement derived from a secret key:

* It has the type and the format of the original: punctuation, country code,
  top-level domain, title, capitals and script stay, and a given name is
  replaced by one of the same gender.
* Coreference holds: an entity gets the same surrogate everywhere, however
  it is written (``+1 (017) 555-7713`` or ``+10175557713``), and a surname
  gets one wherever it stands in a name.
* Distinctness holds: surrogates that fall together, or on an entity that
  the corpus holds, are drawn again.

Everything is built from SQL functions.  Texts without entities, null and
empty texts stay as they are.  Rows and columns are neither lost nor added
but for the number of entities.
"""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamsift.session import saved
from streamsift.sources.tables import read_table

KEY_SETTING = "spark.streamsift.surrogateKey"
# Common given names by gender and script; a name is only replaced by another of its own list.
GIVEN_NAMES = [
    "James John Robert Michael William David Thomas Peter Paul Daniel Hans Klaus Pierre Jacques Carlos Miguel".split(),
    "Mary Patricia Linda Elizabeth Susan Sarah Karen Anna Emma Julia Ursula Heike Sophie Claire Carmen Lucia".split(),
    "Иван Алексей Дмитрий Сергей Андрей Михаил Николай Владимир".split(),
    "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана".split(),
]
TITLES = "Mr Mrs Ms Miss Herr Frau Monsieur Madame Señor Señora Г-н Г-жа".split()
# Words inside a surname that stay as they are.
PARTICLES = "van von der den de del la le du di da".split()
# Syllables of invented surnames, 16 for each script.
LATIN = "bar den fel gor hal jan kir lor mon nev pol ral sen tor vel wen".split()
CYRILLIC = "бар ден фел гор хал жан кир лор мон нев пол рал сен тор вел зен".split()

# Capitalised words that can follow a name without being part of it.
NOT_NAMES = (
    "President Chancellor Minister Secretary Senator Governor Mayor Director Manager Professor Doctor Judge "
    "Monday Tuesday Wednesday Thursday Friday Saturday Sunday "
    "January February March April May June July August September October November December"
).split()
# Calling codes of one or two digits; all others have three.
CALLING_CODES = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"

_GIVEN = "|".join(n for names in GIVEN_NAMES for n in names)
_PARTICLES = rf"(?:(?:{'|'.join(PARTICLES)}) ){{0,2}}"
_HEX = "[0-9A-Fa-f]{1,4}"
PATTERNS = {
    "email": r"(?<![._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "secret": r"(?i:token|secret|password|api_?key)\s{0,3}[=:]\s{0,3}[\"']?[A-Za-z0-9_-]{12,}+",
    "phone": r"(?:(?<!\+)\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4})(?!\d)",
    "national phone": r"(?<![.,+-])(?:\d{3}([ .-])\d{3}\1\d{4}|0\d([ .-])\d\d(?:\2\d\d){3}|0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4})(?![\p{L}\p{N}]|[.,-]\d)",
    "ip": r"(?<!\.)(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\p{L}\p{N}]|\.\d)",
    "ip6": rf"(?:(?:{_HEX}:){{7}}{_HEX}|(?=[A-Fa-f:]*\d){_HEX}(?::{_HEX}){{0,6}}::(?:{_HEX}(?::{_HEX}){{0,5}})?)(?![\p{{L}}\p{{N}}:]|\.\d)",
    "iban": r"(?=(?:[A-Z ]*\d){10})[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![\p{L}\p{N}])",
    "long card": r"(?<![.-])\d{4}[ -]\d{6}[ -]\d{4,5}(?![\p{L}\p{N}])",
    "card": r"(?<![.-])\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}(?![\p{L}\p{N}])",
    "name": rf"(?=\p{{Lu}})(?:(?:{'|'.join(TITLES)})\.? (?:(?:{_GIVEN}) )?|(?:{_GIVEN}) )(?:\p{{Lu}}\. )?{_PARTICLES}\p{{Lu}}[\p{{L}}'-]*+(?: (?!(?:{'|'.join(NOT_NAMES)})(?!\p{{L}})){_PARTICLES}\p{{Lu}}[\p{{L}}'-]++){{0,2}}",
}
# Words of a name that are neither given names nor surnames.
_KEPT = rf"^(?:(?:{'|'.join(TITLES)})\.?|{'|'.join(PARTICLES)}|.\.)$"
# No entity begins inside a word.  Where two types begin at one place, the first in this order wins.
ENTITY = r"(?<![\p{L}\p{N}])(?:" + "|".join(PATTERNS.values()) + ")"


def _kind(entity: Column) -> Column:
    return (
        F.when(entity.rlike(r"^[^\s=:]+@"), "email")
        .when(entity.rlike(r"^[0-9A-Fa-f]{1,4}:[0-9A-Fa-f:]+$"), "ip6")
        .when(entity.rlike(r"[=:]"), "secret")
        .when(entity.rlike(r"^[+(]"), "phone")
        .when(entity.rlike(r"^\d{1,3}(?:\.\d{1,3}){3}$"), "ip")
        .when(entity.rlike(r"^(?:\d\D?){13}"), "card")
        .when(entity.rlike(r"^\d"), "phone")
        .when(entity.rlike(r"^[A-Z]{2}\d"), "iban")
        .otherwise("name")
    )


def _secret_start(entity: Column) -> Column:
    return F.regexp_extract(entity, r"^[^=:]*[=:]\s*[\"']?", 0)


def _rest(entity: Column, start: Column) -> Column:
    return F.substr(entity, F.length(start) + 1)


def _identity(entity: Column) -> Column:
    """What all spellings of an entity share: digits alone, letters in lower case, a person's surname."""
    kind = _kind(entity)
    return F.concat_ws(
        " ",
        kind,
        F.when(kind.isin("phone", "card"), F.regexp_replace(entity, r"\(0\)|\D", ""))
        .when(kind == "iban", F.lower(F.replace(entity, F.lit(" "), F.lit(""))))
        .when(kind == "name", F.lower(F.substring_index(entity, " ", -1)))
        .when(kind == "secret", F.lower(_rest(entity, _secret_start(entity))))
        .otherwise(F.lower(entity)),
    )


def _with_surnames(entity: Column) -> Column:
    """The entity; for people, their name up to each of its surnames, since every surname is replaced on its own."""
    words = F.split(entity, " ")
    parts = F.transform(F.sequence(F.lit(2), F.greatest(F.size(words), F.lit(2))), lambda n: F.array_join(F.slice(words, 1, n), " "))
    surnames = F.filter(parts, lambda p: ~F.substring_index(p, " ", -1).rlike(_KEPT))
    return F.when(_kind(entity) == "name", surnames).otherwise(F.array(entity))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _redrawn(text: Column, digest: Column, letters: str = "aeioubdfgklmnrst") -> Column:
    """``text`` with a new digit for each digit and a new letter of the same case for each letter.

    Signs are counted from the end and only letters and digits count, so separators and a country code don't matter.
    """

    def sign(old: Column, place: Column) -> Column:
        left = F.length(F.regexp_replace(F.substr(text, place + 1), r"[^\p{L}\p{N}]", ""))
        drawn = F.substr(digest, F.pmod(left, F.lit(64)) + 1, F.lit(1))
        letter = F.translate(drawn, "0123456789abcdef", letters)
        return (
            F.when(old.rlike(r"\p{N}"), F.translate(drawn, "abcdef", "350716"))
            .when(old.rlike(r"\p{Lu}"), F.upper(letter))
            .when(old.rlike(r"\p{L}"), letter)
            .otherwise(old)
        )

    return F.array_join(F.transform(F.split(text, ""), sign), "")


def _surname(old: Column, digest: Column, attempt: Column) -> Column:
    def syllables(of: list[str]) -> Column:
        known = F.array(*map(F.lit, of))
        places = F.sequence(F.lit(1), 3 + attempt)
        return F.array_join(
            F.transform(places, lambda p: F.element_at(known, F.conv(F.substr(digest, p, F.lit(1)), 16, 10).cast("int") + 1)), ""
        )

    return F.initcap(F.when(old.rlike(r"\p{IsCyrillic}"), syllables(CYRILLIC)).otherwise(syllables(LATIN)))


def _given_names(key: str) -> Column:
    """Each given name's replacement: its list turned by a number of places that the key fixes."""
    pairs = []
    for names in GIVEN_NAMES:
        turn = 1 + int(hashlib.sha256(key.encode()).hexdigest(), 16) % (len(names) - 1)
        pairs += [F.lit(n) for name, new in zip(names, names[turn:] + names[:turn], strict=True) for n in (name, new)]
    return F.create_map(*pairs)


def _digest(key: str, identity: Column, attempt: Column) -> Column:
    return F.sha2(F.concat_ws("\x1f", F.lit(key), identity, attempt.cast("string")), 256)


def _surrogate(entity: Column, attempt_of: Callable[[Column], Column], key: str) -> Column:
    """The replacement of ``entity``, where ``attempt_of`` gives the number of redraws of an identity."""
    given = _given_names(key)
    attempt = attempt_of(_identity(entity))

    def surname(word: Column) -> Column:
        identity = F.concat(F.lit("name "), F.lower(word))
        return _surname(word, _digest(key, identity, attempt_of(identity)), attempt_of(identity))

    def drawn(digest: Column) -> Column:
        kind = _kind(entity)
        octets = [F.conv(F.substr(digest, F.lit(i), F.lit(2)), 16, 10) for i in (1, 3, 5, 7)]
        code, end = F.regexp_extract(entity, rf"^(?:\+(?:{CALLING_CODES}|\d{{3}})(?: ?\(0\))?|0|[A-Z]{{2}}(?=\d))", 0), F.substring_index(entity, ".", -1)
        words = F.split(entity, " ")
        others = F.transform(
            F.slice(words, 1, F.size(words) - 1),
            lambda w: F.coalesce(
                given[w],
                F.when(w.rlike(r"^.\.$"), _redrawn(w, digest)).when(w.rlike(_KEPT), w).otherwise(surname(w)),
            ),
        )
        # Short forms can run out of surrogates too; later attempts write all eight groups.
        groups = F.regexp_replace(F.substr(digest, F.lit(1), F.lit(32)), r"(.{4})(?!$)", "$1:")
        # Very short addresses can run out of surrogates; later attempts are longer.
        longer = F.when(attempt > 2, F.translate(F.substr(digest, F.lit(1), attempt), "0123456789", "ghijklmnop")).otherwise("")
        return (
            F.when(kind == "email", F.concat(longer, _redrawn(F.substr(entity, F.lit(1), F.length(entity) - F.length(end)), digest), end))
            .when(kind == "ip", F.concat_ws(".", *octets))
            .when(kind == "ip6", F.when(attempt > 2, groups).otherwise(_redrawn(entity, digest, "abcdefabcdefabcd")))
            .when(kind.isin("phone", "iban"), F.concat(code, _redrawn(_rest(entity, code), digest)))
            .when(kind == "name", F.concat_ws(" ", others, _surname(F.element_at(words, -1), digest, attempt)))
            .when(kind == "secret", F.concat(_secret_start(entity), _redrawn(_rest(entity, _secret_start(entity)), digest)))
            .otherwise(_redrawn(entity, digest))
        )

    return _with(_digest(key, _identity(entity), attempt), drawn)


def _redraws(entities: DataFrame, key: str) -> DataFrame:
    """The identities whose first surrogate is taken, with the attempt that gives each a free one."""
    known = saved(entities.groupBy(_identity(F.col("entity")).alias("identity")).agg(F.min("entity").alias("entity")), "entities")
    state = known.withColumn("attempt", F.lit(0))
    while True:
        drawn = saved(state.withColumn("taken", _with(_surrogate(F.col("entity"), lambda _: F.col("attempt"), key), _identity)), "surrogates")
        shared = drawn.groupBy("taken").agg(F.min("identity").alias("owner"), F.count("*").alias("n")).where("n > 1")
        late = drawn.join(shared, "taken").where("identity <> owner").select("identity")
        real = drawn.join(known.select(F.col("identity").alias("taken")), "taken", "left_semi").select("identity")
        again = saved(late.unionByName(real).distinct().withColumn("again", F.lit(1)), "taken_surrogates")
        if again.isEmpty():
            return drawn.where("attempt > 0").select("identity", "attempt")
        state = drawn.join(again, "identity", "left").select(
            "identity", "entity", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt")
        )


def replace_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with surrogates in the column ``text`` and a column ``entities``, the number of entities replaced."""
    entities = F.coalesce(F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)), F.array().cast("array<string>"))
    each = F.flatten(F.transform(entities, _with_surnames))
    redraws = saved(_redraws(docs.select(F.explode(each).alias("entity")), key), "redrawn_surrogates")
    rows = docs.select(F.struct("*").alias("row"), entities.alias("found"))
    if redraws.isEmpty():
        rows = rows.withColumn("attempts", F.lit(None).cast("map<string,int>"))
    else:
        # Only the few texts that hold such an entity are joined with its attempt.
        held = docs.select(F.md5(text).alias("text_key"), F.explode(each).alias("entity"))
        held = held.withColumn("identity", _identity(F.col("entity"))).join(redraws, "identity")
        pairs = F.map_from_entries(F.collect_set(F.struct("identity", "attempt")))
        attempts = saved(held.groupBy("text_key").agg(pairs.alias("attempts")), "surrogate_attempts")
        rows = rows.withColumn("text_key", F.md5(F.col("row").getField(text))).join(attempts, "text_key", "left")

    def attempt_of(identity: Column) -> Column:
        return F.coalesce(F.element_at("attempts", identity), F.lit(0))

    surrogates = F.transform("found", lambda e: _surrogate(e, attempt_of, key))
    between = F.split(F.col("row").getField(text), ENTITY, -1)
    new = F.array_join(F.zip_with(between, surrogates, lambda b, s: F.concat(b, F.coalesce(s, F.lit("")))), "")
    old = F.col("row").getField(text)
    kept = [F.when(F.size("found") > 0, new).otherwise(old).alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns if c != "entities"]
    return rows.select(*kept, F.size("found").alias("entities"))


def surrogate_key(spark: SparkSession) -> str:
    """The secret in the setting ``KEY_SETTING``; where it is unset, a new one that holds for the session."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        key = secrets.token_hex(16)
        spark.conf.set(KEY_SETTING, key)
    return key


def document_surrogates(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its personal data replaced, and how many entities it held."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return replace_personal_data(docs, surrogate_key(spark))
