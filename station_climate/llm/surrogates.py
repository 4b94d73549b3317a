"""Replace personal data and credentials in texts by made-up values of the same kind.

The same value gets the same surrogate everywhere and two values never share one, so
texts stay readable and references intact.  Surrogates come from a keyed hash: without
the key nobody can tell which value one stands for, and a later run with the same key
gives the same ones.  Everything here is column expressions and joins.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from station_climate.session import checkpoint_root

FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|госпожа"
MALE = "Mr|Herr|Monsieur|Señor|Sr|господин"
# Phone numbers without a country code: digits in groups, behind an area code in brackets
# or with a leading 0, or grouped 3-3-4.  Two years are no number, nor is one in brackets
# an area code.  A 0 or 1 to dial first stays, as the country code does.
SUBSCRIBER = (
    r"(?!(?:19|20)\d\d[ .-](?:19|20)\d\d(?!\d))"
    r"(?:\d{3,4}[ .-]?\d{3,4}|\d{2,3}(?:[ .-]\d{2,3}){2,3})"
)
FRENCH = r"[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})"
START, END = r"(?<![\w+])(?<!\d[.,-])", r"(?!\w|[.-]\d)"
# Kinds of entities: what stays in front of the value, and the value.  The order is that
# of trial; every pattern starts where a word starts and can't backtrack far.
KINDS = {
    "email": ("", r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)+"),
    "secret": (r"(?i:password|passwd|secret|token|api_?key)\s{0,3}[=:]\s{0,3}[\"']?", r"[A-Za-z0-9+/_-]{8,}+"),
    "key": ("AKIA", r"[A-Z0-9]{16}(?![A-Z0-9])"),
    "phone": (r"(?<![\w+])\+\d{1,3}(?: ?\(0\))?", r"[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){1,3}(?!\d)"),
    "address": ("", r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)"),
    "card": ("", r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])"),
    "number": ("", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"),
    "phone, brackets": (rf"{START}(?:1[ .-]?)?\((?!(?:19|20)\d\d\))0?", rf"\d{{2,4}}\)[ .-]?{SUBSCRIBER}{END}"),
    "phone, 0": (f"{START}0", rf"(?:\d{{2,4}}(?: ?[/-] ?|[ .]){SUBSCRIBER}|[1-9] \d{{3,4}} \d{{4}}|{FRENCH}){END}"),
    "phone, grouped": (rf"{START}(?:1[ .-])?", rf"\d{{3}}[ .-]\d{{3}}[ .-]\d{{4}}{END}"),
    "woman": (rf"(?<!\w)(?:{FEMALE})\.? ", r"\p{Lu}\p{L}+(?: \p{Lu}\p{L}+)?"),
    "man": (rf"(?<!\w)(?:{MALE})\.? ", r"\p{Lu}\p{L}+(?: \p{Lu}\p{L}+)?"),
}
ENTITY = "|".join(f"(?:{before}{value})" for before, value in KINDS.values())
# A text without any of these signs can't hold an entity, which is quick to see; titles
# are only tried at their first letters.
HINTS = r"[@\d=:]|AKIA", rf"(?=[FHMSг])(?:{FEMALE}|{MALE})\.? "

FIRST_NAMES = {
    ("woman", "latin"): ("Anna", "Clara", "Elena", "Julia", "Laura", "Maria", "Nora", "Sara"),
    ("man", "latin"): ("Adam", "Daniel", "David", "Jonas", "Lukas", "Martin", "Oscar", "Simon"),
    ("woman", "cyrillic"): ("Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья"),
    ("man", "cyrillic"): ("Антон", "Борис", "Иван", "Максим", "Павел", "Роман", "Семён", "Фёдор"),
}
SYLLABLES = {
    "latin": ("ba", "de", "fi", "go", "ka", "le", "mi", "no", "pa", "re", "si", "to", "va", "we", "zi", "lu"),
    "cyrillic": ("ба", "де", "ви", "го", "ка", "ле", "ми", "но", "па", "ре", "си", "то", "ва", "же", "зи", "лу"),
}


#: Attempts after which a surrogate gets one more sign than its value.
PATIENCE = 3


def _number(seed: Column, salt: str, below: int) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(salt)), F.lit(below)).cast("int")


def _pick(seed: Column, salt: str, values: tuple[str, ...]) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), _number(seed, salt, len(values)) + 1)


def _same_shape(core: Column, seed: Column) -> Column:
    """Every digit by a digit and every letter by a letter."""

    def sign(char: Column, place: Column) -> Column:
        value = F.pmod(F.xxhash64(seed, place), F.lit(26)).cast("int")
        letter = F.substring(F.lit("abcdefghijklmnopqrstuvwxyz"), value + F.lit(1), F.lit(1))
        return F.when(char.rlike("[0-9]"), F.pmod(F.xxhash64(place, seed), F.lit(10)).cast("string")).otherwise(letter)

    return F.array_join(F.transform(F.split(core, "(?!^)(?!$)"), sign), "")


def _with_check_digit(number: Column) -> Column:
    """A card number whose last digit makes the Luhn sum right."""
    digits = F.reverse(F.split(F.expr("substring(number, 1, length(number) - 1)"), "(?!^)(?!$)"))
    weighed = F.transform(
        digits, lambda digit, place: F.when(place % 2 == 0, digit.cast("int") * 2).otherwise(digit.cast("int"))
    )
    total = F.aggregate(weighed, F.lit(0), lambda sum_, one: sum_ + one % 10 + F.floor(one / 10).cast("int"))
    return F.concat(F.expr("substring(number, 1, length(number) - 1)"), ((10 - total % 10) % 10).cast("string"))


def _surrogate(values: DataFrame, key: str) -> DataFrame:
    """Add the ``surrogate`` of each (``kind``, ``core``) for its ``attempt``."""
    core, kind = F.col("core"), F.col("kind")
    seed = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, core, F.col("attempt").cast("string")), 256)
    # Where most values of a shape occur, few or none are free: later attempts are longer.
    digits = F.pmod(F.xxhash64("seed", F.lit("more")), F.lit(10**18)).cast("string")
    more = F.substring(F.lpad(digits, 18, "0"), F.lit(1), F.floor(F.col("attempt") / PATIENCE).cast("int"))
    rows = values.withColumn("seed", seed).withColumn("more", more)
    rows = rows.withColumn("number", F.concat(_same_shape(core, F.col("seed")), "more"))
    seed = F.col("seed")
    people = []
    for script, parts in SYLLABLES.items():
        made_up = [_pick(seed, f"{script}{k}", parts) for k in range(6)]
        written = core.rlike(r"\p{IsCyrillic}") if script == "cyrillic" else ~core.rlike(r"\p{IsCyrillic}")
        letters = F.translate("more", "0123456789", "".join(part[1] for part in parts[:4]) + "".join(part[0] for part in parts[:6]))
        people.append(((kind == "surname") & written, F.concat(*made_up, letters)))
        for who in ("woman", "man"):
            first = F.lower(_pick(seed, "name", FIRST_NAMES[who, script]))
            people.append(((kind == who) & written, F.concat(first, *made_up[:4], letters)))
    address = F.concat_ws(".", F.lit("10"), *[_number(seed, part, 256).cast("string") for part in "abc"], F.nullif("more", F.lit("")))
    mail = F.concat(
        F.substring(seed, 1, 12), F.lit("@example."), F.when(core.rlike("[.]org$"), F.lit("org")).otherwise(F.lit("com"))
    )
    cases = [(kind == "email", mail), (kind == "address", address), (kind == "card", _with_check_digit(F.col("number"))), *people]
    made = reduce(lambda so_far, case: so_far.when(*case), cases[1:], F.when(*cases[0])).otherwise(F.col("number"))
    return rows.select("kind", "core", "attempt", made.alias("surrogate"))


def distinct_surrogates(values: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct ``kind`` and ``core`` such that no two values of a
    kind share one and none is itself a value found in the texts.  Where that happens,
    the later value tries the next one of its sequence.  These grow longer by and by, so
    every value gets one, even if all values of its shape occur."""
    table = _surrogate(values.distinct().withColumn("attempt", F.lit(0)), key).checkpoint()
    taken = table.select("kind", F.col("core").alias("surrogate"), F.lit(True).alias("real"))
    while True:
        first = table.groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "core")).alias("first"))
        checked = table.join(first, ["kind", "surrogate"]).join(taken, ["kind", "surrogate"], "left")
        again = F.col("real").isNotNull() | (F.col("first.core") != F.col("core"))
        checked = checked.select("kind", "core", "attempt", "surrogate", again.alias("again")).checkpoint()
        if checked.where("again").isEmpty():
            return checked.select("kind", "core", "surrogate")
        more = checked.where("again").select("kind", "core", (F.col("attempt") + 1).alias("attempt"))
        table = checked.where("not again").drop("again").unionByName(_surrogate(more, key)).checkpoint()


def _in_case_of(name: Column, original: Column) -> Column:
    return F.when(original == F.upper(original), F.upper(name)).otherwise(F.initcap(name))


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """The documents with a surrogate for every detected entity in ``text``, and the
    number of them as ``replaced``.

    All rows and other columns stay, apart from an earlier ``replaced``.  A null text
    stays null with 0 replaced, texts without an entity stay as they are, and an empty
    table gives an empty result.  Values count as equal without their punctuation and
    case, so one phone number in two notations keeps one identity; each occurrence
    keeps its own notation.

    People are found by their title.  First name and surname have a surrogate each, so
    "Mr Smith" and "Mr John Smith" stay one person, and wherever either name stands in
    the same text with a capital letter, it is replaced, too.
    """
    checkpoint_root(documents.sparkSession)
    columns = [name for name in documents.columns if name != "replaced"]
    found = F.when(F.col("text").rlike(HINTS[0]) | F.col("text").rlike(HINTS[1]), F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)))
    rows = documents.select(*columns, F.coalesce(found, F.array().cast("array<string>")).alias("__found"))
    held = rows.where(F.size("__found") > 0).withColumn("__text", F.sha2("text", 256))

    places = held.select("__text", "__found").dropDuplicates(["__text"])
    places = places.select("__text", F.posexplode("__found").alias("place", "entity")).checkpoint()
    whole = [(kind, f"^(?s)({before})({value})$") for kind, (before, value) in KINDS.items()]
    kind = F.coalesce(*[F.when(F.col("entity").rlike(pattern), F.lit(name)) for name, pattern in whole])
    entities = places.select("entity").distinct().withColumn("kind", kind)
    cut = [(F.col("kind") == name, pattern) for name, pattern in whole]

    def part(group: int) -> Column:
        return F.coalesce(*[F.when(is_kind, F.regexp_extract("entity", pattern, group)) for is_kind, pattern in cut])

    person = F.col("kind").isin("woman", "man")
    plain = F.lower(F.regexp_replace("value", r"[^\p{L}\p{N}]", ""))
    core = F.when(person | F.col("kind").isin("email", "address"), F.lower("value")).otherwise(plain)
    entities = entities.withColumns({"before": part(1), "value": part(2)}).withColumn("core", core)
    # The same number has one identity with and without its country code.
    entities = entities.withColumn("kind", F.substring_index("kind", ",", 1)).checkpoint()
    words = F.split("value", " ")
    names = entities.where(person).select("entity", "before", "kind", F.size(words).alias("n"), F.posexplode(words).alias("nth", "name"))
    names = names.withColumns({"kind": F.when(F.col("nth") == F.col("n") - 1, "surname").otherwise(F.col("kind")), "core": F.lower("name")})
    entities = entities.where(~person)
    made = distinct_surrogates(entities.select("kind", "core").unionByName(names.select("kind", "core")), key).checkpoint()
    named = entities.join(made, ["kind", "core"])
    names = names.join(made, ["kind", "core"])

    def write(char: Column, place: Column) -> Column:
        # The sign of the surrogate that takes this place, in the case of the original.
        done = F.length(F.regexp_replace(F.substring(F.col("value"), F.lit(1), place + F.lit(1)), r"[^\p{L}\p{N}]", ""))
        new = F.substring(F.col("surrogate"), done, F.lit(1))
        return F.when(~char.rlike(r"[\p{L}\p{N}]"), char).when(char.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new)

    free = F.col("kind").isin("email", "address")
    longer = F.substring(F.col("surrogate"), F.length("core") + 1, F.length("surrogate"))
    shaped = F.concat(F.array_join(F.transform(F.split("value", "(?!^)(?!$)"), write), ""), longer)
    named = named.select("entity", F.concat("before", F.when(free, F.col("surrogate")).otherwise(shaped)).alias("new"))
    full = F.sort_array(F.collect_list(F.struct("nth", _in_case_of(F.col("surrogate"), F.col("name")).alias("new"))))
    people = names.groupBy("entity", "before").agg(full.alias("full"))
    named = named.unionByName(people.select("entity", F.concat("before", F.array_join("full.new", " ")).alias("new")))

    # The names that each text gives with a title; one that is both is taken as a surname.
    known = places.join(names.select("entity", "kind", "core", "surrogate"), "entity").groupBy("__text", "core")
    known = known.agg(F.max_by("surrogate", F.struct(F.col("kind") == "surname", "kind")).alias("surrogate"))
    known = known.groupBy("__text").agg(F.map_from_entries(F.collect_list(F.struct("core", "surrogate"))).alias("__names"))

    def surrogate_name(word: Column) -> Column:
        return F.when(word.rlike(r"^\p{Lu}"), F.try_element_at(F.col("__names"), F.lower(word)))

    def split_words(text: Column) -> Column:
        return F.split(text, r"(?<=\p{L})(?!\p{L})|(?<!\p{L})(?=\p{L})", -1)

    def rename(text: Column) -> Column:
        return F.array_join(F.transform(split_words(text), lambda word: F.coalesce(_in_case_of(surrogate_name(word), word), word)), "")

    lists = places.join(named, "entity").groupBy("__text").agg(F.sort_array(F.collect_list(F.struct("place", "new"))).alias("__new"))
    changed = held.join(lists, "__text").join(known, "__text", "left").withColumn("__kept", F.split("text", ENTITY, -1))
    people = F.col("__names").isNotNull()
    bare = F.flatten(F.transform("__kept", split_words))
    bare = F.when(people, F.size(F.filter(bare, lambda word: surrogate_name(word).isNotNull()))).otherwise(0)
    kept = F.when(people, F.transform("__kept", rename)).otherwise(F.col("__kept"))
    text = F.array_join(F.zip_with(kept, F.col("__new.new"), lambda kept, new: F.concat(kept, F.coalesce(new, F.lit("")))), "")
    changed = changed.withColumns({"replaced": F.size("__new") + bare, "text": text})
    same = rows.where(F.size("__found") == 0).withColumn("replaced", F.lit(0))
    return same.select(*columns, "replaced").unionByName(changed.select(*columns, "replaced"))


def pseudonymous_documents(spark, tables: str) -> DataFrame:
    """All documents with surrogates for personal data.  The key is the setting
    ``spark.station_climate.surrogate.key`` of the session, if there is one."""
    key = spark.conf.get("spark.station_climate.surrogate.key", "surrogates")
    return replace_personal_data(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"), key)
