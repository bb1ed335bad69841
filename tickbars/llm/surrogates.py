"""Replace personal data in texts by surrogates of the same kind.

Detected are e-mail addresses, telephone, card, social security and IP numbers, passwords and
other secrets, and names.  A name is a capitalised word or two after a form of address, unless
they begin with the name of a job or product (``Sr. Software Engineer``), or a common given name
with a surname behind it.  A surrogate is drawn from a keyed hash of the value, so
one value gets the same surrogate everywhere, and it keeps the value's type and format:
digits stay digits, letters stay letters of the same case, punctuation, country codes, top
level domains and labels such as ``password=`` stay; names keep gender and script.

Given names and surnames have surrogates of their own, so that the full and the short form of a
name agree, and the words of a name that stand alone elsewhere in the same text are replaced too.

Values with different content never share a surrogate, and no surrogate equals a value that
occurs in the corpus: where a draw collides, it is repeated with the next number.  A format
that leaves too few free surrogates is given up after ``FORMAT_DRAWS`` draws: from then on
surrogates grow with every draw, so that each value gets one.  Secrets with hardly any letters
or digits, such as rows of asterisks, become letters at once.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.session import checkpoint_root

_FEMALE = "Mrs|Ms|Miss|Frau|Mme|Madame|Señora|Sra|госпожа|Госпожа"
_MALE = "Mr|Herr|Monsieur|Señor|Sr|господин|Господин"
#: Common given names that are no other words, to find names without a form of address.
_WOMEN = (
    "Alice|Amanda|Amy|Andrea|Angela|Anna|Anne|Barbara|Carmen|Caroline|Catherine|Christine|Clara|Claudia|Cynthia|Deborah|Diana|Donna|Elena|Elizabeth|"
    "Emily|Emma|Eva|Hannah|Helen|Helga|Ines|Ingrid|Isabel|Jane|Janet|Jennifer|Jessica|Julia|Karen|Katharina|Kathleen|Laura|Linda|Lisa|Lucia|Margaret|"
    "Maria|Marie|Martha|Mary|Melissa|Michelle|Monika|Nancy|Nicole|Olivia|Pamela|Patricia|Petra|Rachel|Rebecca|Sabine|Sandra|Sarah|Sharon|Sophie|"
    "Stephanie|Susan|Teresa|Ursula|Victoria|Анна|Валентина|Екатерина|Елена|Ирина|Людмила|Мария|Наталья|Ольга|Светлана|Татьяна")
_MEN = (
    "Adam|Alexander|Andrew|Anthony|Antonio|Benjamin|Brian|Carlos|Charles|Christopher|Daniel|David|Donald|Edward|Eric|Fernando|Francisco|Frank|"
    "Gary|George|Gregory|Hans|Heinrich|Henry|Jack|Jacob|James|Jason|Javier|Jean|Jeffrey|John|Jonathan|Jorge|José|Joseph|Joshua|Juan|Jürgen|Kenneth|Kevin|"
    "Klaus|Larry|Luis|Manuel|Matthew|Michael|Miguel|Nicholas|Patrick|Paul|Pedro|Peter|Philippe|Pierre|Richard|Robert|Ronald|Ryan|Samuel|Scott|Stephen|Steven|"
    "Thomas|Timothy|William|Wolfgang|Александр|Алексей|Андрей|Владимир|Дмитрий|Иван|Михаил|Николай|Павел|Сергей")
#: Jobs after ``Sr.`` (senior) and products after ``Ms``.
_NO_NAME = (
    "Access|Account|Accountant|Administrator|Advisor|Analyst|Architect|Associate|Azure|Backend|Business|Client|Cloud|Consultant|Content|Counsel|Customer|"
    "Data|Designer|Developer|Devops|Director|Editor|Engineer|Engineering|Excel|Executive|Finance|Financial|Frontend|Graphic|Hardware|Lead|Lecturer|Legal|"
    "Machine|Manager|Marketing|Mechanical|Network|Office|Officer|Operations|Outlook|Partner|Producer|Product|Program|Programmer|Project|Quality|Recruiter|"
    "Research|Researcher|Sales|Scientist|Security|Software|Specialist|Staff|Strategist|Support|System|Systems|Teacher|Teams|Technical|Technician|Test|Vice|Web|Windows|Word|Writer")
_SURNAME = r"(?:-\p{Lu}\p{Ll}+)? \p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?(?![\p{L}\p{N}])"
_NAME = rf"\.? (?!(?:{_NO_NAME})(?![\p{{L}}\p{{N}}]))" + r"\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?(?: \p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?)?(?![\p{L}\p{N}])"
_SECRET = r"""(?i:password|passwd|pwd|passphrase|secret|token|api[_-]?key|access[_-]?key)["']?\s{0,3}[=:]\s{0,3}["']?"""
#: (kind, pattern of the whole match, pattern of its leading part that stays)
KINDS: tuple[tuple[str, str, str], ...] = (
    ("email", r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![\w-])", r"^"),
    ("secret", "(?=[psatPSAT])" + _SECRET + r"""[^\s"',;]{6,}""", "^" + _SECRET),
    ("access_key", r"(?<!\w)(?:AKIA|ASIA)[A-Z0-9]{16}(?!\w)", r"^(?:AKIA|ASIA)"),
    ("ip", r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)", r"^"),
    ("card", r"(?<![\w.-])\d{4}(?:[ -]?\d{4}){3}(?![\w-])", r"^"),
    ("phone", r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,5}(?:[ .-]?\d{2,5}){1,4}(?!\w)", r"^\+\d{1,3}(?=[ .(-])"),
    ("phone", r"(?<![\w+])\(\d{3}\) ?\d{3}-\d{4}(?!\w)", r"^"),
    ("social_security", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", r"^"),
    ("woman", rf"(?=[MFSгГ])(?<![\p{{L}}\p{{N}}])(?:{_FEMALE}){_NAME}", rf"^(?:{_FEMALE})\.? "),
    ("man", rf"(?=[MHSгГ])(?<![\p{{L}}\p{{N}}])(?:{_MALE}){_NAME}", rf"^(?:{_MALE})\.? "),
    ("woman", rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?:{_WOMEN}){_SURNAME}", r"^"),
    ("man", rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?:{_MEN}){_SURNAME}", r"^"),
)
_ANY = "|".join(f"(?:{pattern})" for _, pattern, _ in KINDS)
_NAMES = "|".join(pattern for kind, pattern, _ in KINDS if kind in ("woman", "man"))
_NAME_WORD = r"(?<![\p{L}\p{N}])\p{Lu}\p{Ll}+(?![\p{L}\p{N}])"
#: Given names for surrogates, and syllables that surnames are made of.
GIVEN = {
    ("woman", False): "Anna Clara Diana Elena Emma Greta Helen Irene Julia Laura Maria Nina Olga Paula Rosa Vera".split(),
    ("man", False): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leon Martin Oscar Paul Victor".split(),
    ("woman", True): "Анна Вера Дарья Елена Ирина Клара Лидия Мария Нина Ольга Полина Раиса София Тамара Ульяна Юлия".split(),
    ("man", True): "Адам Борис Виктор Глеб Денис Егор Иван Карл Лев Максим Никита Олег Павел Роман Степан Юрий".split(),
}
SYLLABLES = {False: "ba den fi gor han ki lan mer no pel ras sim tor ul ven wes".split(),
             True: "ба ден фи гор хан ки лан мер но пел рас сим тор ул вен жес".split()}

#: So many draws keep the exact format of a value; later ones are longer.
FORMAT_DRAWS = 8


def _has_personal_data(text: Column) -> Column:
    """Whether any pattern matches; all but names need one of a few characters, which is quick to rule out."""
    return F.coalesce((text.rlike("[0-9@=:]") & text.rlike(_ANY)) | text.rlike(_NAMES), F.lit(False))


def _draw(kind: Column, value: Column, key: str, attempt: int) -> Column:
    """The surrogate of a value; other attempts give other surrogates."""
    extra = 2 * max(0, attempt + 1 - FORMAT_DRAWS)
    # 128 hexadecimal digits; longer values go on with the next hash.
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.length(value) + extra) / 64).cast("int")), lambda i: F.sha2(
        F.concat_ws("\u0001", F.lit(key), kind, value, F.lit(str(attempt)), i.cast("string")), 512))
    stream = F.array_join(blocks, "")

    def byte(source: Column, i: Column | int) -> Column:
        """The i-th byte of the hash, counted from 0."""
        return F.conv(F.substring(source, i * 2 + 1, F.lit(2)), 16, 10).cast("int")

    def pick(source: Column, words: Sequence[str], i: int) -> Column:
        return F.get(F.array(*map(F.lit, words)), byte(source, F.lit(i)) % len(words))

    def letters(source: Column, first: str, span: Column | int, i: Column) -> Column:
        return F.char(F.lit(ord(first)) + byte(source, i) % span)

    # The last label of a mail address stays; secrets made of hexadecimal digits stay so.
    stays = F.when(kind == "email", F.length(F.substring_index(value, ".", -1)) + 1).otherwise(F.lit(0))
    span = F.when(value.rlike("^[0-9a-fA-F]+$"), F.lit(6)).otherwise(F.lit(26))
    # With fewer than four letters and digits next to nothing of a secret would change.
    bare = (kind == "secret") & ~value.rlike(r"(?:[\p{L}\p{M}\p{N}][^\p{L}\p{M}\p{N}]*){4}")

    def shaped(source: Column) -> Column:
        return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(i >= F.length(value) - stays, c)
                            .when(c.rlike(r"^\d$"), letters(source, "0", 10, i))
                            .when(c.rlike(r"^\p{Ll}$"), letters(source, "a", span, i))
                            .when(c.rlike(r"^\p{Lu}$"), letters(source, "A", span, i))
                            .when(bare | c.rlike(r"^[\p{L}\p{M}\p{N}]$"), letters(source, "a", 26, i))
                            .otherwise(c)), "")

    def longer(source: Column) -> Column:
        """More digits behind a number, more letters before anything else."""
        more = [F.length(value) + i for i in range(extra)]
        return F.when(kind.isin("card", "phone", "social_security"), F.concat(shaped(source), *[letters(source, "0", 10, i) for i in more])) \
            .otherwise(F.concat(*[letters(source, "a", 26, i) for i in more], shaped(source)))

    def address(source: Column) -> Column:
        if extra:  # IPv4 is used up
            return F.concat_ws(":", *[F.lower(F.substring(source, i, 4)) for i in range(1, 33, 4)])
        return F.concat_ws(".", byte(source, F.lit(0)) % 223 + 1, *[byte(source, F.lit(i)) for i in (1, 2, 3)])

    def syllables(source: Column, cyrillic: bool, number: int) -> list[Column]:
        return [pick(source, SYLLABLES[cyrillic], i) for i in range(1, 1 + number)]

    def surrogate(source: Column) -> Column:
        other = value.rlike(r"\p{IsCyrillic}")
        # Given names are few: those drawn again get an ending.
        named = reduce(lambda rest, case: rest.when((kind == case[0]) & (other == F.lit(case[1])), F.concat(
            pick(source, GIVEN[case], 0), *syllables(source, case[1], 2 * attempt))), GIVEN, F.when(kind == "ip", address(source)))
        for cyrillic in SYLLABLES:
            named = named.when((kind == "surname") & (other == F.lit(cyrillic)), F.initcap(F.concat(*syllables(source, cyrillic, 4 + attempt))))
        return named.otherwise(longer(source) if extra else shaped(source))

    return F.get(F.transform(F.array(stream), surrogate), F.lit(0))


def draw_surrogates(values: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate) for every distinct (kind, value), all surrogates of a kind distinct and new."""
    checkpoint_root(values.sparkSession)
    values = values.select("kind", "value").distinct().checkpoint()
    waiting, settled = values, None
    for attempt in count():
        drawn = waiting.withColumn("surrogate", _draw(F.col("kind"), F.col("value"), key, attempt))
        taken = values.select("kind", F.col("value").alias("surrogate"))
        if settled is not None:
            taken = taken.union(settled.select("kind", "surrogate"))
        # Of equal draws the smallest value keeps its surrogate.
        won = drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("value")).join(taken, ["kind", "surrogate"], "left_anti")
        settled = won.select("kind", "value", "surrogate") if settled is None else settled.union(won.select("kind", "value", "surrogate"))
        settled = settled.checkpoint()
        waiting = values.join(settled, ["kind", "value"], "left_anti")
        if waiting.isEmpty():
            return settled


def _name_parts(entities: DataFrame) -> DataFrame:
    """One row for each word of a name, of kind ``surname``, ``woman`` or ``man``, and one for any other value.

    ``head`` is what stands before the part; ``first`` marks the first mention of a name's word in a text.
    """
    named, value = F.col("kind").isin("woman", "man"), F.col("value")
    given_words = F.when(value.contains(" "), F.size(F.split(F.substring_index(value, " ", 1), "-"))).otherwise(0)
    split = entities.select("_hash", "_length", "place", "kind", "head", named.alias("named"), given_words.alias("given_words"),
                            F.posexplode(F.when(named, F.split(value, "(?=[ -])")).otherwise(F.array(value))).alias("part", "piece")) \
        .withColumn("glue", F.when(F.col("part") > 0, F.substring("piece", 1, 1)).otherwise("")) \
        .withColumn("value", F.expr("substring(piece, length(glue) + 1)"))
    given = F.when(F.col("named") & (F.col("part") < F.col("given_words")), F.col("kind"))
    same = Window.partitionBy("_hash", "_length", "named", "value")
    # A word that is a given name once in a text is one everywhere in it.
    return split.withColumns({"given": F.max(given).over(same), "at": F.min(F.struct("place", "part")).over(same)}) \
        .select("_hash", "_length", "place", "part", "value",
                F.when(F.col("named"), F.coalesce("given", F.lit("surname"))).otherwise(F.col("kind")).alias("kind"),
                F.when(F.col("part") == 0, F.col("head")).otherwise(F.col("glue")).alias("head"),
                (F.col("named") & (F.col("at") == F.struct("place", "part"))).alias("first"))


def replace_personal_data(docs: DataFrame, key: str, *, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in the texts replaced, and ``n_replaced``, the number of places.

    ``key`` is the secret that surrogates depend on.  Texts without personal data, NULL and
    empty ones included, stay as they are.  Every row and column stays; a column named
    n_replaced is replaced.  Only texts with personal data are shuffled.
    """
    checkpoint_root(docs.sparkSession)
    text, columns = F.col(text_col), [c for c in docs.columns if c != "n_replaced"]
    docs = docs.select(columns)
    matches = F.regexp_extract_all(text, F.lit(_ANY), F.lit(0))
    # The surrogates of a text depend on nothing but the text, so copies share one row.
    found = docs.where(_has_personal_data(text)).select(F.xxhash64(text).alias("_hash"), F.octet_length(text).alias("_length"), matches.alias("match")) \
        .groupBy("_hash", "_length").agg(F.any_value("match").alias("match")) \
        .select("_hash", "_length", F.posexplode("match").alias("place", "match"))
    kind = reduce(lambda rest, k: rest.when(F.col("match").rlike(f"^(?:{k[1]})$"), k[0]), KINDS, F.when(F.lit(False), ""))
    kept = reduce(lambda rest, k: rest.when(F.col("match").rlike(f"^(?:{k[1]})$"), F.regexp_extract("match", k[2], 0)), KINDS, F.when(F.lit(False), ""))
    entities = found.withColumn("kind", kind).withColumn("head", kept) \
        .withColumn("value", F.expr("substring(match, length(head) + 1)")).drop("match").checkpoint()
    parts = _name_parts(entities).checkpoint()
    drawn = parts.join(draw_surrogates(parts, key), ["kind", "value"])
    places = drawn.groupBy("_hash", "_length", "place").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", F.concat("head", "surrogate").alias("new")))), lambda p: p["new"]), "").alias("new"),
        F.collect_list(F.when(F.col("first"), F.struct("value", "surrogate"))).alias("names"))
    lists = places.groupBy("_hash", "_length").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "new"))), lambda m: m["new"]).alias("_new"),
        F.map_from_entries(F.flatten(F.collect_list("names"))).alias("_names"))
    named = F.size("_names") > 0

    def words(gap: Column) -> Column:
        return F.regexp_extract_all(gap, F.lit(_NAME_WORD), F.lit(0))

    def without_names(gap: Column) -> Column:
        return F.array_join(F.zip_with(F.split(gap, _NAME_WORD, -1), words(gap), lambda between, word: F.concat(
            between, F.coalesce(F.try_element_at("_names", word), word, F.lit("")))), "")

    gaps = F.when(named, F.transform("_gaps", without_names)).otherwise(F.col("_gaps"))
    alone = F.when(named, F.size(F.filter(F.flatten(F.transform("_gaps", words)), lambda word: F.map_contains_key("_names", word)))).otherwise(0)
    filled = F.array_join(F.zip_with(gaps, "_new", lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    changed = docs.where(_has_personal_data(text)).withColumns({"_hash": F.xxhash64(text), "_length": F.octet_length(text)}) \
        .join(lists, ["_hash", "_length"]).withColumn("_gaps", F.split(text, _ANY, -1)) \
        .select(*[filled.alias(c) if c == text_col else F.col(c) for c in columns], (F.size("_new") + alone).alias("n_replaced"))
    return changed.union(docs.where(~_has_personal_data(text)).withColumn("n_replaced", F.lit(0)))
