"""Personal data and secrets replaced by surrogates of the same kind.

A surrogate depends on a secret key and the value alone, so one value has
one surrogate in all documents and relations between mentions survive.  It
keeps the format: digits become digits, letters become letters of the same
script and case, separators stay.  Letters of a script without an alphabet
here become small Latin ones.

Names are found by a form of address, or by a common given name before
another name.  All mentions of their parts in the
same document are replaced, each part by a name of its own in the same
script, whatever stands beside it, so a full name and a bare surname still
point to the same person.  Given names show their gender by an ending.

Two values could get the same surrogate, or a surrogate could be another
real value.  Values for which that happens get the next surrogate in their
own series, until all differ.  Where a format has too few values for that,
later surrogates start with a token of their own.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itinera.llm.words import whole_rows
from itinera.session import new_output_dir
from itinera.sources.raw import read_table
from itinera.sources.sinks import write_table

KEY_SETTING = "spark.itinera.surrogates.key"

# Forms of address by gender, and those of either.
MALE = ["Mr", "Mister", "Sir", "Lord", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "Don", "Signor", "Господин", "Κύριος"]
FEMALE = ["Mrs", "Ms", "Miss", "Lady", "Dame", "Frau", "Madame", "Mme", "Mademoiselle", "Mlle", "Señora", "Sra", "Señorita",
          "Srta", "Doña", "Signora", "Госпожа", "Κυρία"]
EITHER = ["Dr", "Dra", "Doctor", "Doctora", "Doktor", "Docteur", "Prof", "Professor", "Professorin", "Professeur", "Profesor",
          "Profesora", "Mx", "Rev", "Reverend", "Judge", "Доктор", "Профессор", "Δρ"]
# Common given names that are hardly ever another word; before another name they are a sign of a person.
MEN = ("Adam Alexander Alejandro Andreas Andrew Antoine Anthony Antonio Benjamin Bernd Brian Carlos Charles Christian "
       "Christopher Daniel David Diego Dieter Donald Edward Emil Eric Fernando François Felix Francisco Frank George Gerhard "
       "Hans Heinrich Helmut Henri Henry Hugo Jacques James Javier Jean Jens Johann John Jonathan Jorge José Joseph Joshua "
       "Juan Julien Jürgen Karl Kevin Klaus Laurent Louis Luis Manuel Markus Martin Matthew Matthias Michael Michel Miguel "
       "Nicholas Nicolas Olivier Oscar Pablo Patrick Paul Pedro Peter Philippe Pierre Rafael Richard Robert Samuel Sebastian "
       "Stefan Stephen Steven Thomas Timothy Uwe Victor Walter William Wolfgang "
       "Александр Алексей Андрей Антон Борис Виктор Владимир Дмитрий Иван Михаил Николай Олег Павел Сергей "
       "Γιώργος Γιάννης Δημήτρης Κώστας Νίκος Πέτρος Σπύρος").split()
WOMEN = ("Alice Amanda Ana Andrea Angela Anna Anne Barbara Beatriz Birgit Brigitte Carmen Carol Caroline Catherine Christine "
         "Clara Claudia Cristina Deborah Elena Elisabeth Elizabeth Emily Emma Eva Françoise Gabriele Hannah Heike Helen Helga "
         "Ingrid Irene Isabel Isabelle Jennifer Jessica Julia Julie Karen Karin Katharina Laura Lauren Linda Lisa Lucía Margaret "
         "Maria María Marie Marta Martina Mary Michelle Monika Nancy Nathalie Nicole Nora Olivia Patricia Petra Pilar Rachel "
         "Rebecca Renate Sabine Sandra Sara Sarah Silvia Sophie Stephanie Susan Susanne Sylvie Teresa Ursula Valérie "
         "Анна Вера Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна "
         "Άννα Ελένη Κατερίνα Μαρία Σοφία").split()

# A name begins with a capital and isn't one of the words that begin a sentence or stand between names in titles.
NO_NAME = ("The And Or Of In On At To For From With By Is Was Has He She It We You They This That But If When As An Not "
           "Der Die Das Und Ein Eine Im Am Er Sie Es Wir Le La Les Et Un Une Des Il Elle El Los Las Y En Una Que").split()
PART = (rf"(?!(?:{'|'.join(NO_NAME)})(?![\p{{L}}'’-]))\p{{Lu}}(?:[\p{{L}}\p{{M}}]|['’]\p{{Lu}})[\p{{L}}\p{{M}}]*+"
        r"(?:(?:-|['’](?!s(?!\p{L})))[\p{L}\p{M}]++)*+")
INITIALS = r"(?:(?:\p{Lu}\.)++ )*+"
BETWEEN = r"(?:(?:von|van|vom|zu|de|du|der|den|del|della|di|da|dos|la|le|bin|ibn|al) )*+"
START, END = r"(?<![\p{L}\p{M}\p{N}])", r"(?![\p{L}\p{M}\p{N}])"
ADDRESS = rf"(?:(?:{'|'.join(MALE + FEMALE + EITHER)})\.? )"
# Grouped by the first letter, so a word is compared with few names.
GIVEN = "(?:" + "|".join(f"{first}(?:{'|'.join(n[1:] for n in same)})" for first, same in
                         groupby(sorted(MEN + WOMEN), lambda n: n[0])) + r")(?:-\p{Lu}\p{L}++)?"
# Names and forms of address in a row are bounded: matching recurses for each, and a text may repeat one without end.
NAMES = (rf"{START}(?=\p{{Lu}})(?:{ADDRESS}{{0,4}}+(?:{GIVEN} ){{1,8}}{INITIALS}{BETWEEN}{PART}"
         rf"|{ADDRESS}{{1,4}}+{INITIALS}{BETWEEN}{PART}(?: {INITIALS}{BETWEEN}{PART})?)")

# What else counts as personal or secret, at the start of a word; of patterns that fit at one place the first wins.
PATTERNS = {
    "email": r"[\p{L}\p{M}\p{N}._%+-]++@(?=[\p{L}\p{N}])[\p{L}\p{M}\p{N}-]++(?:\.[\p{L}\p{M}\p{N}-]++)++",
    "address": r"(?<!\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{2,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)|\(\d{3}\) ?\d{3}-\d{4}(?!\d)",
    "card": r"(?<!\.)(?:\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{13,19})(?!\d)",
    "social security": r"(?<!-)\d{3}-\d{2}-\d{4}(?![\d-])",
    "account": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "access key": r"AKIA[0-9A-Z]{16}(?![\p{L}\p{N}])",
    "secret": r"(?i:password|passwd|secret|token|api_?key) ?[=:] ?[\"']?(?=[+/_.-]*+[\p{L}\p{N}])[\p{L}\p{M}\p{N}+/_.-]{6,}+",
    "digest": r"[0-9a-f]{32,}+(?![\p{L}\p{N}])",
}
ANY = START + "(?:" + "|".join(PATTERNS.values()) + ")"

# Alphabets of one script and case; a letter is replaced within its own, and one of none within the second.
ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "абвгдежзийклмнопрстуфхцчшщъыьэюяё",
             "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯЁ", "αβγδεζηθικλμνξοπρστυφχψωάέήίόύώς", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩΆΈΉΊΌΎΏ",
             "àáâäçèéêëìíîïñòóôöùúûüß", "ÀÁÂÄÇÈÉÊËÌÍÎÏÑÒÓÔÖÙÚÛÜ"]
# Syllables of names by script, and what ends a man's and a woman's given name; no syllables end like that.
SYLLABLES = {
    "latin": ["ba", "den", "fa", "gor", "hal", "kin", "lo", "mar", "nel", "pro", "ri", "san", "ter", "ul", "vin", "wes"],
    "cyrillic": ["ба", "вин", "го", "дан", "кор", "лев", "ми", "нов", "пе", "ров", "са", "тор", "фи", "хар", "че", "юр"],
    "greek": ["βα", "γι", "δο", "κα", "λε", "μα", "νι", "πα", "ρο", "σι", "τα", "φω"],
}
ENDINGS = {"latin": ("us", "ina"), "cyrillic": ("слав", "ина"), "greek": ("ος", "ία")}

CROWDED = 8  # attempts that keep the format alone

# Of all detected values only names have a capital and none of these signs.
IS_NAME = "^\\p{Lu}[^0-9@:=]*$"


def _number(stream: Column, place: Column) -> Column:
    """A number from 0 to 65535 out of a stream of hexadecimal digits."""
    return F.conv(F.substring(stream, place % 60 + 1, F.lit(4)), 16, 10).cast("int")


def _same_format(value: Column, stream: Column) -> Column:
    """``value`` with every letter and digit replaced within its own alphabet."""
    hexadecimal = value.rlike("^[0-9a-f]+$")
    signs = F.transform(F.sequence(F.lit(1), F.length(value)), lambda i: F.struct(F.substring(value, i, F.lit(1)).alias("c"), i.alias("i")))
    def replaced(sign: Column) -> Column:
        other = F.substring(F.lit(ALPHABETS[1]), _number(stream, sign["i"] * 3) % 26 + 1, F.lit(1))
        out = F.when(sign["c"].rlike(r"[\p{L}\p{M}\p{N}]"), other).otherwise(sign["c"])
        for letters in ALPHABETS:
            size = F.when(hexadecimal, 6).otherwise(len(letters)) if letters[0] == "a" else F.lit(len(letters))
            at = F.instr(F.lit(letters), sign["c"])
            out = F.when(at > 0, F.substring(F.lit(letters), (at + _number(stream, sign["i"] * 3)) % size + 1, F.lit(1))).otherwise(out)
        return out
    return F.array_join(F.transform(signs, replaced), "")


def _choice(options: list[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, options)), number % len(options) + 1)


def _by_script(name: Column, make: Callable[[str], Column]) -> Column:
    return (F.when(name.rlike(r"^\p{IsCyrillic}"), make("cyrillic")).when(name.rlike(r"^\p{IsGreek}"), make("greek"))
            .otherwise(make("latin")))


def _other_name(name: Column, attempt: Column, stream: Column) -> Column:
    """Four syllables for one part of a name; eight where those are taken."""
    def syllables(script: str, places: range) -> Column:
        return F.concat(*[_choice(SYLLABLES[script], _number(stream, F.lit(k * 5))) for k in places])
    return _by_script(name, lambda s: F.initcap(F.concat(
        syllables(s, range(4)), F.when(attempt > 0, syllables(s, range(4, 8))).otherwise(""))))


def surrogate(value: Column, attempt: Column, key: str) -> Column:
    """Surrogate number ``attempt`` of a detected value or one part of a name."""
    stream = F.sha2(F.concat_ws("\x00", F.lit(key), attempt.cast("string"), value), 256)
    token = F.when(attempt >= CROWDED, F.substring(stream, 41, 16)).otherwise("")
    replaced = lambda text: F.concat(token, _same_format(text, stream))
    address = F.concat_ws(".", *[(_number(stream, F.lit(k * 5)) % 254 + 1).cast("string") for k in range(4)])
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    ending = F.regexp_extract(value, r"\.[\p{L}]+$", 0)  # of a mail address
    setting = F.regexp_extract(value, r"^(?i:password|passwd|secret|token|api_?key) ?[=:] ?[\"']?", 0)
    kind = lambda name: value.rlike(f"^(?:{PATTERNS[name]})$")
    rest = lambda text, start, end: F.substring(text, F.length(start) + 1, F.length(text) - F.length(start) - F.length(end))
    return (F.when(value.contains("@") & kind("email"), F.concat(replaced(rest(value, F.lit(""), ending)), ending))
            .when((attempt < CROWDED) & kind("address"), address)
            .when(value.startswith("+"), F.concat(country, replaced(rest(value, country, F.lit("")))))
            .when(value.startswith("AKIA") & kind("access key"), F.concat(F.lit("AKIA"), replaced(F.substring(value, 5, 16))))
            .when(value.rlike(IS_NAME), _other_name(value, attempt, stream))
            .otherwise(F.concat(setting, replaced(rest(value, setting, F.lit(""))))))


def names(text: Column) -> Column:
    """``part`` and ``gender`` (0 unknown or a surname, 1 man, 2 woman) of each part of the names found in a text."""
    def parts(name: Column) -> Column:
        words = F.filter(F.split(F.regexp_replace(name, f"^{ADDRESS}++", ""), " "), lambda w: w.rlike(r"^\p{Lu}[^.]+$"))
        titled = lambda forms: name.rlike(rf"^{ADDRESS}*(?:{'|'.join(forms)})\.? ")
        return F.transform(words, lambda w, i: F.struct(
            w.alias("part"), F.when(i == F.size(words) - 1, 0).when(titled(FEMALE), 2).when(titled(MALE), 1)
            .when(w.isin(WOMEN), 2).when(w.isin(MEN), 1).otherwise(0).alias("gender")))
    return F.flatten(F.transform(F.regexp_extract_all(text, F.lit(NAMES), F.lit(0)), parts))


def wanted(names: Column) -> Column:
    """Pattern of all that is to be replaced in a text with these ``names``.

    Parts side by side are one match, with the initials before them.
    """
    # In falling order a double name comes before its first half.
    parts = F.array_join(F.sort_array(F.array_distinct(names["part"]), asc=False), "|")
    return F.when(F.size(names) > 0, F.concat(
        F.lit(f"{ANY}|{START}{INITIALS}(?:(?:"), parts, F.lit(f"){END} ?){{1,8}}(?<! )"))).otherwise(F.lit(ANY))


def detected(text: Column, names: Column) -> Column:
    """All personal and secret values of a text, in order.

    Every value but a name has a sign of the first pattern, so texts with
    neither need no closer look.
    """
    worth = text.rlike("[0-9@=:]") | text.rlike("[0-9a-f]{32}") | (F.size(names) > 0)
    return F.when(worth, F.regexp_extract_all(text, wanted(names), F.lit(0))).otherwise(F.array().cast("array<string>"))


def single(found: Column) -> Column:
    """The detected values with names split into their parts, without initials."""
    return F.flatten(F.transform(found, lambda v: F.when(
        v.rlike(IS_NAME), F.filter(F.split(v, " "), lambda w: ~w.endswith("."))).otherwise(F.array(v))))


def collisions(values: DataFrame, key: str) -> DataFrame:
    """``value`` and ``attempt`` of the distinct ``values`` whose first surrogate is taken.

    A surrogate is taken if it is a real value or if another value has it;
    of several values the first in order keeps it.
    """
    spark = values.sparkSession
    real = write_table(values.distinct(), new_output_dir(spark, "values"))
    state = real.withColumn("attempt", F.lit(0))
    while True:
        named = write_table(state.withColumn("surrogate", surrogate(F.col("value"), F.col("attempt"), key)),
                            new_output_dir(spark, "surrogates"))
        taken = named.join(real.select(F.col("value").alias("surrogate"), F.lit(True).alias("exists")), "surrogate", "left")
        nth = F.row_number().over(Window.partitionBy("surrogate").orderBy("attempt", "value"))
        checked = taken.withColumn("clash", F.coalesce("exists", F.lit(False)) | (nth > 1))
        if checked.where("clash").isEmpty():
            return named.where("attempt > 0").select("value", "attempt")
        state = checked.select("value", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))


def replace_personal(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text`` and the number of replaced values as last column ``n_replaced``.

    Texts without such values, null and empty ones stay as they are.  Rows
    that repeat an id are treated alike; all other columns are kept, but an
    own column ``n_replaced`` is overwritten.
    """
    found = (docs.select("doc_id", "text").withColumn("names", names(F.col("text")))
             .select("doc_id", detected(F.col("text"), F.col("names")).alias("found"))
             .select("doc_id", F.explode(single(F.col("found"))).alias("value")))
    again = write_table(collisions(found.select("value"), key), new_output_dir(docs.sparkSession, "attempts"))
    mentions = (found.distinct().join(again, "value")
                .groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("value", "attempt"))).alias("attempts")))
    rows = whole_rows(docs)
    if not again.isEmpty():
        rows = rows.join(mentions, "doc_id", "left")
    else:
        rows = rows.withColumn("attempts", F.lit(None).cast("map<string,int>"))
    text = F.col("row.text")
    rows = rows.withColumn("names", names(text)).withColumn("found", detected(text, F.col("names")))
    attempt = lambda value: F.coalesce(F.element_at("attempts", value), F.lit(0))
    # The texts between the values, each followed by a surrogate but the last.
    between = F.split(F.when(F.size("found") > 0, text), wanted(F.col("names")), -1)

    def renamed(word: Column) -> Column:
        gender = F.array_max(F.transform(F.filter("names", lambda n: n["part"] == word), lambda n: n["gender"]))
        ending = _by_script(word, lambda s: F.when(gender == 1, ENDINGS[s][0]).when(gender == 2, ENDINGS[s][1]).otherwise(""))
        initial = _same_format(word, F.sha2(F.concat_ws("\x00", F.lit(key), word), 256))
        return F.when(word.endswith("."), initial).otherwise(F.concat(surrogate(word, attempt(word), key), ending))

    new = F.transform("found", lambda v: F.when(v.rlike(IS_NAME), F.array_join(F.transform(F.split(v, " "), renamed), " "))
                      .otherwise(surrogate(v, attempt(v), key)))
    joined = F.array_join(F.flatten(F.zip_with(between, new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    changed = F.when(F.size("found") > 0, joined).otherwise(text)
    columns = [changed.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "n_replaced"]
    return rows.select(*columns, F.size("found").alias("n_replaced"))


def private_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the collection without its personal data and secrets.

    The key comes from the session's setting ``spark.itinera.surrogates.key``;
    without it the surrogates can be recomputed by anyone.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return replace_personal(docs, spark.conf.get(KEY_SETTING, "unset"))
