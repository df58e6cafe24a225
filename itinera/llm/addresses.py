"""URL filter: rules first, then a comparison of two character models.

URLs that a rule decides also serve as examples.  From the accepted and from
the rejected ones a Markov model of characters is counted each.  A model
blends contexts of two, one and no characters, as far as the longer ones
have been seen (Witten-Bell smoothing).  A URL that no rule decides is
judged by how much likelier its characters are under the accepted model,
per character, against a threshold set from the examples' own scores.

Characters are reduced to an alphabet of 38 symbols, so a model has 38^3
entries, whatever the number of URLs, and can be sent to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itinera.operators.attach import attach_row
from itinera.session import new_output_dir
from itinera.sources.raw import read_table
from itinera.sources.sinks import write_table

# Host and its subdomains, then the start of the path; the longest rule that fits decides.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

# All digits count as 0, other characters as *; ^ stands before the URL and $ after it.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0./?&=#_-*^$"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Lower-case host; empty for null or without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # a longer rule comes first
        name, start = rule.split("/", 1)
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def grams(url: Column) -> Column:
    """All runs of three symbols of ``^^url$``."""
    plain = F.translate(F.regexp_replace(F.coalesce(url, F.lit("")), r"(?s)^.*?://", ""), UPPER + "123456789", LOWER + "0" * 9)
    text = F.concat(F.lit("^^"), F.regexp_replace(plain, r"(?s)[^a-z0./?&=#_-]", "*"), F.lit("$"))
    return F.transform(F.sequence(F.lit(1), F.length(text) - 2), lambda i: F.substring(text, i, F.lit(3)))


def character_weights(examples: DataFrame) -> DataFrame:
    """``gram`` and ``weight``: log-likelihood of its last symbol after the first two, accepted less rejected.

    ``examples`` has ``gram`` and ``accepted``.  The result has all 38^3 grams.
    """
    size = len(SYMBOLS)
    symbol = lambda power: F.substring(F.lit(SYMBOLS), (F.floor(F.col("id") / size ** power) % size + 1).cast("int"), F.lit(1))
    every = (examples.sparkSession.range(size ** 3).select(symbol(2).alias("a"), symbol(1).alias("b"), symbol(0).alias("c"))
             .withColumn("gram", F.concat("a", "b", "c")))
    seen = examples.groupBy("gram").agg(F.count_if("accepted").alias("allow"), F.count_if(~F.col("accepted")).alias("block"))
    table = every.join(seen, "gram", "left")
    chance = {}
    for side in ("allow", "block"):
        n = F.coalesce(F.col(side), F.lit(0)).cast("double")
        over = lambda value, *keys: F.sum(value).over(Window.partitionBy(*keys))
        table = (table.withColumn(f"{side}_bc", over(n, "b", "c")).withColumn(f"{side}_c", over(n, "c"))
                 .withColumn(f"{side}_ab", over(n, "a", "b")).withColumn(f"{side}_b", over(n, "b"))
                 .withColumn(f"{side}_kinds_ab", over((n > 0).cast("double"), "a", "b")))
        kinds_b = over((F.col(f"{side}_bc") > 0).cast("double"), "b") / size  # each pair stands in `size` rows
        table = table.withColumn(f"{side}_kinds_b", kinds_b)
        chance[side] = n
    totals = examples.agg(F.count_if("accepted").alias("allow_all"), F.count_if(~F.col("accepted")).alias("block_all"))
    table = attach_row(table, totals)

    def blended(side: str) -> Column:
        col = lambda name: F.col(f"{side}_{name}")
        mix = lambda count, total, kinds, lower: F.when(total > 0, (count + kinds * lower) / (total + kinds)).otherwise(lower)
        one = (col("c") + 1) / (col("all") + size)
        two = mix(col("bc"), col("b"), col("kinds_b"), one)
        return mix(chance[side], col("ab"), col("kinds_ab"), two)

    return table.select("gram", (F.ln(blended("allow")) - F.ln(blended("block"))).alias("weight"))


def judge(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` for each row of ``pages``.

    A null URL or one without ``://`` has an empty host and path and no
    rule, and is judged by its characters like others.  If rules decide no
    URL, or all alike, the threshold is 0.  Ties are allowed.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    rows = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", host.alias("host"), path.alias("path"),
                        "url").withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    decided = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        decided = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(decided)
    rows = rows.withColumn("decided", decided)
    spelled = rows.select("row", "page_id", "host", "path", "rule", "decided", F.explode(grams(F.col("url"))).alias("gram"))
    weights = character_weights(rows.where("decided is not null").select(
        (F.col("decided") == "allow").alias("accepted"), F.explode(grams(F.col("url"))).alias("gram")))
    whole = ["page_id", "host", "path", "rule", "decided"]
    scored = (spelled.join(F.broadcast(weights), "gram").groupBy("row")
              .agg(*[F.first(c).alias(c) for c in whole], F.avg("weight").alias("score")))
    scored = write_table(scored, new_output_dir(pages.sparkSession, "scores"))
    spread = lambda side: (F.avg(F.when(F.col("decided") == side, F.col("score"))),
                           F.stddev_pop(F.when(F.col("decided") == side, F.col("score"))) + 1e-9)
    (good, good_width), (bad, bad_width) = spread("allow"), spread("block")
    # As many of its own widths from the mean of the accepted scores as from that of the rejected ones.
    border = (good * bad_width + bad * good_width) / (good_width + bad_width)
    scored = attach_row(scored, scored.agg(F.coalesce(border, F.lit(0.0)).alias("border")))
    by_score = F.when(F.col("score") >= F.col("border"), F.lit("allow")).otherwise(F.lit("block"))
    return scored.select("page_id", "host", "path", "rule", F.coalesce("decided", by_score).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge(read_table(spark, folder, "pages"))
