"""URL filter: fixed rules first, a logistic regression on character n-grams for the rest."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Verdict, host and path of a rule.
Rule = tuple[str, str, str]

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(rules: list[Rule], host: str = "host", path: str = "path") -> Column:
    """verdict and rule of the longest rule that fits the host or a parent domain, and begins the path; else null."""
    column = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col(host) == domain) | F.col(host).endswith(f".{domain}")) & F.col(path).startswith(start)
        column = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(domain + start).alias("rule"))).otherwise(column)
    return column


def character_grams(text: Column, mark: str, sizes: tuple[int, ...] = (3, 4, 5)) -> Column:
    """All n-grams of ``text``, each with ``mark`` in front."""
    text = F.concat(F.lit("^"), text, F.lit("$"))

    def grams(size: int) -> Column:
        # sequence() counts down where the text is shorter than the n-gram, so those places are left out.
        places = F.filter(F.sequence(F.lit(1), F.length(text) - size + 1), lambda k: (k >= 1) & (k <= F.length(text) - size + 1))
        return F.transform(places, lambda k: F.concat(F.lit(mark), text.substr(k, F.lit(size))))

    return F.concat(*(grams(size) for size in sizes))


def judge_urls(
    pages: DataFrame,
    labelled: DataFrame,
    rules: list[Rule],
    id: str = "page_id",
    url: str = "url",
    features: int = 1 << 15,
    block_from: float = 0.5,
) -> DataFrame:
    """``id``, host, path, rule, block_score and verdict (allow or block) of every row.

    A fitting rule decides; else the score, from a model fitted to the small table ``labelled``
    (url, block 0 or 1), does: it blocks from ``block_from`` on. A null url or one without
    ``://`` has an empty host and path and is judged like any other.
    """

    def split(table: DataFrame) -> DataFrame:
        table = table.withColumn("host", host_of("url")).withColumn("path", path_of("url"))
        grams = F.concat(character_grams(F.col("host"), "h"), character_grams(F.col("path"), "p"))
        return table.withColumn("grams", grams)

    known = split(labelled.select("url", F.col("block").cast("double").alias("label")))
    steps = [
        HashingTF(numFeatures=features, binary=True, inputCol="grams", outputCol="features"),
        LogisticRegression(regParam=0.001, maxIter=50),
    ]
    model = Pipeline(stages=steps).fit(known)
    scored = model.transform(split(pages.select(F.col(id).alias("id"), F.col(url).alias("url"))))
    found = scored.withColumn("block_score", vector_to_array("probability")[1]).withColumn("match", matching_rule(rules))
    by_model = F.when(F.col("block_score") >= block_from, "block").otherwise("allow")
    return found.select(
        F.col("id").alias(id), "host", "path", F.col("match.rule").alias("rule"), "block_score",
        F.coalesce("match.verdict", by_model).alias("verdict"),
    )
