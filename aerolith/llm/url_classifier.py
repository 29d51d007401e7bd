"""Judge URLs by rules and, where none fits, by their spelling.

Gradient-boosted trees learn from the URLs that the rules decide. Their
features are lexical: lengths, depth, digits, entropy, parameters, and how
common the host's suffix is among all pages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The part after the first ``://``, in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """The part between host and query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule (host and start of path, like ``example.org/a``) that fits; null if none.

    A rule holds for its host and all subdomains.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    length = F.length(url)
    distinct = F.array_distinct(F.split(url, ""))
    each = F.transform(distinct, lambda c: length - F.length(F.replace(url, c)))
    spread = F.aggregate(each, F.lit(0.0), lambda total, n: total + F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(0.0))
    size = F.greatest(length, F.lit(1))
    return {
        "length": length,
        "host_length": F.length(host),
        "labels": F.size(F.split(host, r"\.")),
        "hyphens": F.regexp_count(host, F.lit("-")),
        "depth": F.regexp_count(path, F.lit("/[^/]")),
        "path_length": F.length(path),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / size,
        "entropy": F.log2(size.cast("double")) - spread / size,
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")),
        "secure": url.startswith("https").cast("int"),
    }


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url",
               max_rows: int = 20_000, trees: int = 10, depth: int = 4) -> DataFrame:
    """Verdict ``allow`` or ``block`` for every URL.

    ``rules`` maps each rule to its verdict. URLs without a rule get the
    verdict of boosted trees, learned from at most ``max_rows`` of those with
    one, chosen by hash. If the rules decide no URL or all alike, the rest get
    that verdict, ``allow`` without any. Returns the id, ``host``, ``path``,
    ``rule`` (null if none), ``verdict`` and ``block_score`` (null where a rule
    decides). A null URL is judged like an empty one. Other columns are not read.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    parts = pages.select(F.col(id_col).alias("id"), url.alias("url"), url_host(url).alias("host"), url_path(url).alias("path"))
    parts = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), list(rules)))
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else F.create_map().cast("map<string,string>")
    parts = parts.withColumns({"verdict": verdicts[F.col("rule")], "suffix": F.element_at(F.split("host", r"\."), -1)})
    known = parts.groupBy("suffix").agg(F.log2(F.count("*").cast("double")).alias("suffix_pages"))
    columns = _features(F.col("url"), F.col("host"), F.col("path"))
    # How common a suffix is joins as one row for each suffix.
    rows = parts.join(known, "suffix").withColumns({c: e.cast("double") for c, e in columns.items()})

    labelled = rows.where("verdict is not null").withColumn("label", (F.col("verdict") == "block").cast("double"))
    sample = labelled.orderBy(F.xxhash64("url", "id")).limit(max_rows)
    names = [*columns, "suffix_pages"]
    sample = sample.select("label", *names).cache()
    found = [r[0] for r in sample.select("label").distinct().collect()]
    if len(found) < 2:
        rest = "block" if found == [1.0] else "allow"
        judged = rows.withColumns({"guess": F.lit(rest), "block_score": F.lit(None).cast("double")})
    else:
        model = Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"),
                                 GBTClassifier(maxIter=trees, maxDepth=depth, seed=1)]).fit(sample)
        judged = model.transform(rows).withColumns({
            "guess": F.when(F.col("prediction") == 1, "block").otherwise("allow"),
            "block_score": vector_to_array("probability")[1]})
    sample.unpersist()
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", "guess").alias("verdict"),
                         F.when(F.col("rule").isNull(), F.col("block_score")).alias("block_score"))
