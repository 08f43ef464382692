"""URL filter: host and path rules, and boosted trees for what no rule decides.

The labelled examples are URLs whose host names a kind of site that is never
wanted, against all others.  The trees never see the words, only lexical
features of a URL, so they also judge hosts with words that no list has: lengths, depth, share of digits, entropy, number of
parameters, and how common and how deep URLs of its host's suffix are.  Everything is
built-in SQL functions and MLlib.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inningcast.llm.common import read_table
from inningcast.session import ensure_checkpoint_dir, materialise

# (host, path prefix, verdict); a rule fits its host and all subdomains, the longest wins.
RULES: tuple[tuple[str, str, str], ...] = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

# Parts of host names that mark betting, adult, spam and advertising sites.
UNWANTED = ("casino", "poker", "bets", "betting", "adult", "porn", "xxx", "spam", "ads", "adserver")

LEXICAL = ("url_length", "host_length", "path_length", "depth", "labels", "digits", "hyphens", "entropy",
           "parameters", "suffix_share", "suffix_depth")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without a scheme."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return F.translate(part(r"(?s)^.*?://([^/?#]*)"), _UPPER, _LOWER), part(r"(?s)^.*?://[^/?#]*([^?#]*)")


def _rule(rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest rule that fits columns host and path, as (length, rule, verdict)."""
    every = F.array(*[F.struct(F.lit(len(h + p)).alias("length"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"),
                               F.lit(h).alias("host"), F.lit(p).alias("path")) for h, p, v in rules])
    fits = lambda r: ((F.col("host") == r["host"]) | F.endswith("host", F.concat(F.lit("."), r["host"]))) & F.startswith(
        F.col("path"), r["path"])
    return F.array_max(F.filter(every, fits))


def _entropy(text: str) -> Column:
    """Bits per character over letters, digits and the usual marks."""
    size = F.greatest(F.length(text), F.lit(1))
    total = F.lit(0.0)
    for c in _LOWER + "0123456789-._/":
        share = (F.length(text) - F.length(F.replace(F.col(text), F.lit(c), F.lit("")))) / size
        total = total - F.when(share > 0, share * F.log2(share)).otherwise(0.0)
    return total


def _features(urls: DataFrame) -> DataFrame:
    """Lexical features of columns url, host and path; null counts as empty."""
    count = lambda text, pattern: F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(pattern)).cast("double")
    length = lambda text: F.coalesce(F.length(text), F.lit(0)).cast("double")
    return (urls.withColumn("whole", F.concat("host", "path"))
            .withColumns({
                "url_length": length("url"), "host_length": length("host"), "path_length": length("path"),
                "depth": count("path", "/[^/]"), "labels": count("host", r"[^.]+"),
                "digits": count("whole", "[0-9]") / F.greatest(length("whole"), F.lit(1.0)),
                "hyphens": count("host", "-"), "entropy": _entropy("whole"), "parameters": count("url", "[?&][^=&]+="),
            }).drop("whole"))


def judge_urls(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
               rules: tuple[tuple[str, str, str], ...] = RULES, training_urls: int = 20_000, trees: int = 20,
               depth: int = 4, threshold: float = 0.5, unwanted: tuple[str, ...] = UNWANTED) -> DataFrame:
    """Verdict on every row's URL: (id, host, path, rule, verdict, score).

    The trees are fitted on up to ``training_urls`` distinct URLs, taken in hash
    order and labelled by the parts of their host names; suffix figures cover
    all URLs.  ``score`` is the trees' probability of a block.  If all labels are
    alike, there is nothing to learn and undecided URLs are allowed.  A null URL
    or one without ``://`` has an empty host and path.  Repeated rows stay.
    """
    spark = pages.sparkSession
    host, path = split_url(F.col(url_column))
    urls = (pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), host.alias("host"), path.alias("path"))
            .withColumn("decided", _rule(rules)).withColumn("suffix", F.substring_index("host", ".", -1)))
    blocked = F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, unwanted))).cast("double")
    suffixes = urls.groupBy("suffix").agg(F.count("*").alias("n"), F.avg(F.length("path")).alias("suffix_depth"))
    suffixes = materialise(suffixes, "url_suffixes")
    everything = suffixes.agg(F.sum("n")).first()[0] or 1
    suffixes = suffixes.select("suffix", (F.col("n") / everything).alias("suffix_share"), "suffix_depth")
    described = _features(urls).join(suffixes, "suffix")

    labelled = (described.filter("host <> ''").select("url", *LEXICAL, blocked.alias("label"))
                .dropDuplicates(["url"]).orderBy(F.xxhash64("url")).limit(training_urls))
    assembler = VectorAssembler(inputCols=list(LEXICAL), outputCol="features")
    labelled = materialise(labelled.coalesce(1), "labelled_urls")
    classes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(classes) == 2:
        # Both labels weigh the same, however many URLs have them.
        weight = F.when(F.col("label") == 1, 0.5 / classes[1.0]).otherwise(0.5 / classes[0.0]) * sum(classes.values())
        ensure_checkpoint_dir(spark)
        model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, seed=7, weightCol="weight").fit(
            assembler.transform(labelled.withColumn("weight", weight)))
        scored = (model.transform(assembler.transform(described))
                  .withColumn("score", vector_to_array("probability")[1]))
    else:
        scored = described.withColumn("score", F.lit(0.0))
    verdict = F.coalesce("decided.verdict", F.when(F.col("score") >= threshold, "block").otherwise("allow"))
    return scored.select(F.col("id").alias(id_column), "host", "path", F.col("decided.rule").alias("rule"),
                         verdict.alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block for the URL of every page."""
    return judge_urls(read_table(spark, root, "pages").select("page_id", "url"))
