"""Judges urls by written rules and, where none fits, by a logistic regression on their characters.

The regression reads hashed runs of three to five characters of host and path and is fitted on a small table of labelled
urls. Everything runs in Spark's own operators.

Defined results: a null url, or one without ``://``, has an empty host and path and no rule; repeated urls are judged alike;
existing columns named like the added ones are replaced.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grimoire.sources.tables import read_table

# (verdict, host, path): a rule holds for the host and its subdomains where the path starts like the rule's.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Labelled hosts; all are made up, from words of everyday sites and of advertising. None is taken from a table that is judged.
WANTED = """
village-school chemistry-notes garden-club open-maps bird-watching railway-society town-council math-lessons cooking-at-home
art-gallery music-archive public-records science-today film-review book-corner river-walks mountain-huts local-farmers
language-course astronomy-club old-postcards sailing-blog woodwork-tips city-transport health-service family-doctor law-library
data-portal code-examples linux-guide physics-forum poetry-page museum-online free-software best-practices online-dictionary
buy-local bank-of-england games-workshop link-road adult-education meteo encyclopedia newspaper parliament university
orchestra kindergarten observatory botanics geology philosophy dictionary recipes gazette harbour forest bicycle pottery
history theatre weather kitchen travel nature culture letters gardening printing knitting fishing painting photography
""".split()
_THEMES = """
village chemistry garden maps bird railway town mathematics cooking art music science film book river mountain farm language astronomy
sailing wood city health family law data linux physics poetry history theatre weather travel nature bicycle pottery philosophy
""".split()
_KINDS = "school club society news museum library forum journal guide notes archive review lessons blog council project".split()
_BAIT = "cheap free best buy win hot online discount instant easy cash real top mega fast secret".split()
_GOODS = """
pills meds viagra cialis pharmacy casino poker slots jackpot betting bets loans credit-now payday porn sex xxx cams escorts dating-girls
replica-watches followers likes backlinks link-exchange spam seo-links torrents warez cracks keygen lottery prizes bitcoin-doubler
""".split()


def _paired(names: list[str], others: list[str]) -> list[str]:
    """Each name with four different others, twice before and twice after it."""
    pick = lambda k, n: others[(5 * k + 3 * n + 3) % len(others)]
    return [h for k, w in enumerate(names) for h in (f"{pick(k, 0)}-{w}", f"{pick(k, 1)}-{w}", f"{w}-{pick(k, 2)}", f"{w}-{pick(k, 3)}")]


WANTED += [h for h in _paired(_THEMES, _KINDS) if h not in WANTED]
UNWANTED = _paired(_GOODS, _BAIT)
# Forms that both kinds of site share, so that they carry no weight.
FORMS = [
    (a, b)
    for a in ("", "www.", "m.", "blog.")
    for b in (".example.com/en/12", ".example.net/fr/450.html", ".example.org/", ".example.com/de/7/", ".example.net/es/3")
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path."""
    find = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(find(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), find(2)


def fitting_rule(host: Column, path: Column, rules: tuple = RULES) -> tuple[Column, Column]:
    """The longest fitting rule as text, and its verdict; both null where none fits."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name, verdict = F.when(fits, rule_host + rule_path).otherwise(name), F.when(fits, kind).otherwise(verdict)
    return name, verdict


def character_runs(host: Column, path: Column) -> Column:
    """Runs of three to five characters; host and path are told apart by the slash between them."""
    text = F.concat(F.lit("^"), host, path, F.lit("$"))
    runs = [
        F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(text) - (n - 1))), lambda i, n=n: F.substring(text, i, F.lit(n)))
        for n in (3, 4, 5)
    ]
    return F.concat(*runs)


def fit_urls(labelled: DataFrame) -> PipelineModel:
    """labelled: url, label (1 for unwanted)."""
    hashing = HashingTF(inputCol="_runs", outputCol="_features", numFeatures=1 << 18, binary=True)
    regression = LogisticRegression(
        featuresCol="_features", labelCol="label", predictionCol="_unwanted", probabilityCol="_p", rawPredictionCol="_raw",
        regParam=0.002, standardization=False, maxIter=40,
    )
    rows = labelled.select(F.col("label").cast("double").alias("label"), character_runs(*url_parts(F.col("url"))).alias("_runs"))
    return Pipeline(stages=[hashing, regression]).fit(rows.coalesce(1))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """Every labelled host in every common form: url, label."""
    hosts = ",".join(f"('{h}', {label})" for label, own in ((0, WANTED), (1, UNWANTED)) for h in own)
    form = F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in FORMS]))
    rows = spark.sql(f"select * from values {hosts} as t(host, label)").withColumn("form", form)
    return rows.select(F.concat(F.lit("http://"), "form.a", "host", "form.b").alias("url"), "label")


def judge_urls(pages: DataFrame, labelled: DataFrame, url: str = "url", rules: tuple = RULES) -> DataFrame:
    """Adds host, path, rule and verdict (allow or block)."""
    host, path = url_parts(F.col(url))
    rows = pages.withColumn("_parts", F.struct(host.alias("host"), path.alias("path")))
    rows = rows.withColumn("_runs", character_runs(F.col("_parts.host"), F.col("_parts.path")))
    judged = fit_urls(labelled).transform(rows)
    rule, verdict = fitting_rule(F.col("_parts.host"), F.col("_parts.path"), rules)
    own = F.when(F.col("_unwanted") == 1, "block").otherwise("allow")
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return judged.select(
        *kept, F.col("_parts.host").alias("host"), F.col("_parts.path").alias("path"), rule.alias("rule"), F.coalesce(verdict, own).alias("verdict")
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for the url of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, labelled_urls(spark)).select("page_id", "host", "path", "rule", "verdict")
