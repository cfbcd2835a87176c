"""Find credentials in texts and tell live-looking ones from widely copied examples.

Candidates come from patterns, as code-point spans. The value of each is hashed, and the whole corpus then tells how
many owners and how many repositories carry the same value: an example key from a manual turns up everywhere, while a
real credential stays with one owner. Everything is built from column functions.

A null text has no spans. Repeated rows count as further places of the same value. A null owner or repository counts
as one more owner or repository. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import read_documents, settled

#: Kind, pattern, group that holds the secret value, and the least length of that value. Where the whole match is one
#: run of characters, the pattern itself asks for the length; an assignment with a short value still uses up its text.
PATTERNS = (
    ("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
    ("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 15),
    ("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----", 0, 1),
)
BASE_KINDS = ("assign", "access", "hex")
#: A value that at least so many owners share is an example that people copy.
EXAMPLE_OWNERS = 3
SPANS_TYPE = "array<struct<start:int,kind_no:int,kind:string,stop:int,value_hash:string>>"


def _spans_of(text: Column, number: int) -> Column:
    """Spans of one kind. A text is its matches and the pieces between them in turn, so lengths give positions."""
    kind, pattern, group, least = PATTERNS[number]
    none = F.array().cast(SPANS_TYPE)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), values.alias("value"))

    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["gap"])
        stop = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(number).alias("kind_no"), F.lit(kind).alias("kind"),
                        stop.alias("stop"), F.sha2(part["value"], 256).alias("value_hash"))
        kept = F.when(F.length(part["value"]) >= least, F.array(span)).otherwise(none)
        return F.struct(stop.alias("at"), F.concat(seen["spans"], kept).alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda seen: seen["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def secret_spans(text: Column) -> Column:
    """All credential spans of a text, by start and then kind."""
    return F.sort_array(F.concat(*[_spans_of(text, k) for k in range(len(PATTERNS))]))


def judged_spans(found: DataFrame, owner: Column, repository: Column) -> DataFrame:
    """Add to every row of `found` (materialised, with `spans`) the spans whose values look live.

    `live` holds the spans whose value fewer than EXAMPLE_OWNERS owners share; `most_owners` and `most_repositories`
    are the widest spread of any value in the row. Rows without spans get an empty list and zeros.
    """
    rows = found.withColumn("row_no", F.monotonically_increasing_id())
    hits = rows.select("row_no", owner.alias("owner"), repository.alias("repository"), F.explode("spans").alias("span"))
    name = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("?"))
    spread = hits.groupBy(F.col("span.value_hash").alias("value_hash")).agg(
        F.count_distinct(name("owner")).alias("owners"), F.count_distinct(name("repository")).alias("repositories"))
    judged = (hits.join(spread, F.col("span.value_hash") == F.col("value_hash"))
              .groupBy("row_no").agg(
                  F.sort_array(F.collect_list(F.when(F.col("owners") < EXAMPLE_OWNERS, F.col("span")))).alias("live"),
                  F.max("owners").alias("most_owners"), F.max("repositories").alias("most_repositories")))
    return (rows.join(judged, "row_no", "left").drop("row_no")
            .withColumn("live", F.coalesce("live", F.array().cast(SPANS_TYPE)))
            .fillna(0, ["most_owners", "most_repositories"]))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document: counts by kind, the spans, and how far their values are spread over the corpus."""
    found = settled(docs.select("doc_id", "source", "lang", secret_spans(F.col("text")).alias("spans")))
    judged = judged_spans(found, F.col("source"), F.concat_ws("/", "source", "lang"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return judged.select(
        "doc_id", *[of(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"),
        F.size("live").alias("n_live"), "most_owners", "most_repositories")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The same documents with every live-looking credential overwritten by asterisks; examples stay readable.

    Texts without candidates pass straight through, so only the few others are held back for the corpus-wide count.
    """
    marked = docs.select(F.struct("*").alias("document"), secret_spans(F.col("text")).alias("spans"))
    text = F.col("document.text")
    suspects = settled(marked.where(F.size("spans") > 0))

    def cover(done: Column, span: Column) -> Column:
        start, stop = F.greatest(done["at"], span["start"]), F.greatest(done["at"], span["stop"])
        plain = F.substring(text, done["at"] + 1, start - done["at"])
        return F.struct(stop.alias("at"), F.concat(done["text"], plain, F.repeat(F.lit("*"), stop - start)).alias("text"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    rest = lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text)))
    masked = judged_spans(suspects, F.col("document.source"), F.concat_ws("/", "document.source", "document.lang")).withColumn(
        "document", F.col("document").withField("text", F.aggregate("live", begin, cover, rest)))
    plain = marked.where(F.coalesce(F.size("spans"), F.lit(0)) == 0)
    return plain.select("document.*").union(masked.select("document.*"))


def secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document of the corpus, with how widely each value is shared."""
    return find_secrets(read_documents(spark, base_dir))
