"""Finding personal data in texts: known shapes, and identifiers discovered from their contexts.

Known shapes are e-mail addresses, IP addresses, payment card numbers and phone
numbers.  They are the seeds: the words next to them are patterns.  Every token
that may name someone, as it has a digit, an @ or an underscore between other
characters, is an instance of the patterns around it.  Every known shape has a
digit or an @, so all of them teach their patterns.  A pattern's score is the
share of its instances that are personal data, an instance's score the chance
that one of its patterns is right; the two are computed from each other a few
times.  Tokens that no shape knows but that well-scored patterns surround are
reported as ``context``.  All of it runs in SQL functions, on sums by pattern and
instance, so frequent words cost no more than rare ones.

A null text has no personal data.  Repeated rows are searched alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclock.llm.spans import add_matches, labelled, overlapping, written
from tallyclock.llm.staging import staged
from tallyclock.tables import read_table

# The loops never give characters back, and a match begins where a run of its
# characters does or where the last match ended, so long runs are read once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Underscores that a token begins with, and any marks that it ends with, do not make it an identifier.
    "token": (
        r"(?<![^\x20\x09-\x0D])(?:[^\x20\x09-\x0D0-9@_]++|(?<![^\x20\x09-\x0D_])_++|[@_]++(?![^\x20\x09-\x0D]))*+"
        r"[0-9@_][^\x20\x09-\x0D]*+"
    ),
}
KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
# Instances that a pattern is assumed to have beyond those seen, none of them personal.
PRIOR = 2.0
ACCEPTED = 0.9


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        parts = F.transform(F.split(found, r"\."), lambda p: F.ltrim(p, F.lit("0")))
        return F.forall(parts, lambda p: F.when(F.length(p) > 3, False).otherwise(F.coalesce(p.try_cast("int"), F.lit(0)) <= 255))
    if kind == "card":
        return F.length(digits(found)).between(13, 19) & F.call_function("luhn_check", digits(found))
    if kind == "phone":
        return F.length(digits(found)).between(9, 15)
    return F.lit(True)


def valid_matches(kind: str) -> Column:
    return F.filter(kind, lambda m: valid(kind, m["found"]))


def first_word(text: Column) -> Column:
    return F.regexp_extract(text, r"^[\x20\x09-\x0D]*+([^\x20\x09-\x0D]++)", 1)


def neighbours(token: Column, i: Column) -> Column:
    """The words before and after a token, marked ``<`` and ``>``.

    They are sought between the tokens next to it, however far away these are, so a
    whole text is read a fixed number of times.
    """
    before = F.concat(F.coalesce(F.get("token", i - 1)["found"], F.lit("")), token["before"])
    following = F.get("token", i + 1)
    after = F.coalesce(F.concat(following["before"], following["found"]), F.substring(F.col("text"), token["end"] + 1, F.length("text")))
    return F.array(F.concat(F.lit("<"), F.lower(F.reverse(first_word(F.reverse(before))))), F.concat(F.lit(">"), F.lower(first_word(after))))


def scan(docs: DataFrame) -> DataFrame:
    """For each row: ``known`` spans, and ``tokens`` that may be identifiers, their places, neighbours and whether they are known."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = add_matches(texts, "text", PATTERNS)
    known = [labelled(kind, valid_matches(kind), i) for i, kind in enumerate(KINDS)]
    ready = found.select("doc_id", "text", "token", F.concat(*known).alias("known"))
    tokens = F.transform(
        "token",
        lambda m, i: F.struct(
            m["start"].alias("start"), m["end"].alias("end"), m["found"].alias("instance"),
            neighbours(m, i).alias("patterns"),
            overlapping(m["start"], m["end"], F.col("known")).alias("seed"),
        ),
    )
    return ready.select("doc_id", F.monotonically_increasing_id().alias("row"), "known", tokens.alias("tokens"))


def discovered(occurrences: DataFrame) -> DataFrame:
    """Instances, unknown by shape, that the patterns around them mark as personal data.

    ``occurrences`` has instance, patterns and seed; the result one column, instance.
    """
    edges = staged(
        occurrences.select("instance", "seed", F.explode("patterns").alias("pattern")).where("length(pattern) > 1")
        .groupBy("instance", "pattern").agg(F.count("*").alias("times"), F.max("seed").alias("seed")),
        "pattern-instances",
    )
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for _ in range(ROUNDS):
        patterns = scored.groupBy("pattern").agg((F.sum(F.col("times") * F.col("score")) / (F.sum("times") + PRIOR)).alias("trust"))
        instances = edges.join(patterns, "pattern").groupBy("instance").agg(
            F.when(F.max("seed"), 1.0).otherwise(1 - F.exp(F.sum(F.log1p(-F.col("trust"))))).alias("score")
        )
        scored = edges.join(instances, "instance")
    return scored.where((F.col("score") >= ACCEPTED) & ~F.col("seed")).select("instance").distinct()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in ``docs`` (doc_id, text): arrays ``known`` and ``context`` of spans (start, end, order, kind)."""
    scanned = staged(scan(docs), "scanned")
    occurrences = scanned.select("row", F.inline("tokens"))
    new = (
        occurrences.where("not seed").join(discovered(occurrences), "instance")
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end", F.lit(len(KINDS)).alias("order"), F.lit("context").alias("kind")))).alias("context"))
    )
    return scanned.join(new, "row", "left").select("doc_id", "known", F.coalesce("context", F.filter("known", lambda s: F.lit(False))).alias("context"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document."""
    found = find_personal_data(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *[count(k) for k in KINDS],
        F.sha2(written(F.col("known")), 256).alias("base_sha256"),
        written(F.concat("known", "context")).alias("spans"),
        F.size("context").cast("long").alias("n_context"),
    )
