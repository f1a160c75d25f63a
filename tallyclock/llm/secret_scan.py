"""Finding secrets in texts: known shapes, and strings too random to be words.

Known shapes are assignments to names like ``password``, cloud access keys and
long hexadecimal strings.  Besides them, every long token of key characters is
scanned with a sliding window: as the window moves by one character, the counts
of the two characters that change are updated, and with them the Shannon
entropy.  A token whose highest window exceeds the limit of its character class
is reported as ``random``, unless it matches the allow-list or overlaps a known
shape.  All of it runs in SQL functions.

A null text has no secrets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyclock.llm.spans import add_matches, labelled, overlapping, written
from tallyclock.tables import read_table

KEY = "A-Za-z0-9+/_.=-"
# The loops never give characters back: nothing that could need them follows.
PATTERNS = {
    "assign": rf"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*+[:=]\x20*+["']?([{KEY}]++)""",
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"(?<![0-9a-f])[0-9a-f]{24,}+",
    "random": rf"(?<![{KEY}])[{KEY}]{{20,}}+",
}
SHORTEST_ASSIGNED = 6
WINDOW = 20
ALPHABET = "0123456789abcdefABCDEFghijklmnopqrstuvwxyzGHIJKLMNOPQRSTUVWXYZ+/_.=-"
# Character classes in the order in which they are tried, with the bits per character that a window may have.
CLASSES = ((r"^[0-9a-fA-F]+$", 3.2), (r"^[0-9a-z]+$|^[0-9A-Z]+$", 3.6), (r"", 3.8))
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUIDs
    r"(?i)example|sample|placeholder|changeme|redacted|dummy",
    r"^sha(256|384|512)-",  # integrity hashes of public files
    r"^[^0-9]*$|^[^A-Za-z]*$",  # words and plain numbers
    r"0123456789|abcdefghij|ABCDEFGHIJ",
)


def highest_entropy(token: Column) -> Column:
    """The largest entropy, in bits per character, of any window of ``WINDOW`` characters of ``token``."""
    places = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    # n * log2(n) for each possible count.
    terms = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)])
    start = F.struct(
        F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"),
        places.alias("places"),
    )

    def move(state: Column, i: Column) -> Column:
        entering, leaving = F.get(state["places"], i), F.coalesce(F.get(state["places"], i - WINDOW), F.lit(0))
        old_in, old_out = F.get(state["counts"], entering - 1), F.coalesce(F.get(state["counts"], leaving - 1), F.lit(0))
        term = lambda n: F.get(terms, n)
        change = F.when(entering == leaving, 0.0).otherwise(
            term(old_in + 1) - term(old_in) + F.when(leaving > 0, term(old_out - 1) - term(old_out)).otherwise(0.0)
        )
        total = state["sum"] + change
        counts = F.transform(
            state["counts"], lambda n, k: n + (k + 1 == entering).cast("int") - (k + 1 == leaving).cast("int")
        )
        full = math.log2(WINDOW) - total / WINDOW
        return F.struct(
            counts.alias("counts"), total.alias("sum"),
            F.when(i >= WINDOW - 1, F.greatest(state["best"], full)).otherwise(state["best"]).alias("best"),
            state["places"].alias("places"),
        )

    return F.aggregate(F.sequence(F.lit(0), F.length(token) - 1), start, move, lambda state: state["best"])


def random_looking(token: Column) -> Column:
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | token.rlike(pattern)
    limit = F.lit(CLASSES[-1][1])
    for pattern, bits in reversed(CLASSES[:-1]):
        limit = F.when(token.rlike(pattern), bits).otherwise(limit)
    return F.when(allowed, False).otherwise(highest_entropy(token) > limit)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in ``docs`` (doc_id, text): arrays ``known`` and ``random`` of spans (start, end, order, kind)."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = add_matches(texts, "text", PATTERNS, {"assign": 1}).drop("text")
    assigned = F.filter("assign", lambda m: F.length(m["inner"]) >= SHORTEST_ASSIGNED)
    known = F.concat(labelled("assign", assigned, 0), labelled("access", F.col("access"), 1), labelled("hex", F.col("hex"), 2))
    ready = found.select("doc_id", F.array_sort(known).alias("known"), F.col("random").alias("tokens"))
    new = F.filter(
        "tokens", lambda m: F.when(overlapping(m["start"], m["end"], F.col("known")), False).otherwise(random_looking(m["found"]))
    )
    return ready.select("doc_id", "known", labelled("random", new, 3).alias("random"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document."""
    found = find_secrets(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(written(F.col("known")), 256).alias("base_sha256"),
        written(F.array_sort(F.concat("known", "random"))).alias("spans"),
        F.size("random").cast("long").alias("n_random"),
    )
