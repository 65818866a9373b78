"""Secrets in texts: known forms by pattern, unknown ones by entropy.

Beside assignments, access keys and long hexadecimal strings, a candidate string is
taken for a secret when the Shannon entropy of some window of it is as high as random
characters of its class would give. The entropy slides along by counts: each step
takes out the character that leaves the window and adds the one that enters.
Everything is a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Patterns by kind, in the order in which ties are listed, with the least length of their last part.
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{14,}", "hex": "[0-9a-f]{16,}"}
LEAST_ASSIGNED = 12

CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Least entropy, in bits a character, of a window of 20 by the class of its string.
ENTROPY = {"hexadecimal": 3.0, "letters and digits": 3.7, "with signs": 3.7}
#: Candidates that are no secrets: identifiers in the common form with hyphens, plain words, rulers and stand-ins.
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", r"^[^0-9]*$", r"^[0-9=_+/-]*$",
           r"(?i)example|placeholder|changeme|x{6}")
#: Paths are none either: parts in small letters, then parts in digits. Only the latter may be empty.
PATH, NO_PATH = r"^[a-z_/-]*[a-z_-](/[0-9/]*)?$", "//[a-z_-]"
#: Characters by which a long candidate advances from one piece to the next.
PIECE = 128


def _matches(text: Column, kind: str, order: int, pattern: str) -> Column:
    """All matches in order, each with the number of characters between it and the one before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    pairs = F.filter(F.arrays_zip(found.alias("part"), between.alias("gap")), lambda x: x["part"].isNotNull())
    return F.transform(pairs, lambda x, k: F.struct(
        F.lit(order).alias("rank"), F.lit(kind).alias("kind"), k.alias("nth"), F.length(x["gap"]).alias("gap"), x["part"].alias("part")))


def _highest_entropy(text: Column) -> Column:
    """Highest entropy over all windows of the string, in bits a character."""
    weight = lambda n: F.when(n > 0, n * F.log2(n)).otherwise(0.0)
    count = lambda part, letter: (F.length(part) - F.length(F.replace(part, letter, F.lit("")))).cast("double")
    letters = F.split(F.substring(text, 1, WINDOW), "")
    first = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda s, c: s + weight(count(F.substring(text, 1, WINDOW), c)))

    def slide(state: Column, at: Column) -> Column:
        leaving, entering = F.substr(text, at, F.lit(1)), F.substr(text, at + WINDOW, F.lit(1))
        kept = F.substr(text, at + 1, F.lit(WINDOW - 1))
        out, into = count(kept, leaving), count(kept, entering)
        total = state["sum"] - weight(out + 1) + weight(out) - weight(into) + weight(into + 1)
        return F.struct(total.alias("sum"), F.least(state["least"], total).alias("least"))

    steps = F.when(F.length(text) > WINDOW, F.sequence(F.lit(1), F.length(text) - WINDOW)).otherwise(
        F.array().cast("array<int>"))
    least = F.aggregate(steps, F.struct(first.alias("sum"), first.alias("least")), slide, lambda s: s["least"])
    return F.log2(F.lit(float(WINDOW))) - least / WINDOW


def _random(text: Column) -> Column:
    least = F.when(text.rlike("^[0-9a-fA-F]+$"), ENTROPY["hexadecimal"]).when(
        text.rlike("^[A-Za-z0-9]+$"), ENTROPY["letters and digits"]).otherwise(ENTROPY["with signs"])
    allowed = text.rlike(PATH) & ~text.rlike(NO_PATH)
    for pattern in ALLOWED:
        allowed |= text.rlike(pattern)
    # Short overlapping pieces hold all windows, so that no step has to look through a long string.
    pieces = F.regexp_extract_all(text, F.lit(f"(?=(.{{1,{PIECE + WINDOW - 1}}})).{{1,{PIECE}}}"), F.lit(1))

    def reaches(bits: Column) -> Column:
        """Whether a window of any piece has that entropy. Few different characters can't give a high one."""
        return F.exists(pieces, lambda p: (F.length(p) >= WINDOW) & (F.log2(F.size(F.array_distinct(F.split(p, "")))) >= bits - 0.001)
                        & (_highest_entropy(p) >= bits))

    # As a variable of its own, the least entropy is worked out once, not for every piece.
    return ~allowed & F.exists(F.array(least), reaches)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(docs: DataFrame) -> DataFrame:
    """Secrets in each row of ``docs(doc_id, text, ...)``.

    Returns ``doc_id``, the number of each known form (``n_assign``, ``n_access``,
    ``n_hex``), ``base_sha256`` (of their spans as ``kind:start:end``) and ``spans`` (all
    spans, those found by ``entropy`` included). Spans count characters, the end
    exclusive, in order of start and then kind. A string found by a known form isn't
    listed again by entropy. A null or empty text has no spans. Rows are scanned one by
    one, so repeated rows, null ids and further columns make no difference.

    The time grows in proportion to the text, however long it is and however many spans
    it has: each match becomes a row, and its place comes from a running sum.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    patterns = {**PATTERNS, "entropy": CANDIDATE}
    matches = F.concat(*[_matches(text, kind, k, pattern) for k, (kind, pattern) in enumerate(patterns.items())])
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), matches.alias(
        "matches")).select("row", "doc_id", F.explode_outer("matches").alias("match")).select("row", "doc_id", "match.*").repartition("row")
    running = Window.partitionBy("row", "rank").orderBy("nth")
    end = F.sum(F.col("gap") + F.length("part")).over(running)
    spans = rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("part"))
    short = (F.col("kind") == "assign") & (F.length(F.regexp_extract("part", ASSIGN, 2)) < LEAST_ASSIGNED)
    known = (F.col("kind") != "entropy") & ~short
    before = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("row").orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, -1)
    overlaps = (F.coalesce(F.max(F.when(known, F.col("end"))).over(before), F.lit(0)) > F.col("start")) | (
        F.coalesce(F.min(F.when(known, F.col("start"))).over(after), F.col("end")) < F.col("end"))
    spans = spans.withColumn("known", known).withColumn("overlaps", overlaps)
    secret = F.when(F.col("kind") == "entropy", ~F.col("overlaps") & _random(F.col("part"))).otherwise(F.col("known"))
    span = F.struct("start", "rank", "end", "kind")
    listed = lambda which: F.array_sort(F.collect_list(F.when(which, span)))
    size = lambda kind: F.count_if(F.col("known") & (F.col("kind") == kind)).alias(f"n_{kind}")
    return spans.withColumn("secret", secret).groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), *[size(kind) for kind in PATTERNS], listed(F.col("known")).alias("base"),
        listed(F.col("secret")).alias("all")).select(
        "doc_id", *[f"n_{kind}" for kind in PATTERNS], F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
        _written(F.col("all")).alias("spans"))
