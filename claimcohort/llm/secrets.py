"""Find credentials in texts by their shape and by how random they look.

Three patterns name the usual shapes. Beside them, two Markov models over
single characters, one of random strings and one of ordinary identifiers,
compare every other long token: it counts as a secret if the random model
explains it better by a clear margin. All of it is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimcohort.sources.store import checkpointed

# The lookahead changes no match: it skips letters that no name starts with, which halves the time.
ASSIGN = r"""(?=[apstAPST])(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# A run of these letters that is long enough is always one whole match, so the bound can stand in the pattern.
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
TOKEN = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")
MARGIN = 0.5
PRIOR = 16.0
FIRST, LETTERS = 32, 96


def _matches(text: Column, pattern: str, kind: int, value: int = 0, least: int = 0) -> Column:
    """Matches with a group ``value`` of ``least`` characters: start, kind, end (code points) and value."""
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value)).alias("value"),
    )
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        found = F.when(F.length(part["value"]) >= least, F.array(span)).otherwise(empty)
        return F.struct(end.alias("at"), F.concat(done["spans"], found).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    return F.when(F.rlike(text, F.lit(pattern)), F.aggregate(parts, begin, step)["spans"]).otherwise(empty)


def shaped(text: Column) -> Column:
    """All matches of the three patterns."""
    return F.concat(_matches(text, ASSIGN, 0, value=2, least=6), _matches(text, ACCESS, 1, least=1), _matches(text, HEX, 2, least=1))


def _codes(value: Column) -> Column:
    return F.transform(F.split(value, ""), lambda c: F.ascii(c) - FIRST)


def _steps(value: Column) -> Column:
    """Each pair of neighbouring characters as one number."""
    codes = _codes(value)
    ahead = F.slice(codes, 2, F.greatest(F.size(codes) - 1, F.lit(0)))
    pairs = F.zip_with(F.slice(codes, 1, F.greatest(F.size(codes) - 1, F.lit(0))), ahead, lambda a, b: a * LETTERS + b)
    return F.filter(pairs, lambda p: p.between(0, LETTERS * LETTERS - 1))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of characters, from ``samples`` of (value, is_random).

    The table has ``LETTERS`` squared entries, whatever the number of samples.
    """
    steps = samples.where("value IS NOT NULL").select("is_random", F.explode(_steps(F.col("value"))).alias("step"))
    counts = steps.groupBy("step").agg(
        F.count_if("is_random").alias("r"), F.count_if(~F.col("is_random")).alias("o")
    )
    cells = samples.sparkSession.range(LETTERS * LETTERS).withColumnRenamed("id", "step")
    table = cells.join(counts, "step", "left").na.fill(0)
    table = table.withColumn("first", F.floor(F.col("step") / LETTERS)).withColumn("second", F.col("step") % LETTERS)
    for kind in ("r", "o"):
        by_first = table.groupBy("first").agg(F.sum(kind).alias(f"{kind}_first"))
        by_second = table.groupBy("second").agg(F.sum(kind).alias(f"{kind}_second"))
        table = table.join(by_first, "first").join(by_second, "second")
    totals = counts.agg(F.coalesce(F.sum("r"), F.lit(0)).alias("r"), F.coalesce(F.sum("o"), F.lit(0)).alias("o")).first()

    def log_p(kind: str) -> Column:
        """A character's share after its neighbour, drawn towards its share anywhere."""
        anywhere = (F.col(f"{kind}_second") + 0.5) / (totals[kind] + 0.5 * LETTERS)
        return F.log((F.col(kind) + PRIOR * anywhere) / (F.col(f"{kind}_first") + PRIOR))

    return [r.ratio for r in table.select("step", (log_p("r") - log_p("o")).alias("ratio")).orderBy("step").collect()]


def find_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with an array ``into`` of (start, kind, end, value) in text order.

    ``kind`` is a position in ``KINDS``; offsets count code points, the end
    excluded. Random tokens that touch a shaped secret are part of it and not
    listed again. Null and empty texts have none.
    """
    columns = [c for c in docs.columns if c != into]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(*columns).alias("row"), shaped(text).alias("base"), _matches(text, TOKEN, 3, least=1).alias("tokens"))
    table = F.lit(ratios)

    def is_random(token: Column) -> Column:
        steps = _steps(token["value"])
        score = F.aggregate(steps, F.lit(0.0), lambda s, p: s + F.element_at(table, (p + 1).cast("int")))
        apart = ~F.exists("base", lambda b: (b["start"] < token["end"]) & (token["start"] < b["end"]))
        return apart & (score > MARGIN * F.size(steps))

    spans = F.array_sort(F.concat("base", F.filter("tokens", is_random)))
    return rows.select("row.*", spans.alias(into))


def labelled_tokens(docs: DataFrame, sample_rows: int, text_col: str = "text") -> DataFrame:
    """(value, is_random) from about ``sample_rows`` documents, chosen by a hash of their texts.

    Values of shaped secrets are the random strings; long tokens of texts
    without any such secret are the ordinary identifiers.
    """
    share = min(1.0, sample_rows / max(1, docs.count()))
    text = F.coalesce(F.col(text_col), F.lit(""))
    chosen = docs.where(F.pmod(F.xxhash64(text_col), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    found = checkpointed(chosen.select(shaped(text).alias("base"), _matches(text, "[A-Za-z0-9+/_=-]{12,}", 3, least=1).alias("tokens")))
    secret = found.select(F.explode("base.value").alias("value"), F.lit(True).alias("is_random"))
    plain = found.where(F.size("base") == 0).select(F.explode("tokens.value").alias("value"), F.lit(False).alias("is_random"))
    return secret.unionByName(plain)
