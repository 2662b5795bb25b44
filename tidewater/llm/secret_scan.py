"""Secrets in texts: known forms, and runs of characters that look random.

Known forms are assigned passwords and tokens, access keys and long hexadecimal runs. All
other long runs of key characters go through three tests, each for the smallest encoding
that the run fits (hexadecimal, base 36, base 62 or base 64):

- a chi-squared test of how evenly the alphabet is used: ordinary names use few letters often;
- a runs test against sequences and alternations, as in ``abcdef`` or ``x-x-x-``;
- a serial correlation test against characters that follow from the one before.

Each test gives the probability of a result this close to chance if the run were *not*
random, and the largest of the three counts. Longer runs carry more evidence, so runs are
grouped by length, and each group gets the threshold that keeps the expected share of
ordinary runs among its findings below ``FALSE_SHARE`` (Benjamini and Hochberg's rule over
the whole table).

Only DataFrame functions are used.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.text import bind, scratch_table, table

FALSE_SHARE = 0.05

# Groups 1 and 2 are the name and the value. Only A to Z and a to z match in either case.
ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LEAST_VALUE = 6
# Every assigned name holds one of these; finding them is much faster than matching the pattern.
NAME_PARTS = ["passw", "secret", "token", "api"]
KEY_RUN = "[A-Za-z0-9+/_-]{20,}={0,2}"
# Both lie inside a run of key characters.
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_RUN = "[0-9a-f]{24,}"
KINDS = ["assign", "access", "hex", "random"]

# Encodings from small to large: their characters in order of value, and the chance that two
# characters of an ordinary run are equal (letters of European texts 0.065; runs with
# capitals or figures, and figures alone, are spread more evenly).
ENCODINGS = [
    (string.digits + "abcdef", 0.11),
    (string.digits + "ABCDEF", 0.11),
    (string.digits + string.ascii_lowercase, 0.06),
    (string.digits + string.ascii_uppercase, 0.06),
    (string.digits + string.ascii_uppercase + string.ascii_lowercase, 0.05),
    (string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/", 0.05),
]
# What the other two tests take for order: the share of steps that cross the middle of the
# alphabet in a sequence (or, in an alternation, that do not), and the correlation of neighbours.
ORDERED_STEPS = 0.1
ORDERED_CORRELATION = 0.7

_SPAN = "array<struct<start:int,end:int,text:string>>"
_BLOCK = 64


def running_totals(values: Column) -> Column:
    """Sum of the elements before each element. Blocks keep long arrays from taking quadratic time."""
    total = lambda a: F.aggregate(a, F.lit(0), lambda x, y: x + y)
    part = lambda b, n=F.lit(_BLOCK): F.slice(values, b * _BLOCK + 1, n)
    blocks = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _BLOCK).cast("int"))
    sums = F.transform(blocks, lambda b: total(part(b)))
    before = lambda s: F.transform(blocks, lambda b: total(F.slice(s, F.lit(1), b)))
    within = lambda starts: F.flatten(F.transform(blocks, lambda b: F.transform(
        part(b), lambda _, i: F.get(starts, b) + total(part(b, i)))))
    return F.when(F.size(values) > 0, bind(bind(sums, before), within)).otherwise(F.array().cast("array<int>"))


def found_at(text: Column, pattern: str) -> Column:
    """Matches of a pattern from left to right: (start, end, text), counted in code points."""
    def placed(found: Column) -> Column:
        # What lies between the matches gives their places.
        gaps = F.split(text, pattern, -1)
        steps = F.zip_with(found, F.slice(gaps, F.lit(2), F.size(found)), lambda m, g: F.length(m) + F.length(g))
        return bind(running_totals(steps), lambda before: F.zip_with(found, before, lambda m, b: F.struct(
            (b + F.length(F.get(gaps, F.lit(0)))).alias("start"),
            (b + F.length(F.get(gaps, F.lit(0))) + F.length(m)).alias("end"), m.alias("text"))))

    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(F.array().cast(_SPAN)))


def _inside(runs: Column, pattern: str) -> Column:
    """Matches of a pattern inside the given spans."""
    return F.flatten(F.transform(runs, lambda r: F.when(r["text"].rlike(pattern), F.transform(
        found_at(r["text"], pattern), lambda m: F.struct(
            (r["start"] + m["start"]).alias("start"), (r["start"] + m["end"]).alias("end"), m["text"].alias("text"))))
        .otherwise(F.array().cast(_SPAN))))


def _upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z``; at least a third below 0."""
    tail = lambda x: F.exp(-x * x / 2) / 12 + F.exp(-2 * x * x / 3) / 4
    return F.when(z > 0, tail(z)).otherwise(1 - tail(z))


def uniformity(values: Column, base: int, alike: float) -> Column:
    """Chance of an alphabet use this even in an ordinary run, by the chi-squared statistic.

    In an ordinary run the statistic follows a non-central chi-squared law whose shift grows
    with the length; its cube root is close to a normal value.
    """
    n = F.size(values)
    squares = F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(base - 1)), lambda v: F.size(
        F.filter(values, lambda x: x == v))), F.lit(0.0), lambda total, count: total + count * count)
    statistic = squares * base / n - n
    shift = n * (base * alike - 1)
    mean = shift + (base - 1)
    spread = 2 * (mean + shift) / (9 * mean * mean)
    return _upper_tail((1 - spread - F.pow(statistic / mean, 1 / 3)) / F.sqrt(spread))


def steps_across(values: Column, base: int) -> Column:
    """Chance of this many steps across the middle of the alphabet in a sequence or an alternation."""
    n = F.size(values) - 1
    high = F.transform(values, lambda v: v >= base // 2)
    crossed = F.size(F.filter(F.zip_with(F.slice(high, F.lit(1), n), F.slice(high, F.lit(2), n),
                                         lambda a, b: a != b), lambda x: x))
    return _upper_tail((F.least(crossed, n - crossed) - n * ORDERED_STEPS)
                       / F.sqrt(n * (ORDERED_STEPS * (1 - ORDERED_STEPS))))


def serial_correlation(values: Column) -> Column:
    """Chance of so weak a correlation of neighbours in a run where each follows from the last."""
    n = F.size(values)
    mean = F.aggregate(values, F.lit(0.0), lambda total, v: total + v) / n

    def correlation(centred: Column) -> Column:
        total = lambda a: F.aggregate(a, F.lit(0.0), lambda x, y: x + y)
        products = F.zip_with(F.slice(centred, F.lit(1), n - 1), F.slice(centred, F.lit(2), n - 1), lambda a, b: a * b)
        return F.coalesce(F.try_divide(total(products), total(F.transform(centred, lambda v: v * v))), F.lit(1.0))

    found = F.least(F.abs(bind(bind(mean, lambda m: F.transform(values, lambda v: v - m)), correlation)), F.lit(0.999))
    return _upper_tail((F.atanh(F.lit(ORDERED_CORRELATION)) - F.atanh(found)) * F.sqrt(n - 3))


def chance_if_ordinary(run: Column) -> Column:
    """The largest of the three tests' probabilities, for the smallest encoding that fits a run.

    Padding at the end is left out, and ``-`` and ``_`` stand for ``+`` and ``/``. Runs
    without a letter or under 8 characters give 1.
    """
    run = F.translate(F.rtrim(run, F.lit("=")), "-_", "+/")

    def tested(alphabet: str, alike: float) -> Column:
        values = F.transform(F.split(run, ""), lambda c: F.instr(F.lit(alphabet), c) - 1)
        return bind(values, lambda v: F.greatest(
            uniformity(v, len(alphabet), alike), steps_across(v, len(alphabet)), serial_correlation(v)))

    result = F.when((F.length(run) < 8) | ~run.rlike("[A-Za-z]"), 1.0)
    for alphabet, alike in ENCODINGS:
        result = result.when(F.length(F.translate(run, alphabet, "")) == 0, tested(alphabet, alike))
    return result.otherwise(1.0)


def _of_kind(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))


def _scanned(docs: DataFrame) -> DataFrame:
    """Spans of the known forms, and the other runs with their length group and evidence."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), found_at(text, KEY_RUN).alias("runs"))
    named = reduce(Column.__or__, [F.contains(F.lower("text"), F.lit(part)) for part in NAME_PARTS])
    assigned = F.filter(F.when(named, found_at(F.col("text"), ASSIGNED)).otherwise(F.array().cast(_SPAN)),
                        lambda m: F.length(F.regexp_extract(m["text"], ASSIGNED, 2)) >= LEAST_VALUE)
    known = [assigned, _inside(F.col("runs"), ACCESS_KEY), _inside(F.col("runs"), HEX_RUN)]
    rows = rows.select("doc_id", "runs", F.concat(*map(_of_kind, known, KINDS)).alias("known"))
    other = F.filter("runs", lambda r: ~F.exists("known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
    # Evidence in tenths of a power of ten.
    evidence = lambda p: F.least(F.floor(-10 * F.log10(F.greatest(p, F.lit(1e-10)))), F.lit(100)).cast("int")
    return rows.select("doc_id", "known", F.transform(other, lambda r: F.struct(
        r["start"].alias("start"), r["end"].alias("end"),
        F.floor(F.log2(r["end"] - r["start"])).cast("int").alias("group"),
        evidence(chance_if_ordinary(r["text"])).alias("evidence"))).alias("runs"))


def _least_evidence(scanned: DataFrame, false_share: float) -> dict[int, int]:
    """Evidence that a run of each length group needs; groups without findings are left out."""
    counts = (scanned.select(F.explode("runs").alias("r")).groupBy("r.group", "r.evidence")
              .agg(F.count(F.lit(1)).alias("runs")))
    group = Window.partitionBy("group")
    findings = F.sum("runs").over(group.orderBy(F.desc("evidence")))
    counts = counts.select("group", "evidence", findings.alias("findings"), F.sum("runs").over(group).alias("all"))
    enough = counts.where(F.pow(F.lit(10.0), -F.col("evidence") / 10) * F.col("all") <= false_share * F.col("findings"))
    return {r[0]: r[1] for r in enough.groupBy("group").agg(F.min("evidence")).collect()}


def secret_spans(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """Secrets in each row of ``docs``: its ``doc_id`` and ``spans`` (start, kind, end), in order.

    ``kind`` is a position in KINDS; places count code points, and ``end`` is exclusive. A
    random run that touches a known form isn't listed again. NULL and empty texts have no
    spans, repeated rows stay, and other columns are left out.
    """
    path = scratch_table(docs.sparkSession, "secret-runs")
    _scanned(docs).write.parquet(path)
    scanned = docs.sparkSession.read.parquet(path)
    least = _least_evidence(scanned, false_share)
    # One entry for each doubling of the length.
    needed = F.create_map(*[F.lit(x) for pair in least.items() for x in pair]) if least else F.create_map().cast("map<int,int>")
    random = F.filter("runs", lambda r: F.coalesce(r["evidence"] >= F.try_element_at(needed, r["group"]), F.lit(False)))
    return scanned.select("doc_id", F.array_sort(F.concat("known", _of_kind(random, "random"))).alias("spans"))


def _listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the secrets in each row of the ``documents`` table."""
    found = secret_spans(table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    known = F.filter("spans", lambda s: s["kind"] != KINDS.index("random"))
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
        count("random").alias("n_random"))
