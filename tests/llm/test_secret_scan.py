"""Secret scans against a search with Python's own patterns. All keys and passwords are made up for the test."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import functions as F

from tidewater.llm import secret_scan

PATTERNS = [
    re.compile(r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A),
    re.compile("AKIA[A-Z0-9]+"), re.compile("[0-9a-f]+")]
ENOUGH = [lambda m: len(m[2]) >= 6, lambda m: len(m[0]) >= 20, lambda m: len(m[0]) >= 24]


def known_forms(text):
    return sorted((m.start(), kind, m.end()) for kind, pattern in enumerate(PATTERNS)
                  for m in pattern.finditer(text or "") if ENOUGH[kind](m))


def scan(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, spans string, start int")
    return {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.secret_spans(docs).collect()}


def test_known_forms_are_found_where_they_stand(spark):
    key = "AKIA" + "X7" * 9
    hexa = "0123456789abcdef" * 3
    texts = [
        None, "", "no secret here", "PassWord: hunter22", "secret: token: abcdefgh", "password=short token='longer_1'",
        f"é漢🙂 {key} and {hexa}.", f"api_key = \"{hexa}\" x", f"APIKEY:{key}", "AKIA12 AKIAIOSFODNN7", "a" * 23, "a" * 24,
        "paſſword=abcdefgh", "token=" + "z" * 30000, "\n".join(f"{i:040x} file{i}" for i in range(700)),
        f"{key}{key} x-{hexa}-y", "passwd : 123456\npasswd : 12345", hexa + "g" + hexa]
    got = scan(spark, texts)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert [s for s in got[i] if s[1] != 3] == known_forms(text), text


def test_random_runs_are_told_from_ordinary_ones(spark):
    rng = random.Random(1)
    words = "customer invoice report session handler manager value default network storage update request".split()
    ordinary = ["_".join(rng.choices(words, k=rng.randrange(3, 8))) for _ in range(300)]
    ordinary += ["".join(w.title() for w in rng.choices(words, k=rng.randrange(4, 8))) for _ in range(300)]
    ordinary += ["x-" * 20, "=" * 40, "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", "A" * 64, "1234567890" * 4,
                 "/usr/share/applications/default/settings"]
    keys = ["".join(rng.choices(string.ascii_letters + string.digits + "+/", k=rng.choice([40, 44, 64])))
            for _ in range(60)]
    got = scan(spark, [f"see {t} there" for t in ordinary + keys])
    found = [got[i] == [(4, 3, 4 + len(t))] for i, t in enumerate(ordinary + keys)]
    assert sum(found[:len(ordinary)]) <= 0.05 * len(keys)
    assert sum(found[len(ordinary):]) >= 0.95 * len(keys)


def test_running_totals_of_long_arrays(spark):
    for n in (0, 1, 64, 65, 1000):
        values = spark.range(1).select(F.expr(f"slice(sequence(1, {n} + 1), 1, {n})").alias("v"))
        assert values.select(secret_scan.running_totals(F.col("v"))).first()[0] == [i * (i + 1) // 2 for i in range(n)]
