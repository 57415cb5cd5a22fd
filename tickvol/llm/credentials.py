"""Find credentials: known patterns, and strings that pass for random.

Patterns find assigned passwords and tokens, access key ids and long hexadecimal
strings. Other candidates are long unbroken strings that mix letters and digits, alone
or as the value of any name.
From its characters each one's encoding is inferred, and a battery tests whether its
values look random in it: chi-squared uniformity, a runs test and serial correlation.
What passes is then held against the corpus's own characters: the likelihood ratio
between random and ordinary text bounds the chance that ordinary text looks so, and
falls with length. A false-discovery threshold over all candidates of about the same
length decides which are reported.

Null and empty texts hold nothing; equal texts get equal spans; an empty table gives
an empty table.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvol.llm.rows import map_rows, select_texts, stored

KINDS = ("assign", "access", "hex")
RANDOM = "random"
ASSIGN = re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
#: An equals sign is padding only at the end: what follows one is a string of its own, as in name=value.
CANDIDATE = re.compile(r"""(?x) (?<![A-Za-z0-9+/_-]) (?=[A-Za-z+/_-]*[0-9])
 (?: [A-Za-z0-9+/_-]{20,}+ (?: =++ (?![A-Za-z0-9+/_-]) )? | (?: [A-Za-z0-9+/_-]{19}= | [A-Za-z0-9+/_-]{18}== ) (?![A-Za-z0-9+/_=-]) )""")

#: Alphabets a random string may be written in, narrowest first.
ENCODINGS = {
    "hex": "0123456789abcdef", "upper hex": "0123456789ABCDEF",
    "base32": string.ascii_uppercase + "234567", "base36": string.digits + string.ascii_lowercase,
    "upper base36": string.digits + string.ascii_uppercase, "base62": string.digits + string.ascii_letters,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "url base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
}
#: A random string fails a test of the battery with this probability.
REJECTED = 0.001
#: Share of reported strings that may be ordinary text.
FALSE_DISCOVERIES = 0.001
#: Longest string whose tests are worth more characters; the false-discovery strata end there too.
LENGTH_CLASSES = (24, 32, 48, 64, 128)

SPAN = "struct<kind:string,start:int,end:int>"


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of the known patterns, by start and then kind."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(spans)]


def encoding_of(token: str) -> str | None:
    """The narrowest alphabet that holds all characters."""
    used = set(token.rstrip("="))
    return next((alphabet for alphabet in ENCODINGS.values() if used <= set(alphabet)), None)


def looks_random(token: str, alphabet: str) -> bool:
    """Whether no test of the battery rejects that the token is random in its alphabet."""
    place = {c: i for i, c in enumerate(alphabet)}
    x = np.array([place[c] for c in token.rstrip("=")], float)
    n, size = len(x), len(alphabet)
    bins = max(2, min(8, n // 5))
    counts = np.bincount((x * bins // size).astype(int), minlength=bins)
    expected = np.bincount(np.arange(size) * bins // size, minlength=bins) * n / size
    chi = float(((counts - expected) ** 2 / expected).sum())
    z_chi = ((chi / (bins - 1)) ** (1 / 3) - (1 - 2 / (9 * (bins - 1)))) / math.sqrt(2 / (9 * (bins - 1)))
    high = x >= size / 2
    up, down = int(high.sum()), int(n - high.sum())
    if not up or not down:
        return False
    mean = 2 * up * down / n + 1
    z_runs = (1 + int((high[1:] != high[:-1]).sum()) - mean) / math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    spread = x.std()
    z_serial = math.sqrt(n) * float(((x[1:] - x.mean()) * (x[:-1] - x.mean())).mean()) / spread**2 if spread else math.inf
    tail = lambda z: math.erfc(abs(z) / math.sqrt(2))
    return math.erfc(z_chi / math.sqrt(2)) / 2 >= REJECTED and min(tail(z_runs), tail(z_serial)) >= REJECTED


def surprise(token: str, alphabet: str, log_share: np.ndarray) -> float:
    """Log of the likelihood ratio between random characters and the corpus's own.

    Ordinary text exceeds x with a chance of exp(-x) at most.
    """
    codes = np.frombuffer(token.rstrip("=").encode(), np.uint8)
    own = np.frombuffer(alphabet.encode(), np.uint8)
    within = np.logaddexp.reduce(log_share[own])
    return float((-math.log(len(alphabet)) - log_share[codes] + within).sum())


def outside(matches: Iterator[re.Match], spans: list[tuple[str, int, int]]) -> Iterator[re.Match]:
    """The matches that overlap none of the spans, both in order of their starts."""
    i = reached = 0
    for m in matches:
        while i < len(spans) and spans[i][1] < m.end():
            reached = max(reached, spans[i][2])
            i += 1
        if reached <= m.start():
            yield m


def find_candidates(texts: DataFrame) -> DataFrame:
    """Known patterns of every text, and the other strings worth testing."""

    def run(batches):
        for batch in batches:
            spans, strings = [], []
            for text in batch["text"]:
                own = secret_spans(text)
                spans.append([dict(zip(("kind", "start", "end"), s)) for s in own])
                strings.append([{"start": m.start(), "end": m.end(), "token": m[0]} for m in outside(CANDIDATE.finditer(text), own)])
            yield {"doc_id": batch["doc_id"], "spans": spans, "strings": strings}

    kind = texts.schema["doc_id"].dataType.simpleString()
    return map_rows(texts, f"doc_id {kind}, spans array<{SPAN}>, strings array<struct<start:int,end:int,token:string>>", run)


def character_shares(texts: DataFrame) -> np.ndarray:
    """Log share of each ASCII character in the corpus; every character counts once more than it occurs."""

    def run(batches):
        for batch in batches:
            counts = sum((np.bincount(np.frombuffer(t.encode(), np.uint8), minlength=256) for t in batch["text"]), np.zeros(256, int))
            yield {"code": list(range(128)), "n": counts[:128].tolist()}

    counts = np.ones(256)
    for row in map_rows(texts, "code int, n long", run).groupBy("code").agg(F.sum("n").alias("n")).collect():
        counts[row["code"]] += row["n"]
    return np.log(counts / counts.sum())


def tested_strings(found: DataFrame, log_share: np.ndarray) -> DataFrame:
    """Candidates that pass the battery, with their surprise and length class."""

    def run(batches):
        for batch in batches:
            out = []
            for strings in batch["strings"]:
                alphabets = [encoding_of(s["token"]) for s in strings]
                out.append([
                    {"start": s["start"], "end": s["end"], "surprise": surprise(s["token"], a, log_share),
                     "stratum": sum(len(s["token"]) > n for n in LENGTH_CLASSES)}
                    for s, a in zip(strings, alphabets) if a and looks_random(s["token"], a)
                ])
            yield {"doc_id": batch["doc_id"], "spans": batch["spans"], "tested": out}

    kind = found.schema["doc_id"].dataType.simpleString()
    return map_rows(found, f"doc_id {kind}, spans array<{SPAN}>, tested array<struct<start:int,end:int,surprise:double,stratum:int>>", run)


def thresholds(found: DataFrame, tested: DataFrame) -> list[float]:
    """Benjamini-Hochberg: the least surprise reported, for each length class.

    Works on counts by rounded surprise, so only a short histogram reaches the driver.
    """
    classes = range(len(LENGTH_CLASSES) + 1)
    stratum = sum((F.length("s.token") > n).cast("int") for n in LENGTH_CLASSES)
    all_strings = found.select(F.explode("strings").alias("s")).groupBy(stratum.alias("stratum")).count()
    total = {r["stratum"]: r["count"] for r in all_strings.collect()}
    steps = tested.select(F.explode("tested").alias("t")).groupBy(
        F.col("t.stratum").alias("stratum"), F.greatest(F.lit(0), F.least(F.lit(500), F.floor("t.surprise"))).alias("floor")
    ).count().collect()
    least = [math.inf for _ in classes]
    for k in classes:
        above = 0
        for step, n in sorted(((r["floor"], r["count"]) for r in steps if r["stratum"] == k), reverse=True):
            above += n
            if math.exp(-step) * total[k] <= FALSE_DISCOVERIES * above:
                least[k] = float(step)
    return least


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's known patterns (``spans``) and further random strings (``added``)."""
    texts = select_texts(docs, id_col, text_col)
    found = stored(find_candidates(texts), "secrets")
    tested = tested_strings(found, character_shares(texts))
    least = F.array(*map(F.lit, thresholds(found, tested)))
    kept = F.filter("tested", lambda t: t["surprise"] >= F.get(least, t["stratum"]))
    return tested.select(
        "doc_id", "spans", F.transform(kept, lambda t: F.struct(F.lit(RANDOM).alias("kind"), t["start"].alias("start"), t["end"].alias("end"))).alias("added")
    )
