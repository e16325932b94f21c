"""Find credentials in texts: known forms by pattern, unknown ones by how random they look.

Patterns find assigned passwords and tokens, cloud access keys and long hexadecimal strings.
Every run of 20 or more letters, digits and signs is put to a battery of tests:

1. Its characters name its encoding, and with it an alphabet and what chance alone would give.
2. Three tests ask whether it can be random: chi-squared for an even use of the alphabet, the
   number of runs of one kind of character, and the correlation of neighbours. A string that
   fails one of them is no secret.
3. The first two statistics are compared with those of ordinary words of the same length, whose
   letters repeat more and whose kind changes less. The distance from these is the evidence.
4. The evidence of all candidates of the corpus, in bands of length, goes through the
   Benjamini-Hochberg procedure, so that at most ``FALSE_SHARE`` of the finds in a band are
   expected to be ordinary words.

All of it is DataFrame expressions. Positions are code points, from 0, with the end exclusive.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import ScratchTables

PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": r"[A-Za-z0-9+/_-]{20,256}",  # a longer run is tested in pieces
}
#: Characters that an assigned value needs.
ASSIGNED = 6
#: Least length of the first, second and further bands of candidates.
BANDS = (20, 32, 64, 128)
FALSE_SHARE = 0.01
#: Standard deviations from chance beyond which a string isn't random.
NOT_RANDOM = 3.3
#: How often the next character of an ordinary word or name is of another kind (letter case, digit, sign).
WORD_CHANGES = 0.2
#: Letters of English text, in percent, from a to z.
LETTERS = (8.17, 1.49, 2.78, 4.25, 12.70, 2.23, 2.02, 6.09, 6.97, 0.15, 0.77, 4.03, 2.41,
           6.75, 7.51, 1.93, 0.10, 5.99, 6.33, 9.06, 2.76, 0.98, 2.36, 0.15, 1.97, 0.07)

_DIGITS, _UPPER, _LOWER = string.digits, string.ascii_uppercase, string.ascii_lowercase
#: Characters of each encoding, the narrowest first. Digits alone are numbers, not a secret.
ENCODINGS = {"[0-9a-f]": _DIGITS + "abcdef", "[0-9A-F]": _DIGITS + "ABCDEF", "[A-Z2-7]": _UPPER + "234567",
             "[a-z0-9]": _DIGITS + _LOWER, "[A-Z0-9]": _DIGITS + _UPPER, "[A-Za-z0-9]": _DIGITS + _UPPER + _LOWER,
             "[A-Za-z0-9+/_-]": _DIGITS + _UPPER + _LOWER + "+/"}


def _expected(alphabet: str) -> tuple[str, float, float, float]:
    """An alphabet, how often characters change kind by chance, and how often two and three letters of words are equal."""
    kinds = [sum(c in kind for c in alphabet) / len(alphabet) for kind in (_DIGITS, _UPPER, _LOWER, "+/")]
    held = [p for c, p in zip(_LOWER, LETTERS) if c in alphabet.lower()]
    return (alphabet, 1 - sum(k * k for k in kinds), sum((p / sum(held)) ** 2 for p in held),
            sum((p / sum(held)) ** 3 for p in held))


def _encoding(text: Column) -> Column:
    """The narrowest encoding that holds all characters of ``text``, or null for a number."""
    found = F.when(text.rlike("^[0-9]+$"), None)
    for chars, alphabet in ENCODINGS.items():
        values = zip(("alphabet", "changes", "twice", "thrice"), _expected(alphabet))
        found = found.when(text.rlike(f"^{chars}+$"), F.struct(*[F.lit(v).alias(n) for n, v in values]))
    return found


def running_sum(values: Column) -> Column:
    """The sums of an integer array up to each element, in log2(size) passes."""
    steps = F.when(F.size(values) > 1, F.sequence(F.lit(0), F.ceil(F.log2(F.size(values))).cast("int")))
    shifts = F.transform(F.coalesce(steps, F.array().cast("array<int>")), lambda k: F.pow(F.lit(2), k).cast("int"))
    return F.aggregate(shifts, values, lambda sums, k: F.transform(
        sums, lambda x, i: x + F.when(i >= k, sums[i - k]).otherwise(0)))


def _spans(text: Column, found: Column, pattern: str) -> Column:
    """``start``, ``end`` and ``text`` of the matches ``found`` of a pattern."""
    between = F.slice(F.split(text, pattern, -1), 1, F.size(found))
    ends = running_sum(F.zip_with(between, found, lambda a, b: F.length(a) + F.length(b)))
    spans = F.zip_with(ends, found, lambda end, t: F.struct((end - F.length(t)).alias("start"), end.alias("end"), t.alias("text")))
    return F.when(F.size(found) > 0, spans)


def _statistics(span: Column) -> Column:
    """What the tests of one candidate need: lengths, equal pairs of characters, changes of kind and the correlation."""
    text, alphabet = F.translate(span["text"], "-_", "+/"), span["encoding"]["alphabet"]
    n, m = F.length(text), F.length(alphabet)
    counts = F.transform(F.split(alphabet, ""), lambda c: n - F.length(F.replace(text, c, F.lit(""))))
    pairs = F.aggregate(counts, F.lit(0.0), lambda total, c: total + c * (c - 1) / 2)
    kinds = F.translate(text, _DIGITS + _UPPER + _LOWER + "+/", "0" * 10 + "A" * 26 + "a" * 26 + "//")
    places = F.transform(F.split(text, ""), lambda c: F.instr(alphabet, c) - (m + 1) / 2)
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("last"))
    serial = F.aggregate(places, start, lambda s, x: F.struct((s["sum"] + s["last"] * x).alias("sum"), x.alias("last")))
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), span["encoding"].alias("encoding"),
                    n.cast("double").alias("n"), m.cast("double").alias("m"), pairs.alias("pairs"),
                    (F.length(F.regexp_replace(kinds, r"(.)\1*", "x")) - 1).alias("changes"), serial["sum"].alias("serial"))


def _evidence(s: Column) -> Column:
    """Ten times the distance of a candidate from ordinary words, in standard deviations; 0 if it isn't random."""
    n, m, words = s["n"], s["m"], s["encoding"]
    couples = n * (n - 1) / 2

    def distance(value: Column, mean: Column, variance: Column) -> Column:
        return (value - mean) / F.sqrt(variance)

    def changes(rate) -> Column:
        return distance(s["changes"], (n - 1) * rate, (n - 1) * rate * (1 - rate))

    uneven = distance(s["pairs"], couples / m, couples / m * (1 - 1 / m))  # chi-squared, as a count of equal pairs
    serial = s["serial"] * 12 / (m * m - 1) / F.sqrt(n - 1)
    random = (uneven < NOT_RANDOM) & (F.abs(changes(words["changes"])) < NOT_RANDOM) & (F.abs(serial) < NOT_RANDOM)
    twice, thrice = words["twice"], words["thrice"]
    even = -distance(s["pairs"], couples * twice,
                     couples * twice * (1 - twice) + n * (n - 1) * (n - 2) * (thrice - twice * twice))
    found = F.floor(10 * (even + changes(F.lit(WORD_CHANGES))) / math.sqrt(2)).cast("int")
    band = sum((n >= low).cast("int") for low in BANDS[1:])
    return F.struct(s["start"].alias("start"), s["end"].alias("end"), band.alias("band"),
                    F.when(random, F.greatest(F.lit(0), F.least(found, F.lit(400)))).otherwise(0).alias("evidence"))


def least_evidence(counts: dict[int, int], share: float = FALSE_SHARE) -> int:
    """The least evidence at which no more than ``share`` of the finds are expected to be ordinary words.

    ``counts`` has the number of candidates for each amount of evidence. Returns an amount that
    no candidate has if there is nothing to find.
    """
    total, found, least = sum(counts.values()), 0, max(counts, default=0) + 1
    for amount in sorted(counts, reverse=True):
        found += counts[amount]
        if amount > 0 and math.erfc(amount / 10 / math.sqrt(2)) / 2 * total <= share * found:
            least = amount
    return least


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``secrets`` of every row: its spans (kind, start, end) by start, then in the order of ``PATTERNS``.

    Null texts count as empty and have no spans. Rows are scanned one by one, so null and
    repeated ids are kept as they are. Spans of different kinds may overlap. Other columns are
    ignored. What the scan finds is written to the shared checkpoint folder before the false
    discovery control, which looks at all candidates.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(docs[id_col].alias("id"), text.alias("text"))
    rows = rows.select("id", "text", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(k) for k, p in PATTERNS.items()])
    rows = rows.select("id", *[_spans(F.col("text"), F.col(k), p).alias(k) for k, p in PATTERNS.items()])
    encoded = F.transform("random", lambda s: s.withField("encoding", _encoding(s["text"])))
    scored = F.transform(F.transform(F.filter(encoded, lambda s: s["encoding"].isNotNull()), _statistics), _evidence)
    assigned = F.filter("assign", lambda s: F.length(F.regexp_extract(s["text"], PATTERNS["assign"], 2)) >= ASSIGNED)
    scratch = ScratchTables(docs.sparkSession)
    rows = scratch.keep(rows.select("id", assigned.alias("assign"), "access", "hex", scored.alias("random")))

    counts = [{} for _ in BANDS]
    found = rows.select(F.explode("random").alias("s")).groupBy("s.band", "s.evidence").count()
    for band, evidence, n in found.collect():  # a few hundred rows at most: evidence has an upper end
        counts[band][evidence] = n
    least = F.array(*[F.lit(least_evidence(c)) for c in counts])
    kept = F.filter("random", lambda s: s["evidence"] >= least[s["band"]])

    def numbered(spans: Column, kind: int) -> Column:
        found = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))
        return F.coalesce(found, F.array().cast("array<struct<start:int,kind:int,end:int>>"))

    spans = [numbered(c, at) for at, c in enumerate((F.col("assign"), F.col("access"), F.col("hex"), kept))]
    names = F.array(*[F.lit(k) for k in PATTERNS])
    return rows.select("id", F.transform(F.array_sort(F.concat(*spans)), lambda s: F.struct(
        names[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("secrets"))
