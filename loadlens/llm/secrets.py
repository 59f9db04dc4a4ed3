"""Secrets in texts: known patterns, and strings that a battery of randomness tests takes for keys.

Patterns find keys by what stands around or in front of them. Other keys look like nothing but chance.
Every long enough string of digits, letters and signs is matched to the encoding whose alphabet holds
it, and three tests ask whether it could be uniform noise in that encoding: chi-squared over the
alphabet, runs of its lower and upper half, and correlation of neighbours. Strings that fail are
names, paths and numbers. How small a p-value counts as failing is set for each range of lengths by
the Benjamini-Hochberg rule over the whole corpus, which bounds the share of true noise among them.

All of it is column expressions. A match's place comes from the lengths of the parts between marks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from loadlens.llm.columns import bind, free_prefix
from loadlens.sources.tables import read_table

#: Known patterns. Of an assignment, the value after the sign must have LEAST_VALUE characters.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
LEAST_VALUE = 6

#: Strings that the tests look at, and the encodings they are matched to, the first that fits.
CANDIDATE = r"[A-Za-z0-9+/_-]{18,}"
ENCODINGS = {
    "0123456789abcdef": "[0-9a-f]*",
    "0123456789ABCDEF": "[0-9A-F]*",
    "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ": "[A-Z2-7]*",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ": "[A-Z0-9]*",
    "0123456789abcdefghijklmnopqrstuvwxyz": "[a-z0-9]*",
    "+-/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz": ".*",
}
#: Strings without a digit or of digits only are words and numbers, not keys.
NOT_PLAIN = r"[0-9].*[A-Za-z]|[A-Za-z].*[0-9]"

#: Share of true noise allowed among the strings that are dismissed.
FALSE_SHARE = 0.01

#: Code points per block in which long texts are cut to take pieces out of them.
BLOCK = 512

_MARK, _OTHER = "\ue000", "\x01"
_SPANS = "array<struct<start:bigint,end:bigint,value:string>>"


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each value of an array combined with all before it, as in a running sum.

    Every turn doubles how many values an entry covers, so the work stays near the array's length.
    """
    turns = F.sequence(F.lit(0), F.floor(F.log2(F.greatest(F.size(values) - 1, F.lit(1)))).cast("int"))

    def double(seen: Column, turn: Column) -> Column:
        reach = F.call_function("shiftleft", F.lit(1), turn)
        return F.transform(seen, lambda x, i: F.when(i < reach, x).otherwise(combine(x, F.get(seen, i - reach))))

    return F.aggregate(turns, values, double)


def matches(text: Column, pattern: str) -> Column:
    """Start, end (exclusive, in code points) and value of all matches of a pattern, leftmost first."""
    marked = F.regexp_replace(F.translate(text, _MARK, _OTHER), pattern, f"{_MARK}$0{_MARK}")

    def placed(parts: Column) -> Column:
        ends = running(F.transform(parts, lambda p: F.length(p).cast("bigint")), lambda a, b: a + b)
        spans = F.zip_with(parts, ends, lambda p, end: F.struct((end - F.length(p)).alias("start"), end.alias("end"), p.alias("value")))
        return F.filter(spans, lambda s, i: i % 2 == 1)

    return F.when(text.rlike(pattern), bind(F.split(marked, _MARK), placed)).otherwise(F.array()).cast(_SPANS)


def apart_from(spans: Column, others: Column) -> Column:
    """The ``spans`` that touch none of the ``others``.

    Both are put in one order, the others by start and the spans by end. A span is touched if an
    other one before it ends after the span's start.
    """
    def events(group: Column, at: str, is_other: bool) -> Column:
        return F.transform(group, lambda s: F.struct(s[at].alias("at"), F.lit(is_other).alias("other"), s["start"].alias("start"), s["end"].alias("end")))

    def untouched(ordered: Column) -> Column:
        reach = running(F.transform(ordered, lambda e: F.when(e["other"], e["end"]).otherwise(F.lit(0))), F.greatest)
        free = F.zip_with(ordered, reach, lambda e, r: F.when(~e["other"] & (r <= e["start"]), F.struct(e["start"].alias("start"), e["end"].alias("end"))))
        return F.filter(free, lambda s: s.isNotNull())

    mixed = F.sort_array(F.concat(events(spans, "end", False), events(others, "start", True)))
    plain = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    return F.when((F.size(spans) == 0) | (F.size(others) == 0), plain).otherwise(bind(mixed, untouched))


def normal_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (not below 0), to half a percent of itself."""
    return F.exp(-z * z / 2) / (1.64 * z + F.sqrt(0.76 * z * z + 4))


def noise_chance(value: Column, alphabet: str) -> Column:
    """The least p-value of the three tests that ``value`` is uniform over ``alphabet``, for having tried three."""
    k, n = len(alphabet), F.length(value).cast("double")
    squares = F.aggregate(F.array(*map(F.lit, alphabet)), F.lit(0.0),
                          lambda total, c: total + F.pow(n - F.length(F.replace(value, c, F.lit(""))), F.lit(2.0)))
    spread = 2 / (9 * (k - 1))
    uneven = (F.pow((squares * k / n - n) / (k - 1), F.lit(1 / 3)) - (1 - spread)) / spread**0.5

    halves = F.translate(value, alphabet, "0" * (k // 2) + "1" * (k - k // 2))
    ones = F.length(F.replace(halves, F.lit("0"), F.lit(""))).cast("double")
    both = 2 * ones * (n - ones)
    runs = F.regexp_count(halves, F.lit("0+|1+"))
    odd_runs = F.when(both > n, F.abs(runs - both / n - 1) / F.sqrt(both * (both - n) / (n * n * (n - 1)))).otherwise(F.sqrt(n))

    places = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(alphabet), c).cast("double") - (k + 1) / 2)
    products = F.zip_with(F.slice(places, 1, F.length(value) - 1), F.slice(places, 2, F.length(value) - 1), lambda a, b: a * b)
    tied = F.abs(F.aggregate(products, F.lit(0.0), lambda total, x: total + x)) / (F.sqrt(n - 1) * (k * k - 1) / 12)
    return F.least(F.lit(1.0), 3 * F.least(normal_tail(F.greatest(uneven, F.lit(0.0))), 2 * normal_tail(odd_runs), 2 * normal_tail(tied)))


def candidates(text: Column) -> Column:
    """Strings that may be keys, with their chance of being noise: start, end, band (of lengths) and p."""
    def judged(span: Column) -> Column:
        chance = F.lit(None).cast("double")
        for alphabet, fits in reversed(ENCODINGS.items()):
            chance = F.when(span["value"].rlike(f"^{fits}$"), noise_chance(span["value"], alphabet)).otherwise(chance)
        return F.struct(span["start"].alias("start"), span["end"].alias("end"),
                        F.floor(2 * F.log2(F.length(span["value"]))).cast("int").alias("band"), chance.alias("p"))

    return F.transform(F.filter(matches(text, CANDIDATE), lambda s: s["value"].rlike(NOT_PLAIN)), judged)


def dismissal_levels(found: DataFrame, false_share: float = FALSE_SHARE) -> dict[int, float]:
    """The p-value for each band of lengths up to which strings are dismissed, from all candidates.

    P-values are counted in steps of a tenth of a power of ten down to 1e-30, so that the driver gets a
    few hundred counts per band and no band is sorted.
    """
    step = F.ceil(10 * F.log10(F.greatest("p", F.lit(1e-30)))).cast("int")
    counts = found.groupBy("band", step.alias("step")).count().orderBy("band", "step").collect()
    total: dict[int, int] = {}
    for r in counts:
        total[r.band] = total.get(r.band, 0) + r["count"]
    levels, seen = {}, dict.fromkeys(total, 0)
    for r in counts:
        seen[r.band] += r["count"]
        if 10 ** (r.step / 10) <= false_share * seen[r.band] / total[r.band]:
            levels[r.band] = 10 ** (r.step / 10)
    return levels


def find_secrets(docs: DataFrame, into: str = "secrets") -> DataFrame:
    """All rows and columns of ``docs`` with, in the column ``into``, the spans found in ``text``.

    A span has start, rank, end and kind: the known patterns' names, in their order, and ``random`` for
    strings that pass for noise and don't touch a span of a pattern. Spans are sorted by start and
    rank. Null and empty texts have none, and repeated rows are each searched.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    levels = dismissal_levels(docs.select(F.explode(candidates(text)).alias("c")).select("c.band", "c.p"))

    def known(kind: str, rank: int) -> Column:
        found = matches(text, PATTERNS[kind])
        if kind == "assign":
            found = F.filter(found, lambda s: F.length(F.regexp_extract(s["value"], PATTERNS[kind], 2)) >= LEAST_VALUE)
        return F.transform(found, lambda s: span(s, rank, kind))

    def span(s: Column, rank: int, kind: str) -> Column:
        return F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"))

    def dismissed(c: Column) -> Column:
        out = F.lit(False)
        for band, p in levels.items():
            out = F.when(c["band"] == band, c["p"] <= p).otherwise(out)
        return out

    patterns = F.concat(*[known(kind, rank) for rank, kind in enumerate(PATTERNS)])
    by_pattern = f"{free_prefix(docs)}known"
    kept = docs.withColumn(by_pattern, patterns)
    noise = bind(F.filter(candidates(text), lambda c: ~dismissed(c)), lambda left: apart_from(left, F.col(by_pattern)))
    both = F.concat(by_pattern, F.transform(noise, lambda c: span(c, len(PATTERNS), "random")))
    return kept.withColumn(into, F.array_sort(both)).drop(by_pattern)


def redact(docs: DataFrame, stand_in: str = "[secret]") -> DataFrame:
    """``docs`` with ``stand_in`` for every stretch of text that secrets cover, and n_chars, if there, to match.

    All rows and columns stay, and texts without secrets stay as they are.
    """
    spans, text = f"{free_prefix(docs)}secrets", F.col("text")

    def cut(blocks: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / BLOCK).cast("int")
            around = F.array_join(F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1), "")
            return F.substr(around, (start % BLOCK + 1).cast("int"), (end - start).cast("int"))

        def pieces(reach: Column) -> Column:
            def piece(s: Column, i: Column) -> Column:
                covered = F.coalesce(F.get(reach, i - 1), F.lit(0))
                return F.when((i > 0) & (s["start"] < covered), "").otherwise(F.concat(between(covered, s["start"]), F.lit(stand_in)))
            rest = F.substr(text, (F.element_at(reach, -1) + 1).cast("int"))
            return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

        return bind(running(F.transform(spans, lambda s: s["end"]), F.greatest), pieces)

    clean = bind(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0)), cut)
    found = find_secrets(docs, spans).withColumn("text", F.when(F.size(spans) > 0, clean).otherwise(text))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))
    return found.select(*docs.columns)


def list_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of ``documents`` with counts, a digest and a list of the secrets in it."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    known = F.filter("secrets", lambda s: s["kind"] != "random")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, PATTERNS), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
