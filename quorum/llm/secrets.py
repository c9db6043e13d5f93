"""Search for credentials in texts: known forms, and strings too random to be words."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# kind: pattern, group that is measured, its least length
FORMS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# A text without a match of these has none of the form: they only save time.
HINTS = {"assign": r"(?i:passw|secret|token|api_?key)", "access": "AKIA", "hex": "[0-9a-f]{24}"}
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# Matches whose positions are summed up together.
BLOCK = 256
# Character classes of a candidate and the entropy in bits that a window of it must reach.
CLASSES = {"hex": ("^[0-9a-fA-F]+$", 3.0), "base64": ("^[A-Za-z0-9+/_=-]+$", 3.9)}
# Never random: words, numbers, file paths and the usual placeholders.
ALLOWED = (r"^[A-Za-z]+$", r"^[0-9_=-]+$", r"^[a-z0-9]+(/[a-z0-9]+)+$", r"(?i)example|placeholder|changeme|xxxx")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def sums_before(values: Column) -> Column:
    """For each of the values the sum of all before it.

    Spark copies an array to append to it, so sums are taken within blocks first, and then over the
    blocks' totals.
    """
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("found"))
    running = lambda numbers: F.aggregate(numbers, none, lambda s, n: F.struct((s["at"] + n).alias("at"), F.array_append(s["found"], s["at"]).alias("found")))
    first = F.when(F.size(values) > 0, F.sequence(F.lit(1), F.size(values), F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))
    shifted = lambda blocks: F.zip_with(blocks, running(F.transform(blocks, lambda b: b["at"]))["found"], lambda b, before: F.transform(b["found"], lambda n: n + before))
    return F.flatten(once(F.transform(first, lambda i: running(F.slice(values, i, F.lit(BLOCK)))), shifted))


def spans(text: Column, kind: str, pattern: str, hint: str) -> Column:
    """Leftmost matches that do not overlap: ``array<struct<start, end, kind, value>>``.

    Positions are counted in code points: a match starts after the gaps and matches before it.
    """
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    cut = once(hits, lambda hits: F.zip_with(F.slice(gaps, F.lit(1), F.size(hits)), hits, lambda gap, hit: F.struct(F.char_length(gap).alias("gap"), hit.alias("hit"))))

    def span(pair: Column, at: Column) -> Column:
        start = at + pair["gap"]
        return F.struct(start.alias("start"), (start + F.char_length(pair["hit"])).alias("end"), F.lit(kind).alias("kind"), pair["hit"].alias("value"))

    lengths = lambda pairs: F.transform(pairs, lambda pair: pair["gap"] + F.char_length(pair["hit"]))
    found = once(cut, lambda pairs: F.zip_with(pairs, once(lengths(pairs), sums_before), span))
    return F.when(F.regexp_like(text, F.lit(hint)), found).otherwise(F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>"))


def window_entropy(value: Column) -> Column:
    """The highest Shannon entropy, in bits, of any ``WINDOW`` neighbouring characters.

    The sum of n log n over the character counts changes only by the character that enters and the
    one that leaves; both are counted among the characters that stay.
    """
    codes = F.transform(F.filter(F.split(value, ""), lambda c: c != ""), lambda c: F.ascii(c))
    growth = lambda n: (n + 1) * F.log2(n + 1) - F.when(n > 0, n * F.log2(n)).otherwise(0.0)
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(float(WINDOW * 8)).alias("least"))

    def highest(codes: Column) -> Column:
        def step(s: Column, i: Column) -> Column:
            stay = F.slice(codes, F.greatest(i - (WINDOW - 1), F.lit(1)), F.least(i - 1, F.lit(WINDOW - 1)))
            more = lambda code: growth(F.size(stay) - F.size(F.array_remove(stay, code)))
            total = s["sum"] + more(F.get(codes, i - 1)) - F.when(i > WINDOW, more(F.get(codes, i - (WINDOW + 1)))).otherwise(0.0)
            return F.struct(total.alias("sum"), F.when(i >= WINDOW, F.least(s["least"], total)).otherwise(s["least"]).alias("least"))

        return F.aggregate(F.sequence(F.lit(1), F.size(codes)), start, step, lambda s: F.lit(math.log2(WINDOW)) - s["least"] / WINDOW)

    return once(codes, highest)


def random_strings(text: Column) -> Column:
    """Spans of kind ``entropy``: long strings whose characters look drawn at random."""
    allowed = lambda v: F.regexp_like(v, F.lit("|".join(ALLOWED)))
    (hexadecimal, hex_bits), (_, bits) = CLASSES["hex"], CLASSES["base64"]
    found = F.filter(spans(text, "entropy", CANDIDATE, CANDIDATE), lambda s: ~allowed(s["value"]))
    return F.filter(found, lambda s: window_entropy(s["value"]) >= F.when(F.regexp_like(s["value"], F.lit(hexadecimal)), hex_bits).otherwise(bits))


def find_secrets(documents: DataFrame) -> DataFrame:
    """Spans of likely credentials: ``doc_id, forms, found``.

    Both are ``array<struct<start, end, kind, value>>``, positions in code points, ends exclusive.
    ``forms`` holds assignments to names such as password or token, access key ids, and long
    hexadecimal strings, sorted by start and then in this order. ``found`` adds the strings of high
    entropy. NULL and empty texts have none; each input row gives one result row.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def form(kind: str) -> Column:
        pattern, group, least = FORMS[kind]
        return F.filter(spans(F.col("text"), kind, pattern, HINTS[kind]), lambda s: F.char_length(F.regexp_extract(s["value"], pattern, group)) >= least)

    order = F.array(*[F.lit(k) for k in (*FORMS, "entropy")])
    in_order = lambda found: F.array_sort(found, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise((F.array_position(order, a["kind"]) - F.array_position(order, b["kind"])).cast("int")))
    forms = documents.select("doc_id", text.alias("text")).select("doc_id", F.concat(*map(form, FORMS)).alias("forms"), random_strings(F.col("text")).alias("entropy"))
    return forms.select("doc_id", in_order(F.col("forms")).alias("forms"), in_order(F.concat("forms", "entropy")).alias("found"))
