"""Personal data in texts: patterns propose spans, checksums confirm, context words adjust the score.

Everything is a column expression. A pattern's matches come from
``regexp_extract_all`` and the text between them from ``split`` by the same
pattern, so the lengths of both give each match's position in one pass.

Patterns are written so that a match costs time in proportion to its length even
in hostile texts: repeats are possessive, and a run of letters or digits is tried
from its start only.

Two sets of spans result. The base rules take e-mail addresses, IPv4 addresses,
payment cards (Luhn) and international phone numbers by form and check alone.
Further spans are proposed loosely and kept at a score of 0.5 or more: a form and
its checksum give a first score and a telling word shortly before the span raises
it. They are cards that stand in a longer run of digit groups, bank accounts
(IBAN, mod 97), phone numbers without a country code, and access tokens.

A NULL or empty text has no spans. Repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
GROUPED_CARD = r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9])"
LOCAL_PHONE = r"(?<![0-9+.)-])\(?[0-9]{2,5}\)?[\x20/-][0-9]{3,4}[\x20-][0-9]{3,4}(?![0-9])"
TOKEN = r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+(?![A-Za-z0-9_-])"

# Words that, shortly before a span, speak for its kind.
CONTEXT = {
    "card": r"(?i)card|visa|master|amex|credit|payment",
    "iban": r"(?i)iban|account|konto|cuenta|compte|bank",
    "phone": r"(?i)phone|tel|mobile|call|fax|tél|móvil",
    "token": r"(?i)token|secret|passw|api.?key|bearer|credential",
}
CONTEXT_CHARS = 30
# Matches that are listed together.
BLOCK = 256


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the digits of a string pass the Luhn check."""
    figures = F.transform(F.split(F.reverse(number), ""), lambda d: d.cast("int"))
    added = F.transform(figures, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(added, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def mod97(account: Column) -> Column:
    """Whether an IBAN leaves 1 modulo 97, its first four characters moved to the end and letters counted from 10."""
    compact = F.regexp_replace(account, " ", "")
    turned = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
    values = F.transform(F.split(turned, ""), lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55))
    return F.aggregate(values, F.lit(0), lambda a, v: (a * F.when(v > 9, 100).otherwise(10) + v) % 97) == 1


def between(value: Column, low: int, high: int) -> Column:
    return F.length(value).between(low, high)


def located(text: Column, pattern: str, valid: Callable[[Column], Column] = lambda value: F.lit(True), context: bool = False) -> Column:
    """The valid matches of a pattern as structs: ``value``, ``start`` and ``end`` in code points, and the text shortly ``before`` it.

    Matches are checked before they are listed, and listed in blocks: adding one to a list copies
    the list, so a single long one would cost the square of its length.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    span_type = "struct<value:string,start:int,end:int,before:string>"
    none, no_blocks = F.array().cast(f"array<{span_type}>"), F.array().cast(f"array<array<{span_type}>>")
    last = lambda *parts: F.right(F.concat(*parts), F.lit(CONTEXT_CHARS)) if context else F.lit("")

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        before = last(done["tail"], pair["gap"])
        span = F.struct(pair["value"].alias("value"), start.alias("start"), end.alias("end"), before.alias("before"))
        full = F.size(done["open"]) >= BLOCK
        return F.struct(
            end.alias("at"),
            last(done["tail"], pair["gap"], pair["value"]).alias("tail"),
            F.when(full, F.concat(done["blocks"], F.array(done["open"]))).otherwise(done["blocks"]).alias("blocks"),
            F.when(valid(pair["value"]), F.concat(F.when(full, none).otherwise(done["open"]), F.array(span))).when(full, none).otherwise(done["open"]).alias("open"),
        )

    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), found.alias("value")), lambda p: p["value"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), no_blocks.alias("blocks"), none.alias("open"))
    spans = F.aggregate(pairs, start, step, lambda done: F.flatten(F.concat(done["blocks"], F.array(done["open"]))))
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(none)


def _scored(kind: str, spans: Column, score: float, context: float, offset: Column | int = 0) -> Column:
    """Spans of one kind with a score, higher by ``context`` if a telling word stands shortly before."""
    raised = lambda s: F.when(F.regexp_like(s["before"], F.lit(CONTEXT[kind])), context).otherwise(0.0) if kind in CONTEXT else F.lit(0.0)
    return F.transform(
        spans,
        lambda s: F.struct(
            F.lit(kind).alias("kind"), (s["start"] + offset).alias("start"), (s["end"] + offset).alias("end"), (F.lit(score) + raised(s)).alias("score")
        ),
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Each document's spans of personal data, by kind and start.

    Returns ``doc_id``, ``base`` (spans of the base rules) and ``spans`` (those and
    the further ones): arrays of structs ``kind``, ``start``, ``end`` (code points,
    end exclusive) and ``score`` (0 to 1). Kinds come in the order email, ip, card,
    phone, iban, token.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    n_digits = lambda value, low, high: between(digits(value), low, high)
    # Part of a number that begins with a country code.
    continued = lambda s: F.regexp_like(s["before"], F.lit(r"\+[0-9\x20().-]*$"))
    found = docs.select(
        "doc_id",
        located(text, EMAIL).alias("email"),
        located(text, IP, lambda value: F.forall(F.split(value, r"\."), _octet)).alias("ip"),
        located(text, CARD, lambda value: F.length(digits(value)) >= 13, context=True).alias("digit_runs"),
        located(text, PHONE, lambda value: n_digits(value, 9, 15), context=True).alias("phone"),
        located(text, IBAN, mod97, context=True).alias("iban"),
        F.filter(located(text, LOCAL_PHONE, context=True), lambda s: ~continued(s)).alias("local_phone"),
        located(text, TOKEN, lambda value: F.regexp_like(value, F.lit("[0-9]")) & F.regexp_like(value, F.lit("[A-Za-z]")), context=True).alias("token"),
    )
    is_card = lambda s: between(digits(s["value"]), 13, 19) & luhn(digits(s["value"]))
    within = lambda run: _scored(
        "card", F.transform(F.filter(located(run["value"], GROUPED_CARD), is_card), lambda s: s.withField("before", run["before"])), 0.6, 0.3, run["start"]
    )
    kept = lambda spans: F.filter(spans, lambda s: s["score"] >= 0.5)
    found = found.select(
        "doc_id",
        _scored("email", F.col("email"), 0.9, 0.0).alias("email"),
        _scored("ip", F.col("ip"), 0.8, 0.0).alias("ip"),
        _scored("card", F.filter("digit_runs", is_card), 0.7, 0.3).alias("card"),
        F.flatten(F.transform(F.filter("digit_runs", lambda s: ~is_card(s)), within)).alias("inner_card"),
        _scored("phone", F.col("phone"), 0.7, 0.3).alias("phone"),
        kept(_scored("phone", F.col("local_phone"), 0.3, 0.4)).alias("local_phone"),
        _scored("iban", F.col("iban"), 0.7, 0.3).alias("iban"),
        kept(_scored("token", F.col("token"), 0.3, 0.4)).alias("token"),
    )
    in_order = lambda a, b: F.array_sort(F.concat(a, b))
    return found.select(
        "doc_id",
        F.concat("email", "ip", "card", "phone").alias("base"),
        F.concat("email", "ip", in_order("card", "inner_card"), in_order("phone", "local_phone"), "iban", "token").alias("spans"),
    )


def _octet(part: Column) -> Column:
    """Whether a run of digits is at most 255, whatever its leading zeros."""
    return F.regexp_like(part, F.lit("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def personal_data_digests(docs: DataFrame) -> DataFrame:
    """Each document's number of base spans by kind, the SHA-256 of their list, and all spans as ``kind:start:end``."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return find_personal_data(docs).select(
        "doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )
