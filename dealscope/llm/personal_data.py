"""Finding personal data in texts with SQL functions only.

Patterns propose spans, checksums and ranges confirm them, and words shortly before a span
raise or lower its score.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before a span in which its context words count.
CONTEXT = 40
#: Spans below this score are dropped, except those of the basic kinds.
MIN_SCORE = 0.6

#: Characters of a bank account number by country; other countries' may have any length.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}

_ACCOUNT_REST = r"(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _mod97(found: Column) -> Column:
    """The remainder that a bank account number's check digits bring to 1."""
    plain = F.replace(found, F.lit(" "))
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    value = lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(
        c == "", rest).otherwise((rest * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97))


def _account(text: Column) -> Column:
    """The bank account number that ``text`` begins with, or null.

    Capital words and numbers may follow it after a space, so each end of a word is tried.
    Where several are right, which a known length rules out, the last one counts.
    """
    words = F.split(F.regexp_extract(text, "^[A-Z]{2}[0-9]{2}" + _ACCOUNT_REST, 0), " ")
    lengths = F.create_map(*[F.lit(x) for length, countries in ACCOUNT_LENGTHS.items()
                             for country in countries.split() for x in (country, length)])

    def right(found: Column) -> Column:
        length = F.length(F.replace(found, F.lit(" ")))
        known = F.try_element_at(lengths, F.substring(found, 1, 2))
        return (length >= 15) & (length == F.coalesce(known, length)) & (_mod97(found) == 1)

    ends = F.transform(F.sequence(F.lit(1), F.size(words)),
                       lambda n: F.array_join(F.slice(words, 1, n), " "))
    return F.try_element_at(F.filter(ends, right), F.lit(-1))


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint``: a pattern without which a text has no such data, cheap to look for. ``score``:
    that of a confirmed span without context words. ``context``: words that raise it.
    ``basic`` spans are kept whatever their score. ``whole``: for a pattern that finds only
    where spans begin, the span at the start of a text, or null.
    """

    name: str
    hint: str
    pattern: str
    confirm: object
    score: float
    context: str
    basic: bool = True
    whole: object = None


# The patterns start only where a match can start and never give back what they have taken, so
# long runs of similar characters are read once.
KINDS = (
    Kind("email", "@",
         r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9-]++"
         r"(?:\.[A-Za-z0-9-]++)*+",
         lambda x: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", ".",
         r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda x: x.rlike(rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"), 0.7, "ip|address|host"),
    Kind("card", "",
         r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}(?![ -]?[0-9])",
         lambda x: F.call_function("luhn_check", _digits(x)), 0.8, "card|visa|credit|payment"),
    Kind("phone", "+",
         r"\+[0-9][ ().0-9-]+[0-9]",
         lambda x: F.length(_digits(x)).between(9, 15), 0.7, "phone|call|tel|mobile"),
    Kind("iban", "",
         rf"(?<![A-Za-z0-9])[A-Z]{{2}}[0-9]{{2}}(?={_ACCOUNT_REST})",
         lambda x: F.lit(True), 0.9, "iban|account|bank", basic=False, whole=_account),
    Kind("national_id", "-",
         r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda x: ~x.rlike("^(000|666|9)|-00-|-0000$"), 0.4, "ssn|social security", basic=False),
)


#: Characters that the longest span of a kind with ``whole`` can have, and the one after it.
_WHOLE = 65


def _completed(text: Column, begun: Column, kind: Kind, empty: Column) -> Column:
    """The whole spans that begin at those of ``begun``, without any that begins in another."""
    def whole(span: Column) -> Column:
        found = kind.whole(F.substring(text, span["start"] + 1, F.lit(_WHOLE)))
        return F.struct(span["start"].alias("start"), found.alias("found"))

    def follow(spans: Column, span: Column) -> Column:
        free = span["start"] >= F.coalesce(F.try_element_at(spans, F.lit(-1))["end"], F.lit(0))
        end = span["start"] + F.length(span["found"])
        return F.when(span["found"].isNotNull() & free, F.concat(spans, F.array(F.struct(
            span["start"].alias("start"), end.alias("end"), span["found"].alias("found"))))
        ).otherwise(spans)

    return F.aggregate(F.transform(begun, whole), empty, follow)


def _spans(text: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind, each with its start, end and score."""
    pattern = F.lit(kind.pattern)
    # Matches and the stretches between them alternate, which gives each match its place.
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    pairs = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), matches.alias("found"))

    def follow(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(F.coalesce(end, start).alias("at"),
                        F.when(pair["found"].isNull(), state["spans"])
                        .otherwise(F.concat(state["spans"], F.array(span))).alias("spans"))

    empty = F.lit([]).cast("array<struct<start:int,end:int,found:string>>")
    placed = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), follow,
                         lambda state: state["spans"])
    if kind.whole:
        placed = _completed(text, placed, kind, empty)

    def scored(span: Column) -> Column:
        begin = F.greatest(span["start"] - CONTEXT, F.lit(0))
        before = F.lower(F.substring(text, begin + 1, span["start"] - begin))
        near = before.rlike(rf"\b(?:{kind.context})")
        unlike = before.rlike(r"\b(?:version|example|sample|test)\b")
        score = F.lit(kind.score) + F.when(near, 0.3).otherwise(0.0) - F.when(unlike, 0.3).otherwise(0.0)
        return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"),
                        span["end"].alias("end"),
                        F.round(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)), 2).alias("score"))

    found = F.transform(F.filter(placed, lambda s: F.coalesce(kind.confirm(s["found"]), F.lit(False))),
                        scored)
    if not kind.basic:
        found = F.filter(found, lambda s: s["score"] >= MIN_SCORE)
    nothing = F.lit([]).cast("array<struct<kind:string,start:int,end:int,score:double>>")
    possible = text.rlike(kind.pattern)
    if kind.hint:
        possible = F.contains(text, F.lit(kind.hint)) & possible
    return F.when(possible, found).otherwise(nothing)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``findings`` of each row: its personal data by place.

    A finding has ``kind, start, end, score``; places count code points and ends are
    exclusive. Findings of one kind never overlap, those of different kinds may. They are
    ordered by start and, where two start together, by the order of ``KINDS``. Null and
    empty texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    order = F.array(*[F.lit(k.name) for k in KINDS])
    place = lambda s: s["start"].cast("long") * len(KINDS) + F.array_position(order, s["kind"])
    return documents.select("doc_id", F.array_sort(
        F.concat(*[_spans(text, kind) for kind in KINDS]),
        lambda a, b: F.signum(place(a) - place(b)).cast("int")).alias("findings"))


def spans_text(findings: Column, kinds: tuple[str, ...] | None = None) -> Column:
    """Findings, or those of some kinds, as ``kind:start:end`` with commas between."""
    if kinds:
        findings = F.filter(findings, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(findings, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
