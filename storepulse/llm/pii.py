"""Personal data in text: patterns propose spans, checksums confirm them, and words nearby raise their score.

Everything is built from column functions.  A pattern's matches are marked in
the text, which is then cut at the marks, so that pieces alternate between
plain text and matches and their lengths give the positions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Code points that Unicode keeps for internal use mark where matches begin and end.
OPEN, CLOSE, STAND_IN = "\ufdd0", "\ufdd1", "\ufdd2"
#: Characters before and after a match in which context words count.
NEARBY = 40
#: Positions are summed up in runs of so many pieces, so that texts full of matches stay cheap.
RUN = 256
CONTEXT_BONUS = 0.4
LEAST_SCORE = 0.5


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def digit_count(low: int, high: int) -> Callable[[Column], Column]:
    return lambda value: F.length(digits(value)).between(low, high)


def byte_parts(value: Column) -> Column:
    """Every part between dots is a number up to 255."""
    return value.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(\.|$)){4}$")


def luhn(value: Column) -> Column:
    """16 to 19 digits whose Luhn sum is a multiple of ten."""
    number = F.reverse(digits(value))
    places = F.sequence(F.lit(1), F.greatest(F.length(number), F.lit(1)))

    def summed(total: Column, place: Column) -> Column:
        digit = F.coalesce(F.substring(number, place, F.lit(1)).try_cast("int"), F.lit(0))
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return digit_count(16, 19)(value) & (F.aggregate(places, F.lit(0), summed) % 10 == 0)


def mod_97(value: Column) -> Column:
    """The account number, its first four characters moved to the end and letters read as 10 to 35, leaves 1 over 97."""
    number = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substring(number, F.lit(5), F.length(number)), F.substring(number, 1, 4))

    def remainder(rest: Column, place: Column) -> Column:
        code = F.ascii(F.substring(turned, place, F.lit(1)))
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(turned), F.lit(1))), F.lit(0), remainder) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` never gives back what it has taken, so long runs of similar
    characters cost no more than others.  A text without ``needs`` is not
    searched.  ``score`` counts without context words nearby.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    needs: str
    score: float
    context: str


#: Characters of an account number by country, as the IBAN registry and the countries outside it that use the format set them.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def iban_pattern() -> str:
    """Account numbers as long as their country's are, so that a match ends where the number does and not in the words after it."""
    numbers = (rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?+[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_LENGTHS.items())
    return rf"(?<![A-Za-z0-9])(?:{'|'.join(numbers)})(?![A-Za-z0-9])"


KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda value: F.lit(True), "@", 0.9, "mail|contact|write|kontakt|correo|courriel"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", byte_parts, ".", 0.6, "ip|host|server|address|adresse|login"),
    Kind("card", r"[0-9](?:[\x20-]?+[0-9])++", luhn, "", 0.8, "card|visa|master|credit|karte|tarjeta|carte"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", digit_count(8, 15), "+", 0.7, "phone|tel|call|mobile|anruf|llama|appel"),
    Kind("iban", iban_pattern(), mod_97, "", 0.8, "iban|account|bank|konto|cuenta|compte"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda value: ~value.rlike("^(000|666|9)|-00-|-0000$"), "-", 0.3, "ssn|social|security"),
)


def running_totals(values: Column) -> Column:
    """0, the first value, the first two values' sum, and so on."""
    return F.aggregate(values, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))


def starts_of(pieces: Column) -> Column:
    """Where each piece starts in the text, in code points."""
    runs = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / RUN).cast("int")),
        lambda i: F.transform(F.slice(pieces, i * RUN + 1, F.lit(RUN)), F.length),
    )
    before = running_totals(F.transform(runs, lambda run: F.aggregate(run, F.lit(0), lambda a, b: a + b)))

    def shifted(run: Column, first: Column) -> Column:
        return F.transform(running_totals(run), lambda at: at + first)

    # Each run's totals end where the next run starts; the last entry of all is the text's end.
    starts = F.zip_with(runs, F.slice(before, F.lit(1), F.size(runs)), lambda run, first: F.slice(shifted(run, first), F.lit(1), F.size(run)))
    return F.flatten(starts)


def with_pieces(text: Column, kind: Kind) -> Column:
    """The text cut at the pattern's matches, which stand at odd places; null where there are none."""
    marked = F.regexp_replace(text, kind.pattern, f"{OPEN}$0{CLOSE}")
    return F.when(text.contains(kind.needs), marked)


def cut(marked: Column) -> Column:
    return F.when(marked.contains(OPEN), F.split(marked, f"[{OPEN}{CLOSE}]"))


def unmarked(text: Column) -> Column:
    """The text without this module's own marks; each becomes another code point of their kind."""
    return F.when(text.contains(OPEN) | text.contains(CLOSE), F.translate(text, OPEN + CLOSE, STAND_IN * 2)).otherwise(text)


def score_of(pieces: Column, place: Column, kind: Kind) -> Column:
    """The match's score; null where its checksum fails."""
    before, after = F.get(pieces, place - 1), F.get(pieces, place + 1)
    nearby = F.lower(F.concat(F.substring(before, -NEARBY, NEARBY), F.lit(" "), F.substring(after, 1, NEARBY)))
    bonus = F.when(nearby.rlike(rf"\b({kind.context})"), CONTEXT_BONUS).otherwise(0.0)
    return F.when(kind.valid(F.get(pieces, place)), F.least(F.lit(kind.score) + bonus, F.lit(1.0)))


def find_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS, least: float = LEAST_SCORE) -> DataFrame:
    """Each row's ``doc_id`` and ``spans``: structs of ``kind``, ``start``, ``end``, ``value`` and ``score``.

    Positions count code points of the whole text; ``end`` is exclusive.
    Spans come in the order of ``kinds``, then by start, and those scored below
    ``least`` are left out.  A null or empty text has no spans.  Rows are
    treated one by one, repeated ones too, and other columns are not read.
    """
    found = docs.select("doc_id", unmarked(F.coalesce(F.col("text"), F.lit(""))).alias("text"))
    found = found.select("doc_id", *(with_pieces(F.col("text"), kind).alias(kind.name) for kind in kinds))
    found = found.select("doc_id", *(cut(F.col(kind.name)).alias(kind.name) for kind in kinds))
    found = found.select("doc_id", *(F.struct(F.col(x.name).alias("pieces"), starts_of(F.col(x.name)).alias("starts")).alias(x.name) for x in kinds))
    return found.select("doc_id", F.concat(*(spans_of(kind, least) for kind in kinds)).alias("spans"))


def spans_of(kind: Kind, least: float) -> Column:
    pieces, starts = F.col(kind.name)["pieces"], F.col(kind.name)["starts"]

    def span(place: Column) -> Column:
        value, start = F.get(pieces, place), F.get(starts, place)
        end = start + F.length(value)
        score = score_of(pieces, place, kind)
        return F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), value.alias("value"), score.alias("score"))

    spans = F.filter(F.transform(F.sequence(F.lit(1), F.size(pieces) - 2, F.lit(2)), span), lambda x: x["score"] >= least)
    return F.when(pieces.isNotNull(), spans).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int,value:string,score:double>>"))


def hide_personal_data(docs: DataFrame, kinds: tuple[Kind, ...] = KINDS, least: float = LEAST_SCORE) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, as in ``<email>``.

    Each kind is looked for in what the kinds before it left.  All rows and
    other columns stay as they are; a null text stays null.
    """
    pieces = "pieces"
    while pieces in map(str.lower, docs.columns):
        pieces += "_"
    hidden = docs.withColumn("text", unmarked(F.col("text")))
    for kind in kinds:
        hidden = hidden.withColumn(pieces, with_pieces(F.col("text"), kind))
        hidden = hidden.withColumn(pieces, cut(F.col(pieces)))
        joined = F.array_join(replaced(F.col(pieces), kind, least), "")
        hidden = hidden.withColumn("text", F.coalesce(joined, F.col("text"))).drop(pieces)
    return hidden


def replaced(pieces: Column, kind: Kind, least: float) -> Column:
    """The pieces, with the kind's name for each match that counts."""
    return F.transform(pieces, lambda x, at: F.when((at % 2 == 1) & (score_of(pieces, at, kind) >= least), F.lit(f"<{kind.name}>")).otherwise(x))
