"""Pseudonyms that keep the format of personal numbers, dates and addresses.

Card numbers, bank account numbers, telephone numbers, social security numbers, IP
addresses, calendar dates and the local part of mail addresses are found by their
format, validated (Luhn and mod-97 check digits, octet ranges, real calendar days)
and replaced by another value of the same format. The replacement is a keyed
permutation: equal values map to equal pseudonyms in every document, however they are
punctuated, and different values never meet.

The permutation is a Feistel network over a list of digits, each with its own radix
(10 for a digit, 26 for a letter, 256 for an octet, 17 x 4297 for the 73,049 days from
1900 to 2099). Each round adds to one half of the list, digit by digit, numbers drawn
from a SHA-256 of the key, the round and the other half, modulo the radices. Adding is
invertible, so the network is a permutation of exactly the values of that format.

Everything is a Spark expression in one pass over the documents. Defined results for
odd rows: a null text stays null; an empty text stays empty; a value that fails its
validation stays as it is; rows with repeated or null ids are handled one by one; other
columns of the input are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fixtape.llm.text import let

ROUNDS = 8

#: Characters of a bank account number after the country and its two check digits.
IBAN_LENGTHS = {
    11: "NO", 12: "BE", 14: "DK FI FK FO GL NL SD", 15: "MK SI", 16: "AT BA EE KZ LT LU MN XK", 17: "CH CR HR LI LV",
    18: "BG BH DE GB GE IE ME RS VA", 19: "AE GI IL IQ OM SO TL", 20: "AD CZ ES MD PK RO SA SE SK TN VG",
    21: "AO CV LY MZ PT ST", 22: "DZ IR IS TR", 23: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    24: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 25: "BR EG PS QA UA", 26: "JO KW MU YE",
    27: "MT SC", 28: "LC", 29: "RU"}
#: A number of a known country ends after its length, whatever follows it.
IBAN = "|".join(rf"(?:{c.replace(' ', '|')})\d{{2}}(?: ?[A-Z0-9]{{4}}){{{n // 4}}}" + (rf" ?[A-Z0-9]{{{n % 4}}}" if n % 4 else "") + r"\b"
                for n, c in IBAN_LENGTHS.items())
CALLING_CODE = r"(?:\+|\b00)(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)[ .-]?(?:\(0\) ?)?"
#: Groupings of telephone numbers: North America; France (pairs); Spain (3-3-3, 3-2-2-2
#: or 2-3-2-2); an area code with a number of free length, as in Germany and Britain; and
#: international numbers in one run. A Spanish number in one run without calling code
#: looks like any other number of nine digits and stays.
PHONES = (
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
    rf"(?:{CALLING_CODE}|0)[1-9](?<pair>[ .-]?)\d\d(?:\k<pair>\d\d){{3}}",
    rf"(?:{CALLING_CODE})?[6-9]\d(?:\d(?<three>[ -])\d{{3}}\k<three>\d{{3}}|\d?(?<two>[ .-])\d{{2,3}}\k<two>\d\d\k<two>\d\d)",
    rf"(?:{CALLING_CODE}\(?|\(?0)[1-9]\d{{1,4}}(?:\) ?| ?[/-] ?| )(?:\d{{2,4}}(?: \d{{2,4}}){{1,3}}|\d{{4,9}}(?:-\d{{1,5}})?)",
    r"\+[1-9]\d{7,14}",
)

#: Formats in order of precedence. Look-arounds keep a match from starting or ending
#: inside a longer number; possessive quantifiers keep long runs linear.
FORMATS = {
    "mail": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "iban": rf"\b(?:{IBAN})",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "date": r"(?<![\d/.-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![/-]?\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": "(?<![\\d+])(?:" + "|".join(rf"(?:{p})(?!\d)" for p in PHONES) + ")",
    "card": r"(?<!\d)(?:\d{4}(?<gap>[ -])(?:\d{4}\k<gap>\d{4}\k<gap>\d{4}|\d{6}\k<gap>\d{5})|\d{13,19})(?!\d)",
}
ANY_FORMAT = "|".join(f"(?:{p})" for p in FORMATS.values())


def permute(digits: Column, radices: Column, key: str) -> Column:
    """Keyed permutation of a list of digits; ``digits[i]`` stays below ``radices[i]``."""
    half = F.floor(F.size(digits) / 2).cast("int")
    part = lambda a, first: F.slice(a, 1, half) if first else F.slice(a, half + 1, F.size(a) - half)

    def one_round(state: Column, number: Column) -> Column:
        seed = F.concat_ws(",", F.lit(key), number, F.size(digits), F.array_join(
            F.transform(state["b"], lambda x: x.cast("string")), ","))
        return let(F.sha2(seed.cast("binary"), 256), lambda pad: F.struct(
            state["b"].alias("a"), F.transform(state["a"], lambda x, i: F.pmod(
                x + F.conv(F.substring(pad, (i % 8) * 8 + 1, F.lit(8)), 16, 10).cast("long"),
                F.get(state["ra"], i))).alias("b"), state["rb"].alias("ra"), state["ra"].alias("rb")))

    start = F.struct(part(digits, True).alias("a"), part(digits, False).alias("b"),
                     part(radices, True).alias("ra"), part(radices, False).alias("rb"))
    # After an even number of rounds both halves are back on their own side.
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, one_round,
                       lambda s: F.concat(s["a"], s["b"]))


def _codes(text: Column) -> Column:
    return F.transform(F.filter(F.split(text, ""), lambda c: c != ""), F.ascii)


def _base(code: Column) -> Column:
    """First code of the character's class; 0 for a character that stays as it is."""
    return (F.when(code.between(48, 57), 48).when(code.between(65, 90), 65)
            .when(code.between(97, 122), 97).otherwise(0))


def _refill(codes: Column, symbols: Column) -> Column:
    """Put the symbols, in order, where the text has letters or digits."""
    return F.aggregate(codes, F.struct(F.lit("").alias("out"), F.lit(0).alias("k")), lambda s, c: F.struct(
        F.concat(s["out"], F.when(_base(c) == 0, F.char(c)).otherwise(
            F.char(F.get(symbols, s["k"])))).alias("out"),
        (s["k"] + F.when(_base(c) == 0, 0).otherwise(1)).alias("k")), lambda s: s["out"])


def _permuted_codes(codes: Column, key: str) -> Column:
    """Letters and digits of a text, each permuted within its class."""
    radix = lambda c: F.when(_base(c) == 48, 10).otherwise(26).cast("long")
    return let(F.filter(codes, lambda c: _base(c) != 0), lambda kept: let(permute(
        F.transform(kept, lambda c: (c - _base(c)).cast("long")), F.transform(kept, radix), key),
        lambda new: F.transform(new, lambda x, i: (x + _base(F.get(kept, i))).cast("int"))))


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of digits whose last one is the check digit."""
    doubled = lambda x: F.when(x > 4, x * 2 - 9).otherwise(x * 2)
    return F.aggregate(F.transform(F.reverse(digits), lambda x, i: F.when(i % 2 == 1, doubled(x)).otherwise(x)),
                       F.lit(0).cast("long"), lambda total, x: total + x)


def _card(value: Column, key: str) -> Column:
    """A number with a valid check digit becomes another one; all others stay."""
    digits = F.transform(F.split(F.regexp_replace(value, r"\D", ""), ""), lambda c: c.cast("long"))

    def swap(d: Column) -> Column:
        body = F.slice(d, 1, F.size(d) - 1)
        with_check = lambda b: F.concat(b, F.array(F.pmod(
            -_luhn_sum(F.concat(b, F.array(F.lit(0).cast("long")))), F.lit(10)).cast("long")))
        new = let(permute(body, F.transform(body, lambda _: F.lit(10).cast("long")), f"{key}/card"), with_check)
        return F.when(_luhn_sum(d) % 10 != 0, value).otherwise(
            _refill(_codes(value), F.transform(new, lambda x: (x + 48).cast("int"))))

    return let(digits, swap)


def _remainder_97(text: Column) -> Column:
    """Remainder of the number that results when letters count as 10 to 35."""
    return F.aggregate(_codes(text), F.lit(0), lambda r, c: F.when(
        c < 58, (r * 10 + c - 48) % 97).otherwise((r * 100 + c - 55) % 97).cast("int"))


def _iban(value: Column, key: str) -> Column:
    """The account part is permuted and the two check digits are computed anew."""
    def swap(v: Column) -> Column:
        country, account = F.substring(v, 1, 2), F.substring(v, F.lit(5), F.length(v))
        rebuilt = lambda a: F.concat(country, F.lpad((98 - _remainder_97(F.concat(
            a, country, F.lit("00")))).cast("string"), 2, "0"), a)
        new = let(let(_codes(account), lambda c: _refill(c, _permuted_codes(c, f"{key}/iban"))), rebuilt)
        return F.when(_remainder_97(F.concat(account, F.substring(v, 1, 4))) != 1, value).otherwise(
            _refill(_codes(value), _codes(new)))

    return let(F.regexp_replace(value, " ", ""), swap)


def _ip(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    return let(octets, lambda o: F.when(F.array_max(o) > 255, value).otherwise(F.array_join(
        F.transform(permute(o, F.transform(o, lambda _: F.lit(256).cast("long")), f"{key}/ip"),
                    lambda x: x.cast("string")), ".")))


def _date(value: Column, key: str) -> Column:
    """A calendar day from 1900 to 2099 becomes another one; day and month may be
    written in either order before the year, read as day first if that is a date."""
    split_days, first = 4297, F.to_date(F.lit("1900-01-01"))

    def swap(pattern: str, otherwise: Column) -> Column:
        day = F.try_to_timestamp(value, F.lit(pattern)).cast("date")
        number = F.datediff(day, first).cast("long")
        moved = let(number, lambda n: permute(
            F.array(F.floor(n / split_days), n % split_days),
            F.array(F.lit(17).cast("long"), F.lit(split_days).cast("long")), f"{key}/date"))
        new = let(moved, lambda m: F.date_add(first, (m[0] * split_days + m[1]).cast("int")))
        return F.when(F.year(day).between(1900, 2099), F.date_format(new, pattern)).otherwise(otherwise)

    return (F.when(value.contains("-"), swap("yyyy-MM-dd", value))
            .when(value.contains("/"), swap("dd/MM/yyyy", swap("MM/dd/yyyy", value)))
            .otherwise(swap("dd.MM.yyyy", value)))


def _digits_only(value: Column, key: str, kind: str, keep: str = "") -> Column:
    """Permute all digits after the prefix that matches ``keep``."""
    prefix = F.regexp_extract(value, f"^({keep})", 1)
    return F.concat(prefix, let(_codes(F.substring(value, F.length(prefix) + 1, F.length(value))),
                                lambda c: _refill(c, _permuted_codes(c, f"{key}/{kind}"))))


def pseudonym(value: Column, key: str) -> Column:
    """The value's pseudonym; the value itself if it fails its format's validation."""
    is_a = lambda kind: value.rlike(f"^(?:{FORMATS[kind]})$")
    local, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    return (F.when(value.contains("@"), F.concat(let(_codes(F.lower(local)), lambda c: _refill(
                c, _permuted_codes(c, f"{key}/mail"))), F.lit("@"), domain))
            .when(is_a("iban"), _iban(value, key)).when(is_a("ip"), _ip(value, key))
            .when(is_a("date"), _date(value, key)).when(is_a("ssn"), _digits_only(value, key, "ssn"))
            .when(is_a("phone"), _digits_only(value, key, "phone", rf"{CALLING_CODE}|\(?0|"))
            .otherwise(_card(value, key)))


def pseudonymise(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, the text with pseudonyms in place, and
    ``n_replaced``, the number of values that were replaced."""
    text = F.col(text_col)
    found = F.regexp_extract_all(text, F.lit(ANY_FORMAT), 0)

    def rebuild(old: Column) -> Column:
        return let(F.transform(old, lambda v: pseudonym(v, key)), lambda new: F.struct(
            F.array_join(F.flatten(F.transform(F.split(text, ANY_FORMAT, -1), lambda piece, i: F.array(
                piece, F.coalesce(F.get(new, i), F.lit(""))))), "").alias("text"),
            F.size(F.filter(F.arrays_zip(old.alias("old"), new.alias("new")),
                            lambda p: p["old"] != p["new"])).cast("long").alias("n_replaced")))

    plain = F.struct(text.alias("text"), F.lit(0).cast("long").alias("n_replaced"))
    done = F.when(text.rlike(r"@|\d[\d .()/-]{4}"), let(found, rebuild)).otherwise(plain)
    return docs.select(F.col(id_col).alias(id_col), done.alias("done")).select(id_col, "done.*")
