"""Pseudonyms for personal data that keep its format and its links.

E-mail names, telephone numbers, card numbers, social security numbers, IPv4
addresses, dates and quoted access tokens are found and checked; each one is
then permuted by a keyed Feistel network within its own format. A card number
becomes another valid card number, a date another date. Equal values become
equal pseudonyms in every document, so links between documents survive, and
whoever holds the key can reverse them.

A Feistel network changes one half of a value by an amount that depends on the
other half and the key, then the other way round, several times. Each step can
be undone, so no two values share a pseudonym.

All expressions are native: texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.common import let, read_corpus

ROUNDS = 8
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
TOKEN = r"(?i:token|secret|password|api_?key)\s?[=:]\s?\"[^\"\s]{8,}\""
_BEGIN, _STOP = r"(?<![\w.])", r"(?!\w)"
#: The time of a timestamp may follow its date.
DATE = r"\d{4}-\d\d-\d\d(?:(?!\w)|(?=[Tt]\d\d))"
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d|\w)"
SECURITY_NUMBER = r"\d{3}-\d\d-\d{4}(?!-?\d|\w)"
#: In one piece, or in the groups printed on cards: 4-4-4-4, 4-4-4-4-3, 4-6-5 and 4-6-4.
CARD = r"(?:\d{13,19}|\d{4}(?:[ \-]\d{4}){3}(?:[ \-]\d{3}(?![\d/:]))?|\d{4}[ \-]\d{6}[ \-]\d{4,5})(?!\w)"
#: Day, month and year, or month, day and year.
NUMERIC_DATE = r"(?:\d\d?/\d\d?/|\d\d?\.\d\d?\.|\d\d?-\d\d?-)\d{4}(?![\w/]|[.\-]\d)"
#: Area code, exchange and number, as written within North America.
NATIONAL = r"[2-9]\d\d[ .\-][2-9]\d\d[ .\-]\d{4}(?!-?\d|\w)"
_EXACT = f"{DATE}|{NUMERIC_DATE}|{NATIONAL}|{ADDRESS}|{SECURITY_NUMBER}|{CARD}"
#: What follows a telephone number after a separator and is no part of it: another
#: value, a time, a fraction, or a single last digit.
_NEXT = rf"(?:{_EXACT}|\d\d?[:/]\d|\d(?![ .\-]?\d))"
#: With a country code or a bracketed area code: ten digits as in North America, or 8 to 15 in any groups.
TELEPHONE = (rf"(?:(?:\+1[ .\-]?)?\(\d{{3}}\)[ .\-]?|\+1[ .\-]?\d{{3}}[ .\-]?)\d{{3}}[ .\-]?\d{{4}}{_STOP}"
             rf"|[+(]\d(?:(?:[ ().\-/]{{1,2}}(?!{_NEXT}))?\d){{7,14}}{_STOP}")
NUMBER = f"{_BEGIN}(?:{_EXACT}|{TELEPHONE})"
FOUND = f"{EMAIL}|{TOKEN}|{NUMBER}"

#: The dates that are permuted among themselves: 1900-01-01 to 2099-12-31, 17 x 4297 days.
_FIRST_DAY, _DAYS = "1900-01-01", (17, 4297)


def _amount(key: str, turn: Column, *parts: Column) -> Column:
    """A 60-bit number from the key, the round and the half that stays."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def _rounds(reverse: bool) -> Column:
    return F.sequence(F.lit(ROUNDS), F.lit(1)) if reverse else F.sequence(F.lit(1), F.lit(ROUNDS))


def permute_number(value: Column, sizes: tuple[int, int], key: str, reverse: bool = False) -> Column:
    """Permute 0 .. sizes[0] * sizes[1] - 1 under the key."""
    a, b = sizes
    sign = -1 if reverse else 1

    def step(x: Column, turn: Column) -> Column:
        left = F.pmod(x["l"] + sign * F.pmod(_amount(key, turn, x["r"]), F.lit(a)), F.lit(a))
        right = F.pmod(x["r"] + sign * F.pmod(_amount(key, turn, x["l"]), F.lit(b)), F.lit(b))
        odd = turn % 2 == 1
        return F.struct(F.when(odd, left).otherwise(x["l"]).alias("l"), F.when(odd, x["r"]).otherwise(right).alias("r"))

    start = F.struct(F.floor(value / b).cast("long").alias("l"), F.pmod(value.cast("long"), F.lit(b)).cast("long").alias("r"))
    return F.aggregate(_rounds(reverse), start, step, lambda x: x["l"] * b + x["r"])


def _shift(text: Column, digest: Column, sign: int, hexadecimal: bool) -> Column:
    """Move every letter and digit within its kind by an amount from ``digest``."""
    kinds = [("0123456789abcdef", "[0-9a-f]")] if hexadecimal else [
        ("0123456789", "[0-9]"), ("abcdefghijklmnopqrstuvwxyz", "[a-z]"), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "[A-Z]")]

    def moved(c: Column, i: Column) -> Column:
        by = F.conv(F.substr(digest, F.pmod(i, F.lit(60)) + 1, F.lit(5)), 16, 10).cast("int")
        out = c
        for letters, pattern in kinds:
            at = F.pmod(F.instr(F.lit(letters), c) - 1 + sign * by, F.lit(len(letters))) + 1
            out = F.when(c.rlike(pattern), F.substr(F.lit(letters), at, F.lit(1))).otherwise(out)
        return out

    return F.when(F.length(text) == 0, text).otherwise(F.array_join(F.transform(F.split(text, ""), moved), ""))


def permute_text(value: Column, key: str, reverse: bool = False, hexadecimal: bool = False) -> Column:
    """Permute the letters and digits of a text, keeping each one's kind and place."""
    sign = -1 if reverse else 1
    digest = lambda turn, half: F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), half), 256)

    def step(x: Column, turn: Column) -> Column:
        odd = turn % 2 == 1
        return F.struct(F.when(odd, _shift(x["l"], digest(turn, x["r"]), sign, hexadecimal)).otherwise(x["l"]).alias("l"),
                        F.when(odd, x["r"]).otherwise(_shift(x["r"], digest(turn, x["l"]), sign, hexadecimal)).alias("r"))

    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), half).alias("l"), F.substr(value, half + 1).alias("r"))
    return F.aggregate(_rounds(reverse), start, step, lambda x: F.concat(x["l"], x["r"]))


def _checksum(digits: Column) -> Column:
    """The sum of a card number's digits that its check digit makes a multiple of ten."""
    one_by_one = F.reverse(F.split(F.regexp_replace(digits, r"\D", ""), ""))
    return F.aggregate(F.transform(one_by_one, lambda c, i: let(
        c.cast("int") * F.when(i % 2 == 1, 2).otherwise(1), lambda d: F.when(d > 9, d - 9).otherwise(d))), F.lit(0), lambda a, d: a + d)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _laid_out(value: Column, digits: Column) -> Column:
    """``value`` with ``digits`` in place of its own."""
    before = lambda i: F.length(_digits(F.substr(value, F.lit(1), i)))
    return let(digits, lambda d: F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(
        c.rlike("[0-9]"), F.substr(d, before(i) + 1, F.lit(1))).otherwise(c)), ""))


def _card(value: Column, key: str, reverse: bool) -> Column:
    """Permute all digits but the last, and choose that so that the checksum's last digit stays."""
    head = permute_text(F.regexp_extract(_digits(value), r"^(.*)\d$", 1), key, reverse)
    return _laid_out(value, let(head, lambda h: F.concat(h, F.pmod(_checksum(value) - _checksum(F.concat(h, F.lit("0"))), F.lit(10)).cast("string"))))


def _long_card(value: Column, key: str, reverse: bool) -> Column:
    """Sixteen digits in groups and three more: a card number and its security
    code, or a card number of 19 digits.

    The first sixteen keep their checksum, so it is told in the same way from
    the pseudonym which of the two it is.
    """
    first, rest = F.substr(value, F.lit(1), F.lit(19)), F.substr(value, F.lit(20))
    valid = lambda number: _checksum(number) % 10 == 0
    tail = F.concat(F.substr(rest, F.lit(1), F.lit(1)), permute_text(F.substr(rest, F.lit(2), F.lit(2)), key, reverse))
    checked = lambda head: let(head, lambda h: F.concat(h, F.pmod(-_checksum(F.concat(h, F.lit("0"))), F.lit(10)).cast("string")))
    return F.when(valid(first) | valid(value), let(_card(first, key, reverse), lambda start: F.when(
        valid(start), F.concat(start, rest)).otherwise(checked(F.concat(start, tail))))).otherwise(value)


def _address(value: Column, key: str, reverse: bool) -> Column:
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("long"), lambda a, part: a * 256 + part.cast("long"))
    octets = lambda n: F.concat_ws(".", *[(F.shiftright(n, s) % 256).cast("string") for s in (24, 16, 8, 0)])
    return let(permute_number(number, (1 << 16, 1 << 16), key, reverse), octets)


def _security_number(value: Column, key: str, reverse: bool) -> Column:
    """Permute the numbers that can be issued: area 001 to 899 without 666, group 01 to 99, serial 0001 to 9999."""
    part = lambda start, size: F.substr(value, F.lit(start), F.lit(size)).cast("long")
    area = part(1, 3) - F.when(part(1, 3) > 666, 2).otherwise(1)
    number = (area * 99 + part(5, 2) - 1) * 9999 + part(8, 4) - 1

    def written(n: Column) -> Column:
        area = F.floor(n / (99 * 9999))
        return F.format_string("%03d-%02d-%04d", area + F.when(area > 664, 2).otherwise(1), F.floor(n / 9999) % 99 + 1, n % 9999 + 1)

    return let(permute_number(number, (898 * 99, 9999), key, reverse), written)


def _date(value: Column, key: str, reverse: bool) -> Column:
    day = F.datediff(value.try_cast("date"), F.lit(_FIRST_DAY).cast("date"))
    return F.date_add(F.lit(_FIRST_DAY).cast("date"), permute_number(day, _DAYS, key, reverse).cast("int")).cast("string")


def _numeric_date(value: Column, key: str, reverse: bool) -> Column:
    """Permute dates with the day or the month first; those that can be read both ways have the day first.

    A date is permuted again until it is one that is read and written in the
    same way, so the pseudonym can be reversed. Half of all dates are, or more.
    """
    part = lambda i: F.regexp_extract(value, r"^(\d+)(\D)(\d+)\D(\d+)$", i)
    first, second = part(1).cast("int"), part(3).cast("int")
    short = F.length(value) < 10
    month_first = second > 12
    start = F.make_date(part(4).cast("int"), F.when(month_first, first).otherwise(second), F.when(month_first, second).otherwise(first))
    written = lambda n: F.when(short, n.cast("string")).otherwise(F.lpad(n.cast("string"), 2, "0"))

    def step(x: Column, _: Column) -> Column:
        moved = let(permute_number(x["day"], _DAYS, key, reverse).cast("int"), lambda n: let(F.date_add(F.lit(_FIRST_DAY).cast("date"), n), lambda d: F.struct(
            n.alias("day"), ((~month_first | (F.day(d) > 12)) & (~short | (F.day(d) < 10) | (F.month(d) < 10))).alias("done"))))
        return F.when(x["done"], x).otherwise(moved)

    def text(x: Column) -> Column:
        return let(F.date_add(F.lit(_FIRST_DAY).cast("date"), x["day"]), lambda d: F.concat(
            written(F.when(month_first, F.month(d)).otherwise(F.day(d))), part(2), written(F.when(month_first, F.day(d)).otherwise(F.month(d))),
            part(2), F.lpad(F.year(d).cast("string"), 4, "0")))

    day = F.datediff(start, F.lit(_FIRST_DAY).cast("date"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(80)), F.struct(day.alias("day"), F.lit(False).alias("done")), step, text)


def _ten_digits(digits: Column, key: str, reverse: bool) -> Column:
    """Permute North American numbers, which have ten digits.

    Those whose area code and exchange start with 2 to 9, as they do where no
    country code stands before them, stay among themselves. Others are permuted
    again until they are none of these.
    """
    national = lambda d: d.rlike(r"^[2-9]\d\d[2-9]")
    part = lambda start, size: F.substr(digits, F.lit(start), F.lit(size)).cast("long")
    number = ((part(1, 3) - 200) * 800 + part(4, 3) - 200) * 10000 + part(7, 4)
    written = lambda n: F.concat((F.floor(n / 8000000) + 200).cast("string"), (F.floor(n / 10000) % 800 + 200).cast("string"),
                                 F.lpad((n % 10000).cast("string"), 4, "0"))

    def step(x: Column, _: Column) -> Column:
        return F.when(x["done"], x).otherwise(let(permute_text(x["d"], key, reverse), lambda d: F.struct(d.alias("d"), (~national(d)).alias("done"))))

    others = F.aggregate(F.sequence(F.lit(1), F.lit(100)), F.struct(digits.alias("d"), F.lit(False).alias("done")), step, lambda x: x["d"])
    return F.when(national(digits), let(permute_number(number, (80000, 80000), key, reverse), written)).otherwise(others)


def _telephone(value: Column, key: str, reverse: bool) -> Column:
    """Permute all digits after the country code, of which the first one or two digits stay."""
    def permuted(digits: Column) -> Column:
        code = F.when(~value.startswith("+"), 0).when(digits.rlike("^[17]"), 1).otherwise(2)
        rest = F.substr(digits, code + 1)
        american = (F.length(rest) == 10) & ((code == 0) | digits.startswith("1"))
        return F.concat(F.substr(digits, F.lit(1), code), F.when(american, _ten_digits(rest, key, reverse)).otherwise(permute_text(rest, key, reverse)))

    return _laid_out(value, let(_digits(value), permuted))


def pseudonym(value: Column, key: str, reverse: bool = False) -> Column:
    """The pseudonym of one found value; the value itself if it fails its check.

    Checks: the card number's check digit, octets up to 255, an existing day
    from 1900 to 2099, a telephone number with a country code, an area code in
    brackets or the form of a North American one, and a social security number's group rules.
    """
    digits = F.regexp_replace(value, r"\D", "")
    octet = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
    is_date = value.rlike(r"^\d{4}-\d\d-\d\d$") & value.try_cast("date").between("1900-01-01", "2099-12-31")
    # Both numbers with two digits, or both without a leading zero.
    numeric = value.rlike(r"^(?:\d\d\D\d\d|[1-9]\d?\D[1-9]\d?)\D(?:19|20)\d\d$")
    ordered = lambda order: F.regexp_replace(value, r"^(\d+)\D(\d+)\D(\d+)$", order).try_cast("date").isNotNull()
    is_numeric_date = numeric & (ordered("$3-$2-$1") | ordered("$3-$1-$2"))
    quoted = r"^([^\"]*\")(.*)\"$"
    secret = F.regexp_extract(value, quoted, 2)
    return (F.when(value.contains('"'), F.concat(
                F.regexp_extract(value, quoted, 1),
                F.when(secret.rlike("^[0-9a-f]+$"), permute_text(secret, key, reverse, hexadecimal=True))
                .otherwise(permute_text(secret, key, reverse)), F.lit('"')))
            .when(value.contains("@"), F.concat(permute_text(F.substring_index(value, "@", 1), key, reverse),
                                                F.lit("@"), F.substring_index(value, "@", -1)))
            .when(is_date, _date(value, key, reverse))
            .when(is_numeric_date, _numeric_date(value, key, reverse))
            .when(value.rlike(f"^{NATIONAL}$"), _telephone(value, key, reverse))
            .when(value.rlike(rf"^{octet}(?:\.{octet}){{3}}$"), _address(value, key, reverse))
            .when(value.rlike(r"^\d{3}-\d\d-\d{4}$") & ~value.rlike(r"^(000|666|9)|-00-|-0000$"), _security_number(value, key, reverse))
            .when(value.rlike(r"^\d{4}(?:[ \-]\d{4}){3}[ \-]\d{3}$"), _long_card(value, key, reverse))
            .when(value.rlike(r"^\d[\d \-]+$") & F.length(digits).between(13, 19) & F.call_function("luhn_check", digits), _card(value, key, reverse))
            .when(value.rlike(r"^[+(]") & F.length(digits).between(8, 15), _telephone(value, key, reverse))
            .otherwise(value))


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text", reverse: bool = False) -> DataFrame:
    """``docs`` with every personal value in ``text_col`` replaced by its pseudonym.

    All other characters, columns and rows stay as they are; a null text stays
    null. ``reverse`` with the same key restores the values. Texts without a
    digit or an ``@`` are passed on without a search.
    """
    text = F.col(text_col)
    found = F.regexp_extract_all(text, F.lit(FOUND), F.lit(0))
    between = F.split(text, FOUND, -1)
    woven = let(F.struct(between.alias("gaps"), F.transform(found, lambda v: pseudonym(v, key, reverse)).alias("new")),
                lambda x: F.array_join(F.transform(x["gaps"], lambda gap, i: F.concat(gap, F.coalesce(F.get(x["new"], i), F.lit("")))), ""))
    return docs.withColumn(text_col, F.when(text.rlike(r"[0-9]{2}|@|\""), woven).otherwise(text))


def pseudonymize_documents(spark: SparkSession, data_dir: str, key: str = "corpus") -> DataFrame:
    """All documents with pseudonyms for personal data.

    Pass a secret ``key``: pseudonyms are only as safe as it is.
    """
    return pseudonymize(read_corpus(spark, data_dir, "documents"), key)
