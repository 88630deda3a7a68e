"""Personal data replaced by format-preserving pseudonyms.

Payment cards (valid by their check digit), phone numbers, social security
numbers, IP addresses and calendar dates are permuted within their own format by
a keyed Feistel network: a card stays a valid card, a date a real date, and
punctuation stays in place. Being a permutation, it gives equal values the same
pseudonym in every document and different values different ones. E-mail
addresses get a keyed name at example.com. Digits that fail validation are no
personal data and stay.

A null text stays null, an empty one empty. Every row is treated by itself, and
all other columns are kept. The key belongs to the data's owner: whoever has it
can undo the permutation.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import read_table

ROUNDS = 8
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: What may be personal data, in the order in which it is tried.
_EMAIL = r"[A-Za-z0-9_%+-]++(?:\.[A-Za-z0-9_%+-]++)*+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"
_PHONE = r"\+\d{1,3}[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}(?!\d)|(?<![\d(])\(?\d{3}\)?[ .-]\d{3}[.-]\d{4}(?!\d)"
_SSN = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
_IP = rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?![\d]|\.\d)"
_DATE = r"(?<![\d/-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4})(?![\d/-])"
_CARD = r"(?<!\d)(?:\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{13,19})(?!\d)"
_ANY = "|".join((_CARD, _EMAIL, _PHONE, _SSN, _IP, _DATE))
#: Dates are permuted within 1900 to 2099: 73,049 days, which is 319 times 229.
_FIRST_DAY, _DAYS = "1900-01-01", (319, 229)


def _feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str) -> Column:
    """Permute the pairs of numbers below the two sizes; gives a struct of left and right."""
    def noise(value: Column, step: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), step, left_size, right_size, value).cast("binary"), 256)
        return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint"), size)

    def step(state: Column, i: Column) -> Column:
        new_left = F.pmod(state["left"] + noise(state["right"], i, left_size), left_size)
        return F.struct(new_left.alias("left"),
                        F.pmod(state["right"] + noise(new_left, -i, right_size), right_size).alias("right"))

    start = F.struct(left.cast("bigint").alias("left"), right.cast("bigint").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def _ten_to(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, "0").cast("bigint")


def _permute_digits(digits: Column, key: str) -> Column:
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    out = _feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, n), _ten_to(half), _ten_to(n - half), key)
    return F.concat(F.lpad(out["left"].cast("string"), half, "0"), F.lpad(out["right"].cast("string"), n - half, "0"))


def _check_sum(digits: Column) -> Column:
    """Luhn sum of digits whose last one is the check digit."""
    def worth(char: Column, i: Column) -> Column:
        doubled = char.cast("int") * (F.pmod(i, F.lit(2)) + 1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)
    return F.aggregate(F.transform(F.split(F.reverse(digits), "(?!^)(?!$)"), worth), F.lit(0), lambda a, b: a + b)


def _into_format(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced, its other characters in place."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))

    def put(state: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        return F.struct(F.concat(state["text"], F.when(is_digit, F.substring(digits, state["used"] + 1, F.lit(1))).otherwise(char)).alias("text"),
                        (state["used"] + is_digit.cast("int")).alias("used"))
    return F.aggregate(F.split(found, "(?!^)(?!$)"), start, put)["text"]


def _card(found: Column, digits: Column, key: str) -> Column:
    body = _permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    check = F.pmod(-_check_sum(F.concat(body, F.lit("0"))), F.lit(10))
    return F.when(F.pmod(_check_sum(digits), F.lit(10)) == 0, _into_format(found, F.concat(body, check.cast("string")))).otherwise(found)


def _phone(found: Column, digits: Column, key: str) -> Column:
    """The country code stays."""
    code = F.substring(digits, F.lit(1), F.length(digits) - 10)
    return _into_format(found, F.concat(code, _permute_digits(F.right(digits, F.lit(10)), key)))


def _ip(found: Column, key: str) -> Column:
    octets = F.transform(F.split(found, r"\."), lambda o: o.cast("int"))
    out = _feistel(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], F.lit(65536), F.lit(65536), key)
    return F.concat_ws(".", *(F.floor(half / 256) if high else F.pmod(half, F.lit(256))
                              for half in (out["left"], out["right"]) for high in (True, False)))


def _date(found: Column, key: str) -> Column:
    """Month or day may come first in dates with slashes; what is no date in either order stays."""
    a, b, first = F.lit(_DAYS[0]), F.lit(_DAYS[1]), F.lit(_FIRST_DAY).cast("date")

    def moved(form: str) -> Column:
        day = F.datediff(F.try_to_timestamp(found, F.lit(form)).cast("date"), first)
        out = _feistel(F.floor(day / b), F.pmod(day, b), a, b, key)
        new = F.date_format(F.date_add(first, (out["left"] * b + out["right"]).cast("int")), form)
        return F.when(day.between(0, _DAYS[0] * _DAYS[1] - 1), new)
    return F.coalesce(moved("yyyy-MM-dd"), moved("MM/dd/yyyy"), moved("dd/MM/yyyy"), found)


def _email(found: Column, key: str) -> Column:
    digest = F.sha2(F.concat(F.lit(key + ":"), F.lower(found)).cast("binary"), 256)
    return F.concat(F.translate(F.substring(digest, 1, 16), "0123456789abcdef", "abcdefghijklmnop"), F.lit("@example.com"))


def pseudonym(found: Column, key: str) -> Column:
    """The replacement of one match of the patterns above."""
    digits = F.regexp_replace(found, r"\D", "")
    is_a = lambda pattern: found.rlike(f"^(?:{pattern})$")
    return (F.when(found.contains("@"), _email(found, key))
            .when(is_a(_IP), _ip(found, key)).when(is_a(_DATE), _date(found, key))
            .when(is_a(_SSN), _into_format(found, _permute_digits(digits, key)))
            .when(is_a(_CARD), _card(found, digits, key)).otherwise(_phone(found, digits, key)))


def pseudonymize(docs: DataFrame, key: str | None = None, column: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``column`` replaced; columns and rows stay as they are.

    Whoever has the key can undo the pseudonyms. Without one, a random key is drawn for this call
    and kept nowhere; pass the same secret key to link values across calls.
    """
    key = key or secrets.token_hex(16)
    text = F.col(column)
    found = F.regexp_extract_all(text, F.lit(_ANY), F.lit(0))
    between = F.split(text, _ANY, -1)
    replaced = F.array_join(F.zip_with(between, F.transform(found, lambda m: pseudonym(m, key)),
                                       lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return docs.withColumn(column, F.when(text.rlike(r"\d|@"), replaced).otherwise(text))


def pseudonymous_documents(spark: SparkSession, input_dir: str, key: str | None = None) -> DataFrame:
    """Every document of the input folder with its personal data replaced."""
    return pseudonymize(read_table(spark, input_dir, "documents"), key)
