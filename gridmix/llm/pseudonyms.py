"""Personal data replaced by pseudonyms of the same format.

Card, account, phone and social security numbers, network addresses and dates
are mapped one to one onto others of their format by a keyed Feistel network: two halves of a value
change each other in turn by keyed digests. Equal values get equal pseudonyms
in every document, different values different ones, and card and account
numbers keep valid check digits, a date its century. E-mail addresses and hexadecimal keys
get keyed digests of their kind. Only what passes its format's check counts.
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.llm.tables import read_table

# Spark keeps settings named a secret out of its logs.
KEY_SETTING = "spark.gridmix.pseudonymSecret"
ROUNDS = 8
EMAIL = r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)++"
ADDRESS = r"(?<![\w.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\w|\.\d)"
# Version 6: addresses in use begin with four hexadecimal digits; "::" stands for zeros.
GROUP = "[0-9a-fA-F]{1,4}"
ADDRESS_6 = (
    rf"(?<![\w:.])(?:[23][0-9a-fA-F]{{3}}|[fF][c-eC-E][0-9a-fA-F]{{2}})"
    rf"(?:(?::{GROUP}){{7}}|(?::{GROUP}){{0,5}}::(?:{GROUP}(?::{GROUP}){{0,5}})?)(?!\w|[:.]\w|::)"
)
# Countries whose account numbers have the international form.
ACCOUNT_COUNTRIES = (
    "AD AE AL AT AZ BA BE BG BH BR BY CH CR CY CZ DE DK DO EE EG ES FI FO FR GB GE GI GL GR GT HR HU IE IL IQ IS IT JO KW KZ "
    "LB LC LI LT LU LV LY MC MD ME MK MR MT MU NL NO PK PL PS PT QA RO RS SA SC SD SE SI SK SM ST SV TL TN TR UA VA VG XK"
)
# The country, two check digits, then letters and digits, together or in groups of four.
ACCOUNT = rf"(?<!\w)(?:{'|'.join(ACCOUNT_COUNTRIES.split())})\d\d(?:[A-Z0-9]{{11,30}}|(?: [A-Z0-9]{{4}}){{2,7}}(?: [A-Z0-9]{{1,3}})?)(?!\w)"
# US social security numbers that can have been issued.
SOCIAL = r"(?<![\w.-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"
# Year first, or day (or month) first; a time may follow.
DATE = (
    r"(?<![\w.-])(?:(?:19|20)\d\d-\d\d-\d\d|(?<!/)(?:19|20)\d\d/\d\d/\d\d(?!/)"
    r"|(?:(?<!/)\d\d?/\d\d?/|\d\d?\.\d\d?\.|\d\d?-\d\d?-)(?:19|20)\d\d(?!/))(?:(?=[Tt]\d\d)|(?![\w-]))"
)
# Numbers without an international code: pairs after a 0, area codes with a 0, and three groups of 3, 3 and 4.
NATIONAL = (
    r"(?<![\w.])(?:0[1-9](?:[ .-]?\d\d){4}|0\d{2,3}[ .-]\d{3,4}[ .-]\d{4}|0\d{2,4}[ /-]\d{5,8}"
    r"|(?:1[ .-])?[2-9]\d\d[ .-][2-9]\d\d[ .-]\d{4})(?!\w)"
)
# With a code, a number has 15 digits at most; where its length is known, a number after it is left out.
PHONE = (
    r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\w)"
    r"|\+(?:33[ .-]?[1-9](?:[ .-]?\d\d){4}|1[ .-]?\d{3}[ .-]?\d{3}[ .-]?\d{4}|\d{1,3}[ .-]?\(0\)(?:[ .-]?\d){7,11}|\d(?:[ .-]?\d){6,14})(?!\w)"
    rf"|{NATIONAL}"
)
# Groups of digits of which some may be a card: other numbers can stand next to it.
NUMBERS = rf"(?<![\w.])(?=\d(?:[ -]?\d){{12}})\d{{1,19}}+(?!\w)(?:[ -](?!{DATE}|{NATIONAL}|{SOCIAL})\d{{1,19}}+(?!\w))*+"
# How cards are written; a trailing separator belongs to what follows.
CARD = r"^(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{1,3})?|\d{4}[ -]\d{6}[ -]\d{4,5}|\d{4}(?:[ -]\d{3}){3}|\d{6}[ -]\d{7,13}|\d{8}[ -]\d{8})[ -]?$"
# Digits that the numbers of known card issuers begin with; lists of years do not.
ISSUER = r"^(?:4|5[0-8]|6\d|3\d|2(?:22[1-9]|2[3-9]\d|[3-6]\d\d|7[01]\d|720))"
# International codes: those of one and of two digits, all others have three.
COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
# Groups of digits that are put together at once, since each step copies what is done.
GROUPS_TOGETHER = 64
SECRET = r"(?<!\w)[0-9a-fA-F]{32,64}(?!\w)"
PERSONAL = "|".join((EMAIL, ADDRESS, ADDRESS_6, SECRET, ACCOUNT, SOCIAL, DATE, PHONE, NUMBERS))


def once(value: Column, then) -> Column:
    """``then(value)`` with ``value`` worked out a single time."""
    return F.transform(F.array(value), then)[0]


def number(digits: Column) -> Column:
    return digits.cast("bigint")


def permuted(left: Column, right: Column, left_size: Column, right_size: Column, key: Column) -> Column:
    """The pair (left, right) mapped one to one onto pairs below the two sizes."""

    def mixed(turn: Column, half: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", key, turn, half), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")

    def step(pair: Column, turn: Column) -> Column:
        changed = F.pmod(pair["l"] + mixed(turn, pair["r"]), left_size)
        return once(changed, lambda x: F.struct(x.alias("l"), F.pmod(pair["r"] + mixed(-turn, x), right_size).alias("r")))

    start = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def permuted_digits(digits: Column, key: Column) -> Column:
    """A string of 2 to 36 digits mapped one to one onto others of its length."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    power = lambda k: F.rpad(F.lit("1"), k + 1, "0").cast("bigint")
    pair = permuted(number(F.substring(digits, F.lit(1), half)), number(F.substring(digits, half + 1, n - half)),
                    power(half), power(n - half), F.concat_ws("|", key, n))
    return once(pair, lambda p: F.concat(F.lpad(p["l"].cast("string"), half, "0"), F.lpad(p["r"].cast("string"), n - half, "0")))


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order by ``digits``."""
    start = F.struct(F.lit("").alias("done"), digits.alias("left"))

    def put(state: Column, letter: Column) -> Column:
        is_digit = letter.rlike(r"\d")
        return F.struct(
            F.concat(state["done"], F.when(is_digit, F.substring(state["left"], 1, 1)).otherwise(letter)).alias("done"),
            F.when(is_digit, F.substring(state["left"], F.lit(2), F.length(state["left"]))).otherwise(state["left"]).alias("left"),
        )

    return F.aggregate(F.split(value, ""), start, put)["done"]


def check_sum(digits: Column) -> Column:
    """Luhn sum of a number whose check digit is missing; 10 more per 10 is the same."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, 2 * digit - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def check_digit(digits: Column) -> Column:
    return F.pmod(-check_sum(digits), F.lit(10)).cast("string")


def without_last(digits: Column) -> Column:
    return F.substring(digits, F.lit(1), F.length(digits) - 1)


def card(value: Column, key: Column) -> Column:
    """Another card number with a valid check digit."""
    body = without_last(digits_of(value))
    return refilled(value, once(permuted_digits(body, F.concat(key, F.lit("card"))), lambda b: F.concat(b, check_digit(b))))


def cards(value: Column, key: Column) -> Column:
    """Groups of digits with every card among them replaced; other numbers stay.

    A card is a run of whole groups with a valid check digit that is written
    like one, or that is all of ``value``. From each group on, the shortest
    counts, so that a number after a card is not taken into it.
    """
    def replaced(groups: Column) -> Column:
        n = F.size(groups)

        def is_card(text: Column) -> Column:
            valid = lambda d: F.length(d).between(13, 19) & d.rlike(ISSUER) & (check_digit(without_last(d)) == F.substring(d, -1, 1))
            return F.when(text.rlike(CARD) | (text == value), once(digits_of(text), valid)).otherwise(False)

        def put(state: Column, i: Column) -> Column:
            runs = F.transform(F.sequence(i, F.least(n, i + 18)), lambda j: F.struct(F.array_join(F.slice(groups, i, j - i + 1), "").alias("text"), (j + 1).alias("next")))
            first = F.get(F.filter(runs, lambda run: is_card(run["text"])), F.lit(0))
            return F.when(i < state["next"], state).otherwise(once(first, lambda run: F.struct(
                F.concat(state["done"], F.when(run.isNull(), groups[i - 1]).otherwise(card(run["text"], key))).alias("done"),
                F.coalesce(run["next"], i + 1).alias("next"),
            )))

        def put_block(state: Column, i: Column) -> Column:
            steps = F.sequence(i, F.least(n, i + GROUPS_TOGETHER - 1))
            block = F.aggregate(steps, F.struct(F.lit("").alias("done"), state["next"].alias("next")), put)
            return once(block, lambda b: F.struct(F.concat(state["done"], F.array(b["done"])).alias("done"), b["next"].alias("next")))

        start = F.struct(F.array().cast("array<string>").alias("done"), F.lit(1).alias("next"))
        return F.array_join(F.aggregate(F.sequence(F.lit(1), n, F.lit(GROUPS_TOGETHER)), start, put_block)["done"], "")

    return once(F.regexp_extract_all(value, F.lit(r"\d+[ -]?"), F.lit(0)), replaced)


def phone(value: Column, key: Column) -> Column:
    """Another number in the same layout.

    An international code and the 0 or 1 that is dialled before a national
    number stay. So a number has one pseudonym with and without them, and
    whether or not its code is set apart.
    """
    def changed(digits: Column) -> Column:
        front = F.when(value.startswith("+"), F.regexp_extract(digits, rf"^{COUNTRY}0?", 0)).otherwise(F.regexp_extract(digits, r"^(?:0|1(?=\d{10}$))", 0))
        rest = F.substring(digits, F.length(front) + 1, F.length(digits))
        return refilled(value, F.concat(front, permuted_digits(rest, F.concat(key, F.lit("phone")))))

    return once(digits_of(value), changed)


def address(value: Column, key: Column) -> Column:
    """Another IPv4 address; what has a part over 255 stays."""
    def changed(parts: Column) -> Column:
        size = F.lit(65536)
        pair = permuted(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], size, size, F.concat(key, F.lit("address")))
        low = lambda x: F.concat_ws(".", F.floor(x / 256), x % 256)
        return F.when(F.array_max(parts) < 256, once(pair, lambda p: F.concat_ws(".", low(p["l"]), low(p["r"])))).otherwise(value)

    return once(F.transform(F.split(value, r"\."), lambda x: x.cast("int")), changed)


def address_6(value: Column, key: Column) -> Column:
    """Another IPv6 address, written in full; what has too many groups stays.

    The first group tells the kind of address and stays. The two halves are
    mapped on their own, so addresses of one network stay in one network.
    """
    def changed(groups: Column) -> Column:
        word = F.lit(65536).cast("bigint")
        part = lambda i: F.conv(groups[i], 16, 10).cast("bigint")
        pair = lambda i: part(i) * word + part(i + 1)
        words = lambda x: (F.floor(x / word), x % word)
        kind = F.lower(groups[0])
        network = permuted(part(1), pair(2), word, word * word, F.concat_ws("|", key, F.lit("network"), kind))
        host = permuted(pair(4), pair(6), word * word, word * word, F.concat(key, F.lit("host")))
        put = lambda n, h: F.concat_ws(":", kind, *(F.lower(F.hex(x)) for x in (n["l"], *words(n["r"]), *words(h["l"]), *words(h["r"]))))
        return F.when(F.size(groups) == 8, once(network, lambda n: once(host, lambda h: put(n, h)))).otherwise(value)

    sides = F.transform(F.split(value, "::"), lambda side: F.filter(F.split(side, ":"), lambda g: g != ""))
    front, back = sides[0], F.coalesce(F.get(sides, F.lit(1)), F.array().cast("array<string>"))
    return once(F.concat(front, F.array_repeat(F.lit("0"), 8 - F.size(front) - F.size(back)), back), changed)


def rest_of_97(text: Column) -> Column:
    """The number that ``text`` stands for, modulo 97; A counts as 10, Z as 35."""
    def add(rest: Column, letter: Column) -> Column:
        is_digit = letter.rlike(r"\d")
        return (rest * F.when(is_digit, 10).otherwise(100) + F.when(is_digit, letter.cast("int")).otherwise(F.ascii(letter) - 55)) % 97

    return F.aggregate(F.split(text, ""), F.lit(0), add)


def account_checks(value: Column) -> Column:
    """Whether an account number has enough digits and right check digits."""
    moved = lambda plain: F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))
    return (F.length(digits_of(value)) >= 8) & (rest_of_97(moved(F.replace(value, F.lit(" ")))) == 1)


def account(value: Column, key: Column) -> Column:
    """Another account number of the same country and layout with right check digits; letters stay."""
    def changed(plain: Column) -> Column:
        country, body = F.substring(plain, 1, 2), F.substring(plain, F.lit(5), F.length(plain))
        digits = permuted_digits(digits_of(body), F.concat_ws("|", key, F.lit("account"), country))
        check = lambda d: F.lpad((98 - rest_of_97(F.concat(refilled(body, d), country, F.lit("00")))).cast("string"), 2, "0")
        return once(digits, lambda d: refilled(value, F.concat(check(d), d)))

    return once(F.replace(value, F.lit(" ")), changed)


def social(value: Column, key: Column) -> Column:
    """Another social security number that can have been issued."""
    parts = F.transform(F.split(value, "-"), lambda x: x.cast("int"))
    # 898 areas, as 666 is left out, with 99 groups of 9999 numbers each.
    area = parts[0] - F.when(parts[0] > 666, 2).otherwise(1)
    pair = permuted(area, (parts[1] - 1) * 9999 + parts[2] - 1, F.lit(898), F.lit(99 * 9999), F.concat(key, F.lit("social")))
    return once(pair, lambda p: F.format_string(
        "%03d-%02d-%04d", p["l"] + F.when(p["l"] > 664, 2).otherwise(1), F.floor(p["r"] / 9999) + 1, p["r"] % 9999 + 1))


def date(value: Column, key: Column) -> Column:
    """Another day of the same century, written alike; what is no date stays.

    The day comes before the month unless only the other order gives a date.
    1900 to 1999 has 92 * 397 days, 2000 to 2099 has 75 * 487.
    """
    def changed(day: Column) -> Column:
        first = F.when(F.year(day) < 2000, F.lit("1900-01-01")).otherwise(F.lit("2000-01-01")).cast("date")
        outer, inner = F.when(F.year(day) < 2000, 92).otherwise(75), F.when(F.year(day) < 2000, 397).otherwise(487)
        at = F.datediff(day, first)
        pair = permuted(F.floor(at / inner), at % inner, outer, inner, F.concat_ws("|", key, F.lit("date"), first))
        new = once(pair, lambda p: once(F.date_add(first, (p["l"] * inner + p["r"]).cast("int")), written_alike))
        return F.when(day.isNull(), value).otherwise(new)

    parts = F.split(value, r"\D")
    year_first = value.rlike(r"^\d{4}")
    read = lambda *order: F.try_to_date(F.concat_ws("-", *(parts[i] for i in order)), "yyyy-M-d")
    day_first = read(2, 1, 0)

    def written_alike(new: Column) -> Column:
        short = value.rlike(r"\b\d\b")
        day, month = (F.when(short, x.cast("string")).otherwise(F.lpad(x.cast("string"), 2, "0")) for x in (F.day(new), F.month(new)))
        year_last = F.concat_ws("-", F.when(day_first.isNull(), month).otherwise(day), F.when(day_first.isNull(), day).otherwise(month), F.year(new))
        return F.replace(F.when(year_first, new.cast("string")).otherwise(year_last), F.lit("-"), F.regexp_extract(value, r"\D", 0))

    return once(F.when(year_first, read(0, 1, 2)).otherwise(F.coalesce(day_first, read(2, 0, 1))), changed)


def letters(value: Column, key: Column, n: int) -> Column:
    """``n`` small letters that depend on ``value`` and the key."""
    return F.translate(F.substring(F.sha2(F.concat_ws("|", key, value), 256), 1, n), "0123456789", "ghijklmnop")


def secret(value: Column, key: Column) -> Column:
    """Another hexadecimal key, in capitals if ``value`` has no small letters."""
    new = F.substring(F.sha2(F.concat(key, F.lower(value)), 256), F.lit(1), F.length(value))
    return F.when(value.rlike("[A-F]") & ~value.rlike("[a-f]"), F.upper(new)).otherwise(new)


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one piece of personal data found by ``PERSONAL``."""
    mail = F.lower(value)
    # A card can follow what only looks like the beginning of an account number.
    front = F.regexp_extract(value, r"^[A-Z]{2}\d\d ", 0)
    numbers = F.substring(value, F.length(front) + 1, F.length(value))
    return (
        F.when(value.contains("@"), F.concat(letters(mail, key, 12), F.lit("@"), letters(F.substring_index(mail, "@", -1), key, 8), F.lit(".example")))
        .when(value.rlike(r"^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}$"), address(value, key))
        .when(value.contains(":"), address_6(value, key))
        .when(value.rlike(f"^{SECRET}$"), secret(value, key))
        .when(value.rlike("^[A-Z]") & account_checks(value), account(value, key))
        .when(numbers.rlike("[A-Z]"), value)
        .when(value.rlike(f"^{SOCIAL}$"), social(value, key))
        .when(value.rlike(f"^{DATE}$"), date(value, key))
        .when(value.rlike(f"^(?:{PHONE})$"), phone(value, key))
        .otherwise(F.concat(front, once(numbers, lambda n: cards(n, key))))
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced under the secret ``key``.

    Texts without any are returned as they are, and so are null and empty
    ones; all other columns stay, and so do repeated rows. Nothing is shuffled.
    The key comes as a table of one row, so that no plan shows it.
    """
    name = f"_key_{uuid.uuid4().hex}"
    secret = F.col(name)
    text = F.col("text")
    found = F.transform(F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)), lambda v: pseudonym(v, secret))
    between = F.split(text, PERSONAL, -1)
    joined = once(found, lambda new: F.array_join(F.transform(between, lambda gap, i: F.concat(gap, F.coalesce(F.get(new, i), F.lit("")))), ""))
    keyed = docs.crossJoin(F.broadcast(docs.sparkSession.createDataFrame([(key,)], f"{name} string")))
    return keyed.withColumn("text", F.when(text.rlike(PERSONAL), joined).otherwise(text)).drop(name)


def secret_key(spark: SparkSession) -> str:
    """The key in the session's settings.

    Where none is set, the session gets a random one. Its pseudonyms are linked
    with each other, but not with those of another session.
    """
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(KEY_SETTING, key)
    return key


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the table with its personal data replaced."""
    return pseudonymise(read_table(spark, tables_dir, "documents"), secret_key(spark))
