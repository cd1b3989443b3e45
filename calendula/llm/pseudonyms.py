"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates are found by pattern and replaced only if they are valid: card numbers and IBANs
by their check digits, dates by the calendar, the others by the ranges of their parts.  A keyed
Feistel network permutes the number within its format, separators stay, and check digits are made
anew, so the result is again valid, different values never meet, and equal values stay linked
across documents.  Names in e-mail addresses and credentials, which have no numeric format, get a
keyed code.  Everything is a native column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calendula.llm.lines import let

ROUNDS = 8
FIRST_DAY = "1900-01-01"
_END = r"(?![\p{L}\p{N}])"

#: What is looked for, in order of preference.
PATTERNS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "key": r"AKIA[A-Z0-9]{16}" + _END,
    "secret": r"""(?i:password|passwd|secret|token|api_?key)\s{0,3}[=:]\s{0,3}["']?[A-Za-z0-9+/_-]{8,}""",
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?" + _END,
    "address": r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}" + _END,
    "iso_date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}" + _END,
    "day_date": r"[0-9]{2}([./])[0-9]{2}\1[0-9]{4}" + _END,
    "social": r"[0-9]{3}-[0-9]{2}-[0-9]{4}" + _END,
    "phone": r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}" + _END,
    "card": r"(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}(?:[ -][0-9]{1,3})?|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})" + _END,
}
FOUND = r"(?<![\p{L}\p{N}])(?:" + "|".join(PATTERNS.values()) + ")"


def permuted(value: Column, left: Column | int, right: Column | int, key: Column | str, kind: str) -> Column:
    """Keyed permutation of 0 .. left * right - 1 by a Feistel network over the number's two parts.

    Each round adds a code of one part to the other, modulo its size, so any two sizes will do.
    """
    left, right = (F.lit(n).cast("long") if isinstance(n, int) else n for n in (left, right))
    key = F.lit(key) if isinstance(key, str) else key

    def code(turn: Column, part: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", key, F.lit(kind), turn.cast("string"), part.cast("string"), key), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def turn(state: Column, n: Column) -> Column:
        even = n % 2 == 0
        return F.struct(F.when(even, (state["a"] + code(n, state["b"]) % left) % left).otherwise(state["a"]).alias("a"),
                        F.when(even, state["b"]).otherwise((state["b"] + code(n, state["a"]) % right) % right).alias("b"))

    return let(value, lambda v: F.aggregate(
        F.sequence(F.lit(0), F.lit(ROUNDS - 1)),
        F.struct(((v - v % right) / right).cast("long").alias("a"), (v % right).alias("b")),
        turn, lambda s: s["a"] * right + s["b"]))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _ten(power: Column) -> Column:
    return F.rpad(F.lit("1"), power + 1, F.lit("0")).cast("long")


def permuted_digits(digits: Column, key: Column | str, kind: str) -> Column:
    """Keyed permutation of the digit strings of one length, of 2 to 18 digits."""
    return let(digits, lambda d: let(F.length(d), lambda n: let((n / 2).cast("int"), lambda half: F.lpad(
        permuted(d.cast("long"), _ten(half), _ten(n - half), key, kind).cast("string"), n, F.lit("0")))))


def filled(pattern: Column, digits: Column) -> Column:
    """``pattern`` with its digits replaced, in order, by ``digits``; all else stays."""
    def put(state: Column, char: Column, source: Column) -> Column:
        digit = char.between("0", "9")
        return F.struct(F.concat(state["text"], F.when(digit, F.substring(source, state["at"], F.lit(1))).otherwise(char)).alias("text"),
                        (state["at"] + digit.cast("int")).alias("at"))

    return let(digits, lambda d: F.aggregate(F.split(pattern, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("at")),
                                             lambda s, c: put(s, c, d), lambda s: s["text"]))


def luhn(digits: Column) -> Column:
    """Luhn remainder of a number with its check digit; 0 if valid."""
    doubled = F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 1, F.get(doubled, d.cast("int"))).otherwise(d.cast("int")))
    return F.aggregate(each, F.lit(0), lambda a, x: a + x) % 10


def _card(found: Column, key: str) -> Column:
    def body(d: Column) -> Column:
        made = permuted_digits(F.substring(d, F.lit(1), F.length(d) - 1), key, "card")
        return let(made, lambda b: F.concat(b, ((10 - luhn(F.concat(b, F.lit("0")))) % 10).cast("string")))
    return let(_digits(found), lambda d: F.when(luhn(d) == 0, filled(found, body(d))).otherwise(found))


def _remainder_97(text: Column) -> Column:
    """The ISO 7064 remainder of an IBAN without spaces: letters count as 10 to 35."""
    moved = F.split(F.concat(F.substring(text, F.lit(5), F.length(text)), F.substring(text, 1, 4)), "")
    return F.aggregate(moved, F.lit(0), lambda a, c: F.when(c.between("0", "9"), (a * 10 + c.try_cast("int")) % 97).otherwise((a * 100 + F.ascii(c) - 55) % 97))


def _iban(found: Column, key: str) -> Column:
    def made(t: Column) -> Column:
        account = F.substring(t, F.lit(5), F.length(t))
        first, rest = F.substring(_digits(account), 1, 16), F.substring(_digits(account), F.lit(17), F.length(t))
        again = F.concat(permuted_digits(first, key, "iban"), F.when(F.length(rest) > 1, permuted_digits(rest, F.concat(F.lit(key), first), "iban")).otherwise(rest))
        return let(F.concat(F.substring(t, 1, 2), F.lit("00"), filled(account, again)),
                   lambda b: F.concat(F.lpad((98 - _remainder_97(b)).cast("string"), 2, "0"), _digits(F.substring(b, F.lit(5), F.length(b)))))
    return let(F.replace(found, F.lit(" "), F.lit("")), lambda t: F.when(
        (_remainder_97(t) == 1) & (F.length(_digits(t)) >= 8), filled(found, made(t))).otherwise(found))


def _address(found: Column, key: str) -> Column:
    def made(p: Column) -> Column:
        number = F.aggregate(p, F.expr("0L"), lambda a, x: a * 256 + x.cast("long"))
        return let(permuted(number, 65536, 65536, key, "address"), lambda n: F.concat_ws(".", *[F.shiftright(n, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)]))
    return let(F.split(found, r"\."), lambda p: F.when(F.forall(p, lambda x: x.cast("int") <= 255), made(p)).otherwise(found))


def _date(found: Column, key: str, pattern: Column | str) -> Column:
    """Dates of 1900 to 2099, 17 * 4297 days, are permuted among themselves."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    day = F.datediff(F.try_to_timestamp(found, pattern).cast("date"), F.lit(FIRST_DAY).cast("date")).cast("long")
    return let(day, lambda n: F.when(n.between(0, 17 * 4297 - 1), F.date_format(
        F.date_add(F.lit(FIRST_DAY).cast("date"), permuted(n, 17, 4297, key, "date").cast("int")), "yyyy-MM-dd")))


def _day_date(found: Column, key: str) -> Column:
    """Day first; a date that is only valid month first is taken so, and keeps that order."""
    d = _digits(found)
    iso = lambda day, month: F.concat_ws("-", F.substring(d, 5, 4), F.substring(d, month, 2), F.substring(d, day, 2))
    back = lambda made, day_first: filled(found, F.concat(*[F.substring(made, at, 2) for at in ((9, 6) if day_first else (6, 9))], F.substring(made, 1, 4)))
    return let(_date(iso(1, 3), key, "yyyy-MM-dd"), lambda a: F.when(a.isNotNull(), back(a, True)).otherwise(
        let(_date(iso(3, 1), key, "yyyy-MM-dd"), lambda b: F.coalesce(back(b, False), found))))


def _social(found: Column, key: str) -> Column:
    """Area 001 to 899 without 666, group 01 to 99, serial 0001 to 9999."""
    area, group, serial = (F.substring(found, *at).cast("long") for at in ((1, 3), (5, 2), (8, 4)))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    index = ((area - 1 - (area > 666).cast("int")) * 99 + group - 1) * 9999 + serial - 1
    part = lambda n, width: F.lpad(n.cast("long").cast("string"), width, "0")

    def shown(n: Column) -> Column:
        head = (n - n % 9999) / 9999
        place = (head - head % 99) / 99 + 1
        return F.concat_ws("-", part(place + (place > 665).cast("int"), 3), part(head % 99 + 1, 2), part(n % 9999 + 1, 4))
    return F.when(valid, let(permuted(index, 898 * 99, 9999, key, "social"), shown)).otherwise(found)


def _phone(found: Column, key: str) -> Column:
    """The country code stays; in zone 1, area and exchange start with 2 to 9 as they must."""
    code = r"^(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
    zone_1 = r"^1[2-9][0-9]{2}[2-9][0-9]{6}$"

    def in_zone_1(d: Column) -> Column:
        number = F.substring(d, 2, 10).cast("long")
        area, rest = (number - number % 10_000_000) / 10_000_000 - 200, number % 10_000_000 - 2_000_000
        return let(permuted((area * 8_000_000 + rest).cast("long"), 800, 8_000_000, key, "phone"),
                   lambda n: F.concat(F.lit("1"), (((n - n % 8_000_000) / 8_000_000 + 200).cast("long") * 10_000_000 + n % 8_000_000 + 2_000_000).cast("string")))

    def other(d: Column) -> Column:
        head = F.regexp_extract(d, code, 1)
        return F.concat(head, permuted_digits(F.substring(d, F.length(head) + 1, F.length(d)), key, "phone"))
    return let(_digits(found), lambda d: F.when(F.length(d).between(8, 15), filled(found, F.when(d.rlike(zone_1), in_zone_1(d)).otherwise(other(d)))).otherwise(found))


def _coded(found: Column, key: str, secret: str) -> Column:
    """``found`` with the part that ``secret`` matches replaced by a keyed code of its length."""
    part = F.regexp_extract(found, secret, 1)
    code = F.sha2(F.concat_ws("|", F.lit(key), F.lower(part), F.lit(key)), 256)
    return let(part, lambda p: F.replace(found, p, F.substring(F.repeat(code, (F.length(p) / 64 + 1).cast("int")), F.lit(1), F.greatest(F.length(p), F.lit(12)))))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one match of ``FOUND``; what isn't valid stays as it is."""
    made = {
        "email": _coded(found, key, "^([^@]+)"),
        "key": F.concat(F.lit("AKIA"), F.upper(F.substring(F.sha2(F.concat_ws("|", F.lit(key), found, F.lit(key)), 256), 1, 16))),
        "secret": _coded(found, key, r"([A-Za-z0-9+/_-]+)$"),
        "iban": _iban(found, key), "address": _address(found, key),
        "iso_date": F.coalesce(_date(found, key, "yyyy-MM-dd"), found), "day_date": _day_date(found, key),
        "social": _social(found, key), "phone": _phone(found, key), "card": _card(found, key),
    }
    chosen = F
    for kind, value in made.items():
        chosen = chosen.when(found.rlike(f"^(?:{PATTERNS[kind]})$"), value)
    return chosen.otherwise(found)


def pseudonymised(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in its texts, and replaced, their number.

    Other columns and all rows stay, but an existing column ``replaced`` is replaced; a null text
    stays null.  ``key`` decides the permutations;
    whoever has it can undo those of numbers and dates.
    """
    found = F.regexp_extract_all(F.col(text), F.lit(FOUND), F.lit(0))
    made = let(found, lambda f: F.struct(f.alias("found"), F.transform(f, lambda m: pseudonym(m, key)).alias("made")))
    rows = docs.withColumn("_names", F.when(F.col(text).isNotNull(), made))
    joined = F.array_join(F.zip_with(F.split(F.col(text), FOUND, -1), F.col("_names.made"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with("_names.found", "_names.made", lambda a, b: a != b), lambda x: x))
    return rows.select(*[joined.alias(c) if c == text else F.col(c) for c in docs.columns if c != "replaced"], F.coalesce(changed, F.lit(0)).alias("replaced"))


def pseudonymised_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """All documents with pseudonyms for the personal data in their texts.

    Without ``key``, the session's setting ``calendula.pseudonym_key`` decides.  The default of that
    is for tests only: it is public, so anyone could undo the pseudonyms.
    """
    key = key or spark.conf.get("calendula.pseudonym_key", "change me")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pseudonymised(docs.select("doc_id", "text"), key)
