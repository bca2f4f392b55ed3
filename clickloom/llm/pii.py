"""Format-preserving pseudonyms for personal data, in built-in functions only.

A pattern finds runs of number groups. Every stretch of a run that has the shape of a value is validated (check
digits, ranges, the calendar), and of the valid ones a set without overlaps is chosen, so a number beside a value does
not hide it. Each is replaced by another valid value of the same format under a keyed permutation. Equal values get
equal pseudonyms in every document, however they are punctuated, and different values never share one. Only dates such
as 31/12/2020 and 3/7/1985 are not always linked with their other spellings. No table of values is kept, so nothing is
shuffled. A text keeps its length, and with it every offset.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_repeat,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    dayofmonth,
    element_at,
    exists,
    flatten,
    floor,
    forall,
    format_string,
    least,
    length,
    lit,
    month,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

from clickloom.llm.columns import let
from clickloom.llm.feistel import FeistelCipher

# Dates from 1900 to 2099 are permuted among themselves. The radices multiply to the number of those days.
MIN_DATE = date(1900, 1, 1)
DAY_RADICES = (17, 4297)

# At least one day in five fits any layout, so the chance of meeting none in this many steps is below 1e-24.
MAX_CYCLE_WALK_STEPS = 256

# A character is replaced by another of the same alphabet.
ACCENTED_ALPHABETS = ("àáâãäåæçèéêëìíîïðñòóôõö", "øùúûüýþ")
EMAIL_ALPHABETS = (string.digits, string.ascii_lowercase, *ACCENTED_ALPHABETS)
# For credentials the alphabets are finer, so that a hexadecimal one stays hexadecimal.
CREDENTIAL_ALPHABETS = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    string.ascii_uppercase,
)

CREDENTIAL_PREFIX_PATTERN = (
    r"(?i:password|passwd|secret|token|api_key|apikey)[\"']? ?[=:] ?[\"']?|\bAKIA"
)

# The Latin letters, digits and signs of a host name, and those of a mailbox.
HOST_CHARS = r"A-Za-zÀ-ÖØ-öø-ɏ0-9\-"
LOCAL_PART_CHARS = f"{HOST_CHARS}._%+"

# A number starts and ends where no word, no longer number and no mailbox goes on.
START_BOUNDARY = r"(?<![A-Za-z0-9_])(?<![0-9][.-])"
END_BOUNDARY = rf"(?![A-Za-z0-9_])(?![.-][0-9])(?![{LOCAL_PART_CHARS}]{{0,64}}+@)"

# A number may start or end at these signs within a run, and spans at most this many of the groups between them.
GROUP_SEPARATOR_PATTERN = "[ /]"
MAX_GROUPS = 9


@dataclass(frozen=True)
class PiiFormat:
    """A kind of value: its pattern, what must surround it, and its pseudonym, which is null for an invalid value."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]
    before: str = START_BOUNDARY
    after: str = END_BOUNDARY

    @property
    def in_context(self) -> str:
        return f"{self.before}(?:{self.pattern}){self.after}"


def pseudonymize(docs: DataFrame, secret: str) -> DataFrame:
    """Replace the personal data in ``text``, and add ``n_pii`` and ``pii_kinds``, the kinds found in reading order.

    Every row stays, with its other columns; those two replace columns of the same names. Null and empty texts are
    returned as they are, and so is any candidate that fails validation. A text of any length is searched whole, and an
    empty table stays empty. Keys derived from ``secret`` are literals of the query plan, so guard event logs as you
    guard the secret.
    """
    return _replace_pii(docs, FeistelCipher(secret))


def reidentify(docs: DataFrame, secret: str) -> DataFrame:
    """Undo ``pseudonymize`` under the same secret.

    A pseudonym directly beside other digits can by chance form another valid value with them. Where that reading
    takes precedence, the stretch is not restored; the pseudonym on its own always is.
    """
    return _replace_pii(docs, FeistelCipher(secret, inverse=True))


def _replace_pii(docs: DataFrame, cipher: FeistelCipher) -> DataFrame:
    if not cipher.secret:
        raise ValueError("pseudonyms need a secret")
    text = col("text")
    names, numbers = (
        "|".join(form.in_context for form in forms)
        for forms in (TEXT_FORMATS, NUMERIC_FORMATS)
    )
    run = rf"{names}|(?:{numbers})(?:{GROUP_SEPARATOR_PATTERN}(?:{numbers}|(?:[0-9A-Z]{{4}}|\d++(?:[.-]\d++)*+){END_BOUNDARY}))*+"

    def rewrite(runs: Column) -> Column:
        new = _interleave(split(text, run), runs["new"])
        return struct(new.alias("text"), flatten(runs["kinds"]).alias("kinds"))

    # Every candidate needs one of these, and looking for them is far cheaper than looking for candidates.
    may_hold_any = text.rlike("[0-9@=:]") | text.contains("AKIA")
    rewritten = let(
        transform(
            _extract_matches(text, run), lambda found: _rewrite_run(found, cipher)
        ),
        rewrite,
    )
    untouched = struct(text, array().cast("array<string>").alias("kinds"))
    result = when(may_hold_any, rewritten).otherwise(untouched)
    found = col("pii_kinds")
    columns = {
        "text": found["text"],
        "pii_kinds": found["kinds"],
        "n_pii": size(found["kinds"]),
    }
    return docs.withColumn("pii_kinds", result).withColumns(columns)


def _rewrite_run(run: Column, cipher: FeistelCipher) -> Column:
    """The run with its chosen values replaced, as ``new``, and their ``kinds``. A name is a single group."""

    def rewritten(groups: Column) -> Column:
        def joined(first: Column, stop: Column) -> Column:
            return array_join(F.slice(groups, first, stop - first), "")

        def readings_from(first: Column) -> Column:
            stops = sequence(first + 1, least(first + MAX_GROUPS, size(groups) + 1))
            return transform(
                stops,
                lambda stop: _evaluate_candidate(
                    joined(first, stop), first, stop, size(groups), cipher
                ),
            )

        def take_if_free(taken: Column, reading: Column) -> Column:
            clashes = exists(
                taken,
                lambda old: (old["first"] < reading["stop"])
                & (reading["first"] < old["stop"]),
            )
            placed = struct(
                *(
                    reading[name].alias(name)
                    for name in ("first", "stop", "new", "kind")
                )
            )
            return when(clashes, taken).otherwise(array_append(taken, placed))

        def assembled(chosen: Column) -> Column:
            gaps = zip_with(
                array_prepend(chosen["stop"], 1),
                array_append(chosen["first"], end),
                joined,
            )
            return struct(
                _interleave(gaps, chosen["new"]).alias("new"),
                chosen["kind"].alias("kinds"),
            )

        end = size(groups) + 1
        nothing = array().cast(
            "array<struct<first:int, stop:int, new:string, kind:string>>"
        )
        readings = array_compact(
            flatten(transform(sequence(lit(1), size(groups)), readings_from))
        )
        return let(
            sort_array(aggregate(sort_array(readings), nothing, take_if_free)),
            assembled,
        )

    is_name = run.rlike(f"^(?:{'|'.join(form.pattern for form in TEXT_FORMATS)})$")
    return let(
        when(is_name, array(run)).otherwise(
            split(run, f"(?<={GROUP_SEPARATOR_PATTERN})")
        ),
        rewritten,
    )


def _evaluate_candidate(
    stretch: Column, first: Column, stop: Column, groups: Column, cipher: FeistelCipher
) -> Column:
    """What becomes of the groups from ``first`` to before ``stop``, or null if they are no valid value.

    Readings sort by precedence: by format, then from the left, then the longer first.
    """

    def read(value: Column) -> Column:
        def outcome(precedence: int, form: PiiFormat) -> Column:
            order = (
                lit(precedence).alias("precedence"),
                first.alias("first"),
                (first - stop).alias("shortness"),
            )
            new = concat(
                form.pseudonym(value, cipher), substr(stretch, length(value) + 1)
            )
            reading = struct(
                *order,
                stop.alias("stop"),
                new.alias("new"),
                lit(form.kind).alias("kind"),
            )
            return when(value.rlike(f"^(?:{form.pattern})$"), reading)

        shaped = coalesce(
            *(
                outcome(*numbered)
                for numbered in enumerate(TEXT_FORMATS + NUMERIC_FORMATS)
            )
        )
        return let(shaped, lambda found: when(found["new"].isNotNull(), found))

    # Every group but the last ends in the sign that separates it from the next.
    return let(
        when(stop > groups, stretch).otherwise(regexp_replace(stretch, ".$", "")), read
    )


def _permute_card(value: Column, cipher: FeistelCipher) -> Column:
    """Keeps the first digit, which names the network, and gets a new Luhn check digit."""

    def luhn(digits: Column) -> Column:
        def weighted(digit: Column, place: Column) -> Column:
            return when(place % 2 == 0, digit).otherwise(
                2 * digit - when(digit > 4, 9).otherwise(0)
            )

        return (
            aggregate(
                transform(reverse(digits), weighted),
                lit(0).cast("long"),
                lambda a, b: a + b,
            )
            % 10
        )

    def completed(body: Column) -> Column:
        return array_append(body, pmod(-luhn(concat(body, array(lit(0)))), lit(10)))

    def pseudonym(digits: Column) -> Column:
        account = _permute_decimal(F.slice(digits, 2, size(digits) - 2), cipher, "card")
        return when(
            luhn(digits) == 0,
            _replace_digits(
                value, let(concat(F.slice(digits, 1, 1), account), completed)
            ),
        )

    return let(_extract_digits(value), pseudonym)


def _permute_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Keeps the country and any letters, and gets new check digits (ISO 7064, modulo 97)."""

    def remainder(number: Column) -> Column:
        rotated = regexp_replace(number, "^(.{4})(.*)$", "$2$1")
        codes = transform(
            _extract_matches(rotated, "[0-9A-Z]"),
            lambda character: conv(character, 36, 10).cast("int"),
        )
        return aggregate(
            codes,
            lit(0),
            lambda rest, code: (rest * when(code > 9, 100).otherwise(10) + code) % 97,
        )

    def completed(account: Column) -> Column:
        check = 98 - remainder(_replace_digits(value, concat(lit([0, 0]), account)))
        return _replace_digits(
            value, concat(_extract_digits(format_string("%02d", check)), account)
        )

    is_valid = (remainder(value) == 1) & substring(value, 3, 2).between("02", "98")
    return when(
        is_valid,
        let(
            _permute_decimal(_extract_digits(substr(value, lit(5))), cipher, "iban"),
            completed,
        ),
    )


def _permute_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """The area is 1 to 899 but not 666, and neither group nor serial is zero."""

    def written(new: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            new[0] + 1 + (new[0] >= 665).cast("int"),
            new[1] + 1,
            new[2] + 1,
        )

    def pseudonym(parts: Column) -> Column:
        area, group, serial = parts[0], parts[1], parts[2]
        is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
        digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
        return when(
            is_valid, let(cipher.permute(digits, lit([898, 99, 9999]), "ssn"), written)
        )

    return let(split(value, "-").cast("array<int>"), pseudonym)


def _permute_north_american_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permutes the last ten digits, so a number is linked with and without its country code."""

    def pseudonym(digits: Column) -> Column:
        national = _permute_decimal(F.slice(digits, -10, 10), cipher, "phone")
        return _replace_digits(
            value, concat(F.slice(digits, 1, size(digits) - 10), national)
        )

    return let(_extract_digits(value), pseudonym)


def _permute_international_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Has 8 to 15 digits, and keeps the first two, which tell the country or its region."""

    def pseudonym(digits: Column) -> Column:
        new = concat(
            F.slice(digits, 1, 2),
            _permute_decimal(F.slice(digits, 3, 13), cipher, "phone"),
        )
        return when(size(digits).between(8, 15), _replace_digits(value, new))

    return let(_extract_digits(value), pseudonym)


def _permute_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Every octet is at most 255, without leading zeros, and keeps its number of digits."""

    def lowest(octet: Column) -> Column:
        return element_at(lit([0, 10, 100]), length(octet))

    def pseudonym(octets: Column) -> Column:
        is_valid = forall(
            octets, lambda octet: octet.cast("int").between(lowest(octet), 255)
        )
        radices = transform(
            octets, lambda octet: element_at(lit([10, 90, 156]), length(octet))
        )
        new = cipher.permute(
            transform(octets, lambda octet: octet.cast("int") - lowest(octet)),
            radices,
            "ip",
        )
        written = zip_with(
            new, octets, lambda digit, octet: (digit + lowest(octet)).cast("string")
        )
        return when(is_valid, array_join(written, "."))

    return let(split(value, r"\."), pseudonym)


def _permute_date(value: Column, cipher: FeistelCipher) -> Column:
    """A real day becomes another real day, the same one in every layout that can write any day.

    Where the year comes last, the day is first if dots follow it or if it is too high for a month. In that last
    case the pseudonym must be read the same way, and a day or month of one digit must stay one. So the permutation
    is applied until the day fits the layout again.
    """
    high, low = DAY_RADICES
    is_year_first = value.rlike(r"^\d{4}")
    is_dotted = value.contains(".")
    needs_high_day = ~is_year_first & ~is_dotted & value.rlike(r"^(?:1[3-9]|[2-9]\d)")

    def reordered(fields: Column, if_month_first: str) -> Column:
        order = (
            when(is_year_first, "$1-$2-$3")
            .when(is_dotted | needs_high_day, "$3-$2-$1")
            .otherwise(if_month_first)
        )
        return regexp_replace(fields, r"(\d+)\D(\d+)\D(\d+)", order)

    iso = reordered(value, "$3-$1-$2")
    needs_low_month = iso.rlike(r"-\d-")
    needs_low_day = iso.rlike(r"-\d$")

    def walk(day: Column, step: Column) -> Column:
        number = datediff(day, lit(MIN_DATE))
        digits = cipher.permute(
            array(floor(number / low), number % low), lit([high, low]), "date"
        )
        following = let(
            digits,
            lambda new: date_add(lit(MIN_DATE), (new[0] * low + new[1]).cast("int")),
        )
        is_too_wide = ((dayofmonth(day) > 9) & needs_low_day) | (
            (month(day) > 9) & needs_low_month
        )
        is_misread = (dayofmonth(day) <= 12) & needs_high_day
        return when((step == 1) | is_too_wide | is_misread, following).otherwise(day)

    def pseudonym(day: Column) -> Column:
        steps = when(
            needs_high_day | needs_low_day | needs_low_month, MAX_CYCLE_WALK_STEPS
        ).otherwise(1)
        new = aggregate(sequence(lit(1), steps), day, walk).cast("string")
        fields = (when(is_low, short).otherwise(full) for is_low, short, full in widths)
        fitted = regexp_replace(new, lit(r"-(\d(\d))-(\d(\d))"), concat(*fields))
        written = _replace_digits(value, _extract_digits(reordered(fitted, "$2-$3-$1")))
        return when(datediff(day, lit(MIN_DATE)).between(0, high * low - 1), written)

    widths = (needs_low_month, "-$2", "-$1"), (needs_low_day, "-$4", "-$3")
    return let(iso.try_cast("date"), pseudonym)


def _permute_email(value: Column, cipher: FeistelCipher) -> Column:
    """Keeps punctuation, rare letters, the case of each letter and the top-level domain. Case does not break a link."""
    small = "".join(EMAIL_ALPHABETS[1:])

    def in_old_case(old: Column, new: Column) -> Column:
        return when(lit(small.upper()).contains(old), upper(new)).otherwise(new)

    name = translate(regexp_replace(value, r"\.[A-Za-z]+$", ""), small.upper(), small)
    new = _permute_characters(name, EMAIL_ALPHABETS, cipher, "email")
    whole = concat_ws(".", new, substring_index(value, ".", -1))
    return array_join(
        zip_with(
            _extract_matches(value, "."), _extract_matches(whole, "."), in_old_case
        ),
        "",
    )


def _permute_credential(value: Column, cipher: FeistelCipher) -> Column:
    """Keeps the words that announce it."""
    lead = regexp_extract(value, f"^(?:{CREDENTIAL_PREFIX_PATTERN})", 0)
    rest = substr(value, length(lead) + 1)
    return concat(
        lead, _permute_characters(rest, CREDENTIAL_ALPHABETS, cipher, "credential")
    )


def _permute_characters(
    value: Column, alphabets: Sequence[str], cipher: FeistelCipher, domain: str
) -> Column:
    """Each alphabet is a run of consecutive code points. Other characters stay where they are."""
    listed = f"[{''.join(alphabets)}]"

    def of_alphabet(codes: Column, measure: Callable[[str], int]) -> Column:
        def one(code: Column) -> Column:
            return coalesce(
                *(
                    when(code.between(ord(run[0]), ord(run[-1])), measure(run))
                    for run in alphabets
                )
            )

        return transform(codes, one)

    def permuted(codes: Column) -> Column:
        firsts = of_alphabet(codes, lambda run: ord(run[0]))
        digits = zip_with(codes, firsts, lambda code, first: code - first)
        new = cipher.permute(digits, of_alphabet(codes, len), domain)
        return zip_with(new, firsts, lambda digit, first: char(digit + first))

    codes = transform(
        _extract_matches(value, listed), lambda character: F.ascii(character)
    )
    return _interleave(split(value, listed), let(codes, permuted))


def _permute_decimal(digits: Column, cipher: FeistelCipher, domain: str) -> Column:
    return cipher.permute(digits, array_repeat(lit(10), size(digits)), domain)


def _extract_matches(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _extract_digits(value: Column) -> Column:
    return _extract_matches(value, "[0-9]").cast("array<bigint>")


def _replace_digits(value: Column, digits: Column) -> Column:
    """Write ``digits`` into the places where ``value`` has digits."""
    return _interleave(split(value, "[0-9]"), digits.cast("array<string>"))


def _interleave(gaps: Column, fillings: Column) -> Column:
    return array_join(
        zip_with(gaps, fillings, lambda gap, filling: concat_ws("", gap, filling)), ""
    )


# Values that need no validation.
TEXT_FORMATS = (
    PiiFormat(
        "credential",
        rf"(?:{CREDENTIAL_PREFIX_PATTERN})[A-Za-z0-9_+/-]{{8,}}+",
        _permute_credential,
        before="",
        after="(?!@)",
    ),
    PiiFormat(
        "email",
        rf"[{LOCAL_PART_CHARS}]++@(?:[{HOST_CHARS}]++\.){{1,16}}[A-Za-z]{{2,24}}",
        _permute_email,
        f"(?<![{LOCAL_PART_CHARS}])",
        after="",
    ),
)

CARD_PATTERN = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"

# Where valid values overlap, the first listed wins. The cards of the large networks start with 3 to 6.
NUMERIC_FORMATS = (
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: \d{1,3})?)",
        _permute_iban,
    ),
    PiiFormat("card", f"(?=[3-6])(?:{CARD_PATTERN})", _permute_card),
    PiiFormat("ssn", r"\d{3}-\d{2}-\d{4}", _permute_ssn),
    PiiFormat("ip", r"\d{1,3}(?:\.\d{1,3}){3}", _permute_ip_address),
    PiiFormat(
        "date",
        r"\d{4}(?:-\d\d-|/\d\d/)\d\d|\d\d?(?:-\d\d?-|/\d\d?/|\.\d\d?\.)\d{4}",
        _permute_date,
        after=rf"(?:(?=T\d)|{END_BOUNDARY})",
    ),
    PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}",
        _permute_north_american_phone,
    ),
    PiiFormat(
        "phone",
        r"\+[2-9]\d{0,14}(?: ?\(\d{1,4}\) ?\d{1,8})?(?:[ .-]\d{1,8}){0,5}",
        _permute_international_phone,
    ),
    PiiFormat("card", CARD_PATTERN, _permute_card),
)
