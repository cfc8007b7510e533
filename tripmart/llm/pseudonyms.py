"""Format-preserving pseudonymization of PII, such as account numbers, dates and addresses.

Each value is validated, parsed as a mixed-radix number, permuted with a keyed cipher and reformatted.
The mapping is deterministic across documents, one-to-one, and reversible by anyone who has the key.
It uses only built-in Spark expressions and runs in a single pass without a shuffle.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.identifiers import named, without
from tripmart.llm.feistel import Feistel, let

# (first code point, size) of each range of interchangeable characters:
# digits, a-z, A-Z, and the accented letters of Latin-1.
_ALPHABETS = (
    (0x30, 10),
    (0x61, 26),
    (0x41, 26),
    (0xE0, 23),
    (0xF8, 8),
    (0xC0, 23),
    (0xD8, 8),
)
# The years 1900 to 2099 span 73,049 days, factored here into two radices.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_YEAR = r"(?:19|20)\d\d"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_PHONE_LAYOUTS = (
    r"(?:\+\d{1,3}[ .-]?|(?:00)?1[.-]|1(?=\())?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
    r"\+\d{8,15}",
    r"\+\d{1,3}(?:[ -]\d{1,8}){1,2}(?:[ -]\d{2,4}){0,3}",
)
_DATE_LAYOUTS = {
    rf"{_YEAR}-\d\d-\d\d": "yyyy-MM-dd",
    rf"\d\d\.\d\d\.{_YEAR}": "dd.MM.yyyy",
    rf"\d\d/\d\d/{_YEAR}": "MM/dd/yyyy",
    rf"{_MONTH} [1-9]\d?, {_YEAR}": "MMMM d, yyyy",
    rf"[1-9]\d? {_MONTH} {_YEAR}": "d MMMM yyyy",
}
# Country codes by IBAN length, used to find the end of a space-separated IBAN.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}
# Word characters for boundary checks. Excludes caseless scripts such as Chinese, which put no spaces around numbers.
_WORD_CHAR = r"[\p{LC}\d_]"


class PiiFormat(NamedTuple):
    """A PII regex `pattern` and a `rewrite` function that returns a match's pseudonym, or null if it is invalid."""

    pattern: str
    rewrite: Callable[[Column, Feistel], Column]


def pseudonymize(
    documents: DataFrame,
    key: str | Column,
    kinds: Sequence[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Replace PII in each text with pseudonyms, and add `n_pseudonyms` and `pii_kinds` (distinct, sorted).

    Supported `kinds` (all enabled by default) and what their pseudonyms preserve:

    - `email`: the domain, and the positions of letters, digits and symbols in the local part;
    - `iban` (valid checksum): the country, the format and a valid checksum;
    - `card` (13 to 19 digits, Luhn valid): the first digit, the format and a valid check digit. Three
      digits after four groups of four are treated as part of the card, and the last of them may change;
    - `ssn` (issuable), `ipv4` (octets up to 255), `date` (valid, 1900 to 2099): validity and format.
      A date maps to the same pseudonym in every format;
    - `phone`: the format and any digits before the last ten, or the first two if there are fewer than ten.

    Invalid values and null or empty texts are left unchanged. Texts are not truncated, rows are processed
    independently (including duplicates), and existing `n_pseudonyms` and `pii_kinds` columns are overwritten.
    A string `key` is visible in query plans; to avoid that, pass a Column that reads it from a secret store.
    """
    return _rewrite_pii(documents, Feistel(F.lit(key)), kinds, text)


def restore(
    documents: DataFrame,
    key: str | Column,
    kinds: Sequence[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """Reverse `pseudonymize`, given the same key and kinds."""
    return _rewrite_pii(documents, Feistel(F.lit(key), inverse=True), kinds, text)


def _rewrite_pii(
    documents: DataFrame, cipher: Feistel, kinds: Sequence[str] | None, text: str
) -> DataFrame:
    if unknown := set(kinds or ()) - FORMATS.keys():
        raise ValueError(f"unknown kinds {sorted(unknown)}; there are {list(FORMATS)}")
    formats = {kind: fmt for kind, fmt in FORMATS.items() if not kinds or kind in kinds}
    # The lookahead rejects most words before any of the alternatives are tried.
    alternatives = "|".join(f"(?:{fmt.pattern})" for fmt in formats.values())
    pattern = rf"(?<!{_WORD_CHAR})(?=[\d+(A-Z]|[^\s@]{{1,64}}+@)(?:{alternatives})"

    def rewrite_match(value: Column) -> Column:
        case_expr = F
        for kind, fmt in formats.items():
            result = F.struct(
                F.lit(kind).alias("kind"), fmt.rewrite(value, cipher).alias("pseudonym")
            )
            case_expr = case_expr.when(value.rlike(f"^(?:{fmt.pattern})$"), result)
        return case_expr

    def build_result(values: Column, replacements: Column) -> Column:
        new_values = F.zip_with(
            replacements["pseudonym"], values, lambda new, old: F.coalesce(new, old)
        )
        parts = F.zip_with(
            F.split(original, pattern),
            new_values,
            lambda prefix, value: F.concat_ws("", prefix, value),
        )
        changed = F.filter(replacements, lambda x: x["pseudonym"].isNotNull())
        return F.struct(
            F.when(F.size(changed) > 0, F.array_join(parts, ""))
            .otherwise(original)
            .alias(text),
            F.size(changed).cast("bigint").alias("n_pseudonyms"),
            F.array_sort(F.array_distinct(changed["kind"])).alias("pii_kinds"),
        )

    original = named(text)
    matches = F.regexp_extract_all(original, F.lit(pattern), 0)
    values = F.when(original.rlike(r"[\d@]"), matches).otherwise(F.array())
    result = let(
        values,
        lambda values: let(
            F.transform(values, rewrite_match), lambda x: build_result(values, x)
        ),
    )
    retained_cols = without(documents.columns, ["n_pseudonyms", "pii_kinds"])
    rewritten_df = documents.select(
        *map(named, without(retained_cols, [text])), F.inline(F.array(result))
    )
    return rewritten_df.select(*map(named, retained_cols), "n_pseudonyms", "pii_kinds")


def _characters(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit("."), 0)


def _permute_characters(value: Column, cipher: Feistel, tweak: Column) -> Column:
    """Map each character to one from the same alphabet, leaving characters outside `_ALPHABETS` unchanged."""

    def find_alphabet(character: Column) -> Column:
        code_point, expr = F.ascii(character), F
        for first, size in _ALPHABETS:
            expr = expr.when(
                code_point.between(first, first + size - 1),
                F.array(F.lit(first), F.lit(size)),
            )
        expr = expr.otherwise(F.array(code_point, F.lit(1)))
        return let(
            expr,
            lambda x: F.struct(
                x[0].alias("first"), x[1].alias("size"), character.alias("character")
            ),
        )

    def apply_cipher(alphabets: Column) -> Column:
        indices = F.transform(alphabets, lambda x: F.ascii(x["character"]) - x["first"])
        permuted = cipher.permute(indices, alphabets["size"], tweak)
        new_chars = F.zip_with(
            alphabets,
            permuted,
            lambda x, n: F.when(x["size"] > 1, F.char(x["first"] + n)).otherwise(
                x["character"]
            ),
        )
        return F.array_join(new_chars, "")

    return let(F.transform(_characters(value), find_alphabet), apply_cipher)


def _rewrite_preserving_separators(
    value: Column, char_class: str, rewrite: Callable[[Column], Column]
) -> Column:
    """Rewrite the characters matching `char_class` as a single string, then reinsert the separators."""
    rewritten = rewrite(F.regexp_replace(value, f"[^{char_class}]", ""))
    separators = F.split(value, f"[{char_class}]")
    return F.array_join(
        F.zip_with(
            separators, _characters(rewritten), lambda sep, x: F.concat_ws("", sep, x)
        ),
        "",
    )


def _pseudonymize_email(value: Column, cipher: Feistel) -> Column:
    local_part = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)
    return F.concat(
        _permute_characters(local_part, cipher, F.lower(domain)), F.lit("@"), domain
    )


def _luhn_sum(digits: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return weighted - 9 * (weighted > 9).cast("int")

    return F.aggregate(
        F.transform(_characters(F.reverse(digits)), apply_weight),
        F.lit(0),
        lambda acc, x: acc + x,
    )


def _pseudonymize_card(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize a card number. 19 digits may be a 16-digit card plus its CVV, so both checksums are preserved."""

    def add_check_digit(payload: Column, checksum: Column) -> Column:
        return let(
            payload,
            lambda x: F.concat(
                x, F.pmod(checksum - _luhn_sum(F.concat(x, F.lit("0"))), 10)
            ),
        )

    def rewrite(digits: Column) -> Column:
        is_long = F.length(digits) == 19
        card_number = F.when(is_long, F.substring(digits, 1, 16)).otherwise(digits)
        network = F.substring(card_number, 1, 1)
        account = F.substring(card_number, 2, F.length(card_number) - 2)
        permuted = F.concat(
            network,
            _permute_characters(account, cipher, F.concat(F.lit("card"), network)),
        )

        def build_pseudonym(sums: Column) -> Column:
            def append_suffix(pan: Column) -> Column:
                return F.when(
                    is_long,
                    add_check_digit(F.concat(pan, F.substring(digits, 17, 2)), sums[0]),
                ).otherwise(pan)

            is_valid = (sums[0] == 0) | (value != digits) & (sums[1] == 0)
            return F.when(
                is_valid, let(add_check_digit(permuted, sums[1]), append_suffix)
            )

        return let(
            F.transform(F.array(digits, card_number), lambda x: _luhn_sum(x) % 10),
            build_pseudonym,
        )

    return _rewrite_preserving_separators(value, "0-9", rewrite)


def _iban_check_digits(country: Column, account: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    remainder = F.aggregate(
        _characters(F.concat(account, country, F.lit("00"))), F.lit(0), update_remainder
    )
    return F.lpad((98 - remainder).cast("string"), 2, "0")


def _pseudonymize_iban(value: Column, cipher: Feistel) -> Column:
    def rewrite(iban: Column) -> Column:
        country = F.substring(iban, 1, 2)
        check_digits = F.substring(iban, 3, 2)
        account = F.substring(iban, 5, 34)
        permuted = _permute_characters(account, cipher, country)
        new_iban = let(
            permuted, lambda x: F.concat(country, _iban_check_digits(country, x), x)
        )
        return F.when(_iban_check_digits(country, account) == check_digits, new_iban)

    return _rewrite_preserving_separators(value, "0-9A-Z", rewrite)


def _pseudonymize_phone(value: Column, cipher: Feistel) -> Column:
    def rewrite(digits: Column) -> Column:
        suffix_len = F.when(F.length(digits) >= 10, 10).otherwise(F.length(digits) - 2)
        suffix = _permute_characters(
            F.right(digits, suffix_len), cipher, F.lit("phone")
        )
        return F.when(
            F.length(digits).between(8, 15),
            F.concat(F.left(digits, F.length(digits) - suffix_len), suffix),
        )

    return _rewrite_preserving_separators(value, "0-9", rewrite)


def _pseudonymize_ssn(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize an SSN within the valid ranges: area 1-899 (except 666), group 1-99 and serial 1-9999."""
    area, group, serial = (F.split(value, "-")[part].cast("int") for part in range(3))
    indices = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    permuted = cipher.permute(indices, F.lit([898, 99, 9999]), F.lit("ssn"))

    def format_ssn(parts: Column) -> Column:
        area_offset = (parts[0] >= 665).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", parts[0] + 1 + area_offset, parts[1] + 1, parts[2] + 1
        )

    return F.when(
        area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0),
        let(permuted, format_ssn),
    )


def _pseudonymize_ipv4(value: Column, cipher: Feistel) -> Column:
    octets = cipher.permute(F.split(value, r"\."), F.lit([256] * 4), F.lit("ipv4"))
    return F.array_join(octets.cast("array<string>"), ".")


def _pseudonymize_date(value: Column, cipher: Feistel) -> Column:
    first_day, (_, radix) = F.lit(_FIRST_DAY).cast("date"), _DAY_RADICES

    def apply_format(func: Callable[[str], Column]) -> Column:
        return F.coalesce(
            *(
                F.when(value.rlike(f"^{pattern}$"), func(fmt))
                for pattern, fmt in _DATE_LAYOUTS.items()
            )
        )

    def permute_date(days: Column) -> Column:
        digits = cipher.permute(
            F.array(F.floor(days / radix), days % radix),
            F.lit(list(_DAY_RADICES)),
            F.lit("date"),
        )
        new_days = let(digits, lambda x: (x[0] * radix + x[1]).cast("int"))
        return F.when(days.isNotNull(), F.date_add(first_day, new_days))

    days = F.datediff(apply_format(lambda fmt: F.try_to_date(value, fmt)), first_day)
    return let(
        let(days, permute_date),
        lambda date: apply_format(lambda fmt: F.date_format(date, fmt)),
    )


def _with_token_boundaries(pattern: str, separators: str = "", suffix: str = "") -> str:
    """Reject matches inside a longer word (except before `suffix`) or joined to more digits by `separators`."""
    lookbehind, lookahead = (
        (rf"(?<!\d[{separators}])", rf"(?![{separators}]\d)")
        if separators
        else ("", "")
    )
    end_boundary = (
        f"(?:(?!{_WORD_CHAR})|(?={suffix}))" if suffix else f"(?!{_WORD_CHAR})"
    )
    return f"{lookbehind}(?:{pattern}){lookahead}{end_boundary}"


def _iban_pattern() -> str:
    patterns = [r"[A-Z]{2}\d\d[A-Z\d]{11,30}"]
    for length, countries in _IBAN_COUNTRIES.items():
        partial_group = rf" [A-Z\d]{{{length % 4}}}" if length % 4 else ""
        patterns.append(
            rf"(?:{countries.replace(' ', '|')})\d\d(?: [A-Z\d]{{4}}){{{length // 4 - 1}}}{partial_group}"
        )
    patterns.append(r"[A-Z]{2}\d\d [A-Z\d]{4}(?: \d{4}){1,6}(?: \d{1,3})?")
    return rf"(?=[A-Z]{{2}}\d)(?:{'|'.join(patterns)})"


_EMAIL_PATTERN = r"[\p{LC}\d_][\p{LC}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}\.){1,8}(?:\p{LC}{2,24}|\p{Lo}{2,24})"
_GROUPED_CARD_PATTERN = r"\d{4}(?: \d{4}){3} \d{3}|\d{4}(?:-\d{4}){3}-\d{3}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
_DATE_PATTERNS = (
    _with_token_boundaries(pattern, re.sub("[^./-]", "", fmt)[:1], r"T\d")
    for pattern, fmt in _DATE_LAYOUTS.items()
)

FORMATS = {
    "email": PiiFormat(_with_token_boundaries(_EMAIL_PATTERN), _pseudonymize_email),
    "iban": PiiFormat(_with_token_boundaries(_iban_pattern()), _pseudonymize_iban),
    "card": PiiFormat(
        _with_token_boundaries(r"\d{13,19}", ".")
        + "|"
        + _with_token_boundaries(_GROUPED_CARD_PATTERN, ".-"),
        _pseudonymize_card,
    ),
    "ssn": PiiFormat(
        _with_token_boundaries(r"\d{3}-\d\d-\d{4}", "-"), _pseudonymize_ssn
    ),
    "ipv4": PiiFormat(
        _with_token_boundaries(rf"{_OCTET}(?:\.{_OCTET}){{3}}", "."), _pseudonymize_ipv4
    ),
    "date": PiiFormat("|".join(_DATE_PATTERNS), _pseudonymize_date),
    "phone": PiiFormat(
        _with_token_boundaries("|".join(_PHONE_LAYOUTS), ".-", r"x\d"),
        _pseudonymize_phone,
    ),
}
