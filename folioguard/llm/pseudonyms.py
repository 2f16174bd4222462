"""Format-preserving pseudonymization of PII in text.

For a given key, a value maps to the same pseudonym in every document and every run, which preserves referential
integrity without a lookup table or shuffle. Anyone with the key can recover the original values. Names and street
addresses are not detected.
"""

import re
import string
import unicodedata
from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from folioguard.llm.feistel import FeistelCycle
from folioguard.llm.words import map_texts

# Regex for each PII type. If several match, the first takes precedence.
PII_PATTERNS = {
    "email": r"[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,24}",
    "iban": r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}[0-9])?)",
    "secret": r"(?=[a-fA-F]{0,31}[0-9])[0-9a-fA-F]{32,128}",
    "ip_address": r"(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
    "date": r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4}",
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "card": r"(?<![0-9]\.)(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})",
    "phone": r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|\+[0-9](?:\)?[ -]?\(?[0-9]){7,14}",
}
FIRST_DAY = date(1900, 1, 1).toordinal()
LAST_DAY = date(2099, 12, 31).toordinal()

_PII_NAMED_GROUPS = "|".join(
    f"(?P<{kind}>{pattern})" for kind, pattern in PII_PATTERNS.items()
)
# A match must not be part of a longer word or number, but may be followed by an ISO 8601 time.
_PII_REGEX = re.compile(
    rf"(?<!\w)(?:{_PII_NAMED_GROUPS})(?:(?!\w|\.[0-9])|(?=T[0-9]{{2}}:))"
)
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "length": pa.int32()})
_RESULT_SCHEMA = (
    "struct<text string, spans array<struct<kind string, start int, length int>>>"
)


def pseudonymize(documents: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize PII in ``text`` and record each replacement's ``kind``, ``start`` and ``length`` in ``pii_spans``.

    Offsets are zero-based code point positions, valid for both input and output because pseudonyms preserve length.
    Only valid values are replaced, and their pseudonyms are valid too: real dates, octets up to 255, issuable social
    security numbers, and correct IBAN or card check digits. A 16-digit number is treated as a card even if it fails
    the Luhn check, in which case its pseudonym fails too. Separators, country codes and top-level domains are preserved.

    Text without PII is unchanged and has no spans; null text stays null. Rows are processed independently, and other
    columns pass through.
    """
    return _replace_pii_in_documents(documents, FeistelCycle(key))


def depseudonymize(documents: DataFrame, key: bytes) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key."""
    return _replace_pii_in_documents(documents, FeistelCycle(key, step=-1))


def replace_pii(
    text: str, cycle: FeistelCycle
) -> tuple[str, list[tuple[str, int, int]]]:
    """Replace PII using the ``cycle`` permutation and return the new text and the replaced spans."""
    spans = []

    def replace_match(match: re.Match) -> str:
        pseudonym = _REPLACERS[match.lastgroup](match[0], cycle)
        if pseudonym is not None:
            spans.append((match.lastgroup, match.start(), len(pseudonym)))
        return pseudonym or match[0]

    return _PII_REGEX.sub(replace_match, text), spans


def _replace_pii_in_documents(documents: DataFrame, cycle: FeistelCycle) -> DataFrame:
    if not cycle.key:
        raise ValueError("Pseudonyms need a secret key.")

    def replace_batch(texts: pa.Array) -> pa.Array:
        candidates = pc.if_else(
            pc.match_substring_regex(texts, "[0-9@]"), texts, ""
        ).to_pylist()
        results = [replace_pii(text, cycle) for text in candidates]
        # Return only changed texts to reduce data transfer from the Python worker.
        changed_texts = pa.array(
            [text if spans else None for text, spans in results], pa.string()
        )
        span_lists = pa.array([spans for _, spans in results], pa.list_(_SPAN_TYPE))
        return pa.StructArray.from_arrays(
            [changed_texts, span_lists], ["text", "spans"]
        )

    replaced_df = documents.select(
        struct("*").alias("row"),
        map_texts(col("text"), replace_batch, _RESULT_SCHEMA).alias("new"),
    )
    updated_row = (
        col("row")
        .withField("text", coalesce("new.text", "row.text"))
        .withField("pii_spans", col("new.spans"))
    )
    return replaced_df.select(updated_row.alias("row")).select("row.*")


def _replace_characters(
    value: str, alphabets: tuple[str, ...], cycle: FeistelCycle, kind: str
) -> str:
    """Replace each character with one from the same alphabet. Characters outside ``alphabets`` are unchanged."""
    char_alphabets = [
        next((alphabet for alphabet in alphabets if character in alphabet), character)
        for character in value
    ]
    return "".join(cycle.symbols(value, char_alphabets, kind))


def _script_letters(letter: str) -> str:
    """Return the letters in the same Unicode category and 128-code-point block as ``letter``."""
    block = map(chr, range(ord(letter) & ~127, (ord(letter) | 127) + 1))
    return "".join(
        character
        for character in block
        if unicodedata.category(character) == unicodedata.category(letter)
    )


def _replace_email(value: str, cycle: FeistelCycle) -> str:
    prefix, dot, tld = value.rpartition(".")
    script_alphabets = (
        _script_letters(letter)
        for letter in set(prefix)
        if letter.isalpha() and not letter.isascii()
    )
    alphabets = (
        string.digits,
        string.ascii_lowercase,
        string.ascii_uppercase,
        *script_alphabets,
    )
    return _replace_characters(prefix, alphabets, cycle, "email") + dot + tld


def _replace_iban(value: str, cycle: FeistelCycle) -> str | None:
    def compute_check_digits(account: str) -> str:
        number = "".join(
            str(int(character, 36))
            for character in account.replace(" ", "") + value[:2]
        )
        return f"{98 - int(number) * 100 % 97:02}"

    if compute_check_digits(value[4:]) != value[2:4]:
        return None
    account = _replace_characters(
        value[4:], (string.digits, string.ascii_uppercase), cycle, "iban"
    )
    return value[:2] + compute_check_digits(account) + account


def _replace_secret(value: str, cycle: FeistelCycle) -> str:
    return _replace_characters(
        value, (string.digits, "abcdef", "ABCDEF"), cycle, "secret"
    )


def _replace_ip_address(value: str, cycle: FeistelCycle) -> str | None:
    octets = value.split(".")
    valid_ranges = [
        (range(10), range(10, 100), range(100, 256))[len(octet) - 1] for octet in octets
    ]
    if any(
        int(octet) not in allowed
        for octet, allowed in zip(octets, valid_ranges, strict=True)
    ):
        return None
    return ".".join(
        map(
            str,
            cycle.symbols([int(octet) for octet in octets], valid_ranges, "ip_address"),
        )
    )


def _replace_date(value: str, cycle: FeistelCycle) -> str | None:
    """Replace a date, preserving its format.

    Slash-separated dates are parsed month-first unless the first field exceeds 12. In that case the pseudonym's day
    also exceeds 12, so it parses the same way.
    """
    is_day_first_slash = "/" in value and int(value[:2]) > 12
    field_order = (
        "ymd"
        if "-" in value
        else "dmy" if "." in value or is_day_first_slash else "mdy"
    )
    parts = dict(zip(field_order, map(int, re.split("[-./]", value)), strict=True))
    try:
        ordinal = date(parts["y"], parts["m"], parts["d"]).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= ordinal <= LAST_DAY:
        return None

    def preserves_field_order(day_offset: int) -> bool:
        return (
            not is_day_first_slash or date.fromordinal(FIRST_DAY + day_offset).day > 12
        )

    new_date = date.fromordinal(
        FIRST_DAY
        + cycle.number(
            ordinal - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date", preserves_field_order
        )
    )
    formatted_parts = {
        "y": f"{new_date.year}",
        "m": f"{new_date.month:02}",
        "d": f"{new_date.day:02}",
    }
    return value.strip(string.digits)[0].join(
        formatted_parts[field] for field in field_order
    )


def _replace_ssn(value: str, cycle: FeistelCycle) -> str | None:
    parts = [int(part) for part in value.split("-")]
    valid_ranges = [
        [area for area in range(1, 900) if area != 666],
        range(1, 100),
        range(1, 10_000),
    ]
    if any(
        part not in allowed for part, allowed in zip(parts, valid_ranges, strict=True)
    ):
        return None
    return "{:03}-{:02}-{:04}".format(*cycle.symbols(parts, valid_ranges, "ssn"))


def _replace_card(value: str, cycle: FeistelCycle) -> str | None:
    def luhn_checksum(number: str) -> int:
        digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
        return (
            sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
        ) % 10

    if luhn_checksum(value) and sum(map(str.isdigit, value)) != 16:
        return None
    payload = _replace_characters(value[:-1], (string.digits,), cycle, "card")
    return payload + str((luhn_checksum(value) - luhn_checksum(payload + "0")) % 10)


def _replace_phone(value: str, cycle: FeistelCycle) -> str:
    country_code = re.match(r"(?:\+(?:1|[0-9]{1,3}\b|[0-9]{2}))?", value)[0]
    return country_code + _replace_characters(
        value[len(country_code) :], (string.digits,), cycle, "phone"
    )


_REPLACERS = {
    "email": _replace_email,
    "iban": _replace_iban,
    "secret": _replace_secret,
    "ip_address": _replace_ip_address,
    "date": _replace_date,
    "ssn": _replace_ssn,
    "card": _replace_card,
    "phone": _replace_phone,
}
