"""Synthetic sentences for bootstrapping the PII model when no labelled spans are available.

All values are fake. Each sentence contains either PII or a hard negative: a number or phrase that
only resembles it. Labelled texts from the target corpus can supplement or replace these examples.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from textsieve.runtime import dataframe_from_rows

SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Placeholders: 9 is any digit, 8 a digit from 2 to 9, O an octet, H a group of hex digits, W a word,
# T a top-level domain, Y a year, M a month and C a Luhn check digit. Other characters are literal.
VALUE_TEMPLATES = {
    "email": (
        "W [at] W [dot] T|W.W(at)W(dot)T|W at W dot T|W99[at]W.T|W @ W.T|Wé@W.T|W.W@Wü.T"
        "|W {at} W.W.T|W.W@W.T"
    ),
    "ip": "O[.]O[.]O[.]O|O.O.O[.]O|O(.)O(.)O(.)O|O.O.O.O|H:H:H:H:H:H:H:H|H:H::H|H:H:H::H:H",
    "card": (
        "4999.9999.9999.999C|5999/9999/9999/999C|4999 9999 9999 999C|5999-9999-9999-999C"
        "|499999999999999C|599999999999999C|3799 999999 9999C|37999999999999C"
    ),
    "phone": (
        "(899) 899-9999|899-899-9999|899.899.9999|1-899-899-9999|+1 (899) 899-9999|899 899 9999"
        "|089 99999999|08 99 99 99 99|0899/9999999|(089) 9999 9999|899 99 99 99|08999 999999"
    ),
    None: (
        "Y-M-M|M.M.Y|M/M/Y|Y-Y|Y - Y|M:M:M|Y-M-M M:M|89 999 999|899.999.999|89.99|89-99|899-999"
        "|8999999999|1699999999999|9999999999999999|9999 9999 9999 9999|9999-9999-9999-9999"
        "|8999-9999|89 99 99|89999-9999|899[.]899[.]899[.]899|899.899.899.899|W at W.W|W at W.T"
        "|W at W.W.W|W @ W.W|ab:c9:9e:f9:9a:99|89 99 99 99 99 99 99|899 999 999 999|Y Y Y"
    ),
}
CONTEXT_PREFIXES = {
    "email": "mail|write to|contact|E-Mail:|courriel :|correo:|send it to|reach me:",
    "ip": "host|server|IP|client address|logged in from|connect to",
    "card": "card|Visa|paid with|Karte|carte|tarjeta|charge",
    "phone": "call|phone:|Tel.|fax|mobile|Telefon|appelez le|llame al|reach us on",
    None: "order|invoice no.|ISBN|version|serial|ref|ticket|total|Rechnung|commande|pedido|page",
}


def generate_synthetic_examples(
    spark: SparkSession, count: int = 4000, seed: int = 1
) -> DataFrame:
    """Generate ``count`` sentences with ground-truth ``spans``, deterministically from ``seed``."""
    rng = random.Random(seed)
    return dataframe_from_rows(
        spark, (_generate_example(rng) for _ in range(count)), SCHEMA
    )


def _generate_example(rng: random.Random) -> tuple[str, list[dict]]:
    kind = rng.choice([*VALUE_TEMPLATES, None, None])
    value = _fill_template(rng.choice(VALUE_TEMPLATES[kind].split("|")), rng)
    context_prefix = (
        rng.choice(CONTEXT_PREFIXES[kind].split("|")) if rng.random() < 0.6 else ""
    )
    if kind == "phone" and rng.random() < 0.15:
        # Hard negative: a value formatted like a phone number, with a non-PII prefix.
        kind = None
        context_prefix = rng.choice(CONTEXT_PREFIXES[None].split("|"))
    before = _fill_template(rng.choice(["", "W ", "W W, ", "W. W W W "]), rng)
    before += context_prefix + " " * bool(context_prefix)
    after = _fill_template(rng.choice(["", ".", " W W.", ", W", "\nW"]), rng)
    if kind == "card" and rng.random() < 0.3:
        after = _fill_template(rng.choice([" M/89", " 899", " Y"]), rng)
    if kind == "card" and rng.random() < 0.25:
        before += _fill_template(rng.choice(["8.89 ", "899 ", "Y-M-M "]), rng)
    span = {"kind": kind, "start": len(before), "end": len(before) + len(value)}
    return before + value + after, [span] if kind else []


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "9": lambda: rng.randrange(10),
        "8": lambda: rng.randrange(2, 10),
        "O": lambda: rng.randrange(256),
        "H": lambda: f"{rng.randrange(1 << 16):x}",
        "W": lambda: "".join(
            rng.choices(string.ascii_lowercase, k=rng.randrange(2, 10))
        ),
        "T": lambda: rng.choice(["com", "org", "net", "de", "fr", "es", "io"]),
        "Y": lambda: rng.randrange(1950, 2040),
        "M": lambda: f"{rng.randrange(1, 13):02}",
    }
    value = "".join(
        str(generators[char]()) if char in generators else char for char in template
    )
    if not value.endswith("C"):
        return value
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    luhn_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
        digits[1::2]
    )
    return f"{value[:-1]}{-luhn_sum % 10}"
