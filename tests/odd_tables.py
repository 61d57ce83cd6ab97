"""Small input tables with a high proportion of edge cases. All data is synthetic."""

import csv
import io
import json
import math
import random
from datetime import timedelta

from tests.support import at

SPAM_WORDS = (
    "win cash prize free claim bonus urgent click offer verify account pills".split()
)
HAM_WORDS = (
    "meeting agenda budget lunch notes review schedule report team draft monday".split()
)
COMMON_WORDS = "the your is now today please you've don't 2025 a".split()
BULK_SPAM_TEXT = "Claim your FREE cash prize today"

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\t",
    "$$$ !!!",
    "abcde fghi",
    "abcde fghij",
    "\tHello there, Bob\n",
    "Hello there, Bob",
    "hello THERE... bob",
    "it is what it is",
    "Café déjà vu über alles",
    "ΟΔΟΣ İstanbul 5\u212a no\u00a0break",
    "只有其他文字的很长很长的一条消息",
    'say "win" \\ now,\r\nclaim\x0bprize 🎉',
    "long agenda " * 2_000 + "prize",
)
LINKS = (
    "http://prize.example/claim",
    "HTTPS://Prize.Example. and http://prize.example/again",
    "http://bank.example@thief.example:8080/login",
    "http://notes.example?from=ann@team.example, https://a-b.notes.example",
    "http://localhost and http:// and ftp://files.example",
)
EDGE_CASE_LABELS = (None, "", "Spam", " ham", "not spam", "1.0", "-1", "phishing")
EDGE_CASE_BODIES = (
    None,
    "",
    "not json",
    '{"text": "win a cash pri',
    "{'text': 'single quotes'}",
    '["text"]',
    '{"Text": "other case"}',
    '{"text": 5}',
    '{"text": null}',
    '{"nested": {"text": "too deep"}}',
    '{"text": "trailing"} garbage',
    '{"text": ""}',
    ' {\n"id": 1, "text": "caf\\u00e9 \\"win\\"\\nprize"}\n',
)
DAYS = 56


def build(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    messages = _generate_inbox_messages(rng)
    return {
        "source_manifest": [
            ("sms", "spam.csv", "v2", "v1"),
            ("tagged", "tagged.csv", "text", "label_num"),
            ("archive", "emails.csv", "message", None),
            ("silent", "never.csv", "text", "label"),
        ],
        "source_files": _generate_source_files(rng),
        "mail_archive": [
            (
                rng.choice(["ann/inbox/", "ann/sent/", "bo/inbox/", "/", "loose"])
                + f"{n}.",
                text,
            )
            for n, (text, _) in enumerate(_generate_labelled_rows(rng, 40))
        ],
        "opinion_reviews": [
            (label, text)
            for text, label in _generate_labelled_rows(
                rng, 30, ("truthful", "deceptive")
            )
        ],
        "sms_messages": [
            (label, text) for text, label in _generate_labelled_rows(rng, 90)
        ],
        "tagged_mails": [
            (rng.choice(["ham", "spam"]), text, label)
            for text, label in _generate_labelled_rows(rng, 60, ("0", "1"))
        ],
        "mail_bodies": _generate_labelled_rows(rng, 60, ("0", "1")),
        "contributions": _generate_contributions(rng),
        "inbox_messages": _add_redeliveries(rng, messages),
        "label_feedback": _generate_feedback(rng, messages),
        "predict_requests": _add_redeliveries(rng, _generate_requests(rng)),
        "prediction_log": _add_redeliveries(
            rng, [_generate_api_call(rng, n) for n in range(900)]
        ),
        "documents": [
            (n, text) for n, (text, _) in enumerate(_generate_labelled_rows(rng, 90))
        ],
        "labels": [(n, rng.choice([0, 0, 1, 1, None, 10])) for n in range(5, 100)],
    }


def _generate_text(rng: random.Random, is_spam: bool) -> str | None:
    random_value = rng.random()
    if random_value < 0.15:
        return rng.choice(EDGE_CASE_TEXTS)
    if random_value < 0.45 and is_spam:
        return rng.choice([BULK_SPAM_TEXT, BULK_SPAM_TEXT.upper() + "!!!"])
    class_words, noise_words = (
        (SPAM_WORDS, HAM_WORDS) if is_spam else (HAM_WORDS, SPAM_WORDS)
    )
    words = rng.choices(
        class_words * 3 + noise_words + COMMON_WORDS, k=rng.randint(3, 9)
    )
    return rng.choice([" ", ", "]).join(words).capitalize()


def _generate_labelled_rows(
    rng: random.Random, n: int, class_labels=("ham", "spam")
) -> list[tuple]:
    def generate_label(is_spam: bool) -> str | None:
        return (
            rng.choice(EDGE_CASE_LABELS)
            if rng.random() < 0.08
            else class_labels[is_spam]
        )

    spam_flags = (rng.random() < 0.4 for _ in range(n))
    return [
        (_generate_text(rng, is_spam), generate_label(is_spam))
        for is_spam in spam_flags
    ]


def _generate_timestamp(rng: random.Random):
    """Return a random timestamp, biased towards UTC day boundaries and never in the third week."""
    day = rng.choice([day for day in range(DAYS) if day // 7 != 2])
    return at(day, seconds=rng.choice([0, 86_399.999999, rng.randrange(86_400)]))


def _generate_client_id(rng: random.Random) -> int | None:
    return rng.choice([None, 1, 1, rng.randint(2, 20), rng.randint(2, 20)])


def _add_redeliveries(rng: random.Random, originals: list[tuple]) -> list[tuple]:
    deliveries = (
        originals + rng.choices(originals, k=len(originals) // 8) + originals[:1] * 5
    )
    rng.shuffle(deliveries)
    return deliveries


def _format_csv(header: list[str], records: list[tuple], **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([header, *records])
    return buffer.getvalue()


def _generate_source_files(rng: random.Random) -> list[tuple]:
    sms_rows = [(label, text) for text, label in _generate_labelled_rows(rng, 50)]
    tagged_rows = [
        ("ham", *row) for row in _generate_labelled_rows(rng, 50, ("0", "1"))
    ]
    quote_all_options = {"quoting": csv.QUOTE_ALL, "lineterminator": "\n"}
    deliveries = [
        ("sms", _format_csv(["v1", "v2", "", ""], sms_rows)),
        (
            "sms",
            _format_csv(
                ["v2", "v1"], _generate_labelled_rows(rng, 30), **quote_all_options
            ),
        ),
        ("sms", "v1,v2\n\nspam\n\nham,a surplus field follows,this\nham,\n\n"),
        ("sms", "v1,v2"),
        ("sms", "V1,V2\nham,header in another case\n"),
        ("sms", "v1,text\nham,an unmapped text column\n"),
        ("sms", ""),
        ("sms", "\r\n\n"),
        ("sms", None),
        ("tagged", _format_csv(["label", "text", "label_num"], tagged_rows)),
        ("tagged", "label,text\nham,an unmapped label column\n"),
        ("archive", "file,message\n1,no label at all\n"),
        ("archive", "message,label\nan archive with labels,0\n"),
        ("stranger", "text,label\nnot in the manifest,1\n"),
    ]
    return [
        (n, source, at(n), content) for n, (source, content) in enumerate(deliveries)
    ]


def _generate_contributions(rng: random.Random) -> list[tuple]:
    datasets = {
        1: _generate_labelled_rows(rng, 120),
        2: _generate_labelled_rows(rng, 40, ("0", "1")),
        3: _generate_labelled_rows(rng, 25, ("not spam", "spam")),
        4: [(None, "spam"), ("short", "ham")],
        5: [(f"exactly four in five usable {n}", "ham") for n in range(4)]
        + [(None, None)],
    }
    submissions = [
        (dataset_id, row) for dataset_id, rows in datasets.items() for row in rows
    ]
    rng.shuffle(submissions)
    return [
        (
            n,
            dataset_id,
            rng.choice(["ann", "bo", "cy", None]),
            _generate_timestamp(rng),
            *row,
        )
        for n, (dataset_id, row) in enumerate(submissions)
    ]


def _generate_inbox_messages(rng: random.Random) -> list[tuple]:
    texts = [*EDGE_CASE_TEXTS, *(text for text, _ in _generate_labelled_rows(rng, 200))]
    texts += [
        f"{_generate_text(rng, n % 2 == 0)} {link}" for n, link in enumerate(LINKS * 4)
    ]
    return [
        (n, _generate_client_id(rng), _generate_timestamp(rng), text)
        for n, text in enumerate(texts)
    ]


def _generate_feedback(rng: random.Random, messages: list[tuple]) -> list[tuple]:
    week = timedelta(days=7)
    second = timedelta(seconds=1)
    delays = [-second, timedelta(), 90 * second, 90 * second, week, week + second]
    reported_messages = [
        *rng.choices(messages, k=260),
        *messages[:1] * 20,
        (-1, None, at(3), None),
    ]
    labels = ["spam", "spam", "spam", "ham", "ham", None, "Spam", "unsure"]
    rng.shuffle(reported_messages)
    return [
        (
            n,
            message_id,
            received_at.replace(microsecond=0) + rng.choice(delays),
            rng.choice(labels),
        )
        for n, (message_id, _, received_at, _) in enumerate(reported_messages)
    ]


def _generate_requests(rng: random.Random) -> list[tuple]:
    bodies = [
        *EDGE_CASE_BODIES,
        *(json.dumps({"text": text}) for text, _ in _generate_labelled_rows(rng, 40)),
    ]
    return [
        (n, _generate_client_id(rng), _generate_timestamp(rng), body)
        for n, body in enumerate(bodies)
    ]


def _generate_api_call(rng: random.Random, call_id: int) -> tuple:
    called_at = _generate_timestamp(rng)
    label = rng.choice([0, 0, 1, 1, None, -1, 2])
    base_probability = round(rng.betavariate(1 + 4 * (label == 1), 2), 2)
    probability = rng.choice([base_probability] * 8 + [0.0, 1.0, None, math.nan, 1.5])
    latency_ms = rng.choice(
        [round(rng.expovariate(0.05), 1)] * 6 + [None, math.nan, math.inf]
    )
    return (
        call_id,
        _generate_client_id(rng),
        called_at,
        called_at + timedelta(days=rng.choice([0, 0, 0, 3, 30])),
        rng.choice(["/predict", "/predict", "/predict", "/Predict", None]),
        rng.choice([200, 200, 200, 399, 400, 503, None]),
        latency_ms,
        rng.choice([1, 1, 2, None]) if call_id else 9,
        rng.choice([int(base_probability > 0.5)] * 6 + [None, 2]),
        probability,
        label,
    )
