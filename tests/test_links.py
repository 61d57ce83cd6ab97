"""Tests for extracting hosts from URLs. All URLs are synthetic."""

from textsieve.functions.links import extract_link_hosts
from textsieve.sources.datasets import messages_from_values

EXPECTED_HOSTS = {
    None: None,
    "no link, only prize.example": [],
    "http://localhost and http:// and ftp://files.example": [],
    "HTTPS://Prize.Example. Again: http://prize.example/claim": ["prize.example"],
    "http://bank.example@thief.example:8080/login": ["thief.example"],
    "http://a.example?from=ann@team.example,http://b-1.a.example": [
        "a.example",
        "b-1.a.example",
    ],
    "http://" * 50_000 + "a." * 50_000 + "example": ["a." * 50_000 + "example"],
}


def test_extracts_distinct_hosts_regardless_of_text_length(spark):
    hosts_df = messages_from_values(spark, EXPECTED_HOSTS).select(
        "text", extract_link_hosts("text")
    )
    assert dict(hosts_df.collect()) == EXPECTED_HOSTS
