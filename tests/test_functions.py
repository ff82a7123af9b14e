from datetime import date, datetime
from itertools import groupby, product

from pyspark.sql.functions import lit, struct

from newsloom.functions import bylines, text, times, urls
from tests.awkward import INVALID_TIMESTAMPS
from tests.tables import evaluate_expression, create_df

# All strings of up to four of these characters: letters, an emoji, common and uncommon whitespace, a zero-width space.
ALPHABET = "aÉ🚀 \n\x1c\N{NO-BREAK SPACE}\N{ZERO WIDTH SPACE}"
TEXTS = [
    "".join(characters)
    for length in range(5)
    for characters in product(ALPHABET, repeat=length)
]

# Reference resolution examples from RFC 3986, section 5.4.
RFC_BASE = "http://a/b/c/d;p?q"
RFC_EXAMPLES = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "g?y": "http://a/b/c/g?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g#s": "http://a/b/c/g#s",
    ";x": "http://a/b/c/;x",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "./": "http://a/b/c/",
    "..": "http://a/b/",
    "../g": "http://a/b/g",
    "../..": "http://a/",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "/../g": "http://a/g",
    "g.": "http://a/b/c/g.",
    "..g": "http://a/b/c/..g",
    "./../g": "http://a/b/g",
    "./g/.": "http://a/b/c/g/",
    "g/../h": "http://a/b/c/h",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g#s/../x",
    "http:g": "http:g",
}


def test_text_functions_match_python_builtins(spark):
    text_exprs = struct(
        text.char_count("value"),
        text.word_count("value"),
        text.trim("value"),
        text.collapse_whitespace("value"),
        text.is_blank("value"),
    )
    actual = [
        tuple(row.values())
        for row in evaluate_expression(spark, text_exprs, [*TEXTS, None])
    ]
    expected = [
        (len(t), len(t.split()), t.strip(), " ".join(t.split()), not t.strip())
        for t in TEXTS
    ]
    assert actual == [*expected, (None,) * 5]


def test_word_count_splits_on_same_whitespace_as_python(spark):
    pairs = [f"a{chr(code_point)}b" for code_point in range(0x3100)]
    assert evaluate_expression(spark, text.word_count("value"), pairs) == [
        len(pair.split()) for pair in pairs
    ]


def test_terms_are_alphanumeric_tokens(spark):
    sentence = "AI's Café, 東京 x_y 12½ ١٢ 𝐀b🚀again"
    runs = groupby(
        sentence.lower(), lambda character: character.isalpha() or character.isdecimal()
    )
    expected = ["".join(run) for is_term, run in runs if is_term]
    assert evaluate_expression(spark, text.terms("value"), [sentence, "?!", None]) == [
        expected,
        [],
        [],
    ]


def test_fingerprint_distinguishes_field_boundaries_and_nulls(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("", None),
        (None, ""),
        ("", ""),
        (None, None),
        ("-", None),
        ("1:a", ""),
    ]
    digests_df = create_df(spark, pairs, "left string, right string").select(
        text.fingerprint("left", "right")
    )
    assert digests_df.distinct().count() == len(pairs)


def test_parse_iso_accepts_only_strict_iso_timestamps(spark):
    valid_timestamps = [
        "2025-03-30T02:30:00",
        "2024-02-29T23:59:59.5",
        "0001-01-01T00:00:00.000001",
    ]
    parsed = evaluate_expression(
        spark, times.parse_iso("value"), [*valid_timestamps, *INVALID_TIMESTAMPS]
    )
    assert parsed == [
        *map(datetime.fromisoformat, valid_timestamps),
        *[None] * len(INVALID_TIMESTAMPS),
    ]


def test_timestamp_formatting_and_truncation_ignore_session_timezone(spark):
    dst_gap_timestamp = datetime(2025, 3, 30, 2, 30, 5, 120_000)
    time_exprs = struct(
        times.format_iso("value"),
        times.format_compact_timestamp("value"),
        times.truncate_to_hour("value"),
        times.truncate_to_week("value"),
    )
    actual = evaluate_expression(
        spark, time_exprs, [dst_gap_timestamp, datetime(2025, 3, 31)], "timestamp_ntz"
    )
    assert [tuple(row.values()) for row in actual] == [
        (
            "2025-03-30T02:30:05.120000",
            "20250330_023005",
            datetime(2025, 3, 30, 2),
            date(2025, 3, 24),
        ),
        (
            "2025-03-31T00:00:00",
            "20250331_000000",
            datetime(2025, 3, 31),
            date(2025, 3, 31),
        ),
    ]


def test_author_names_are_parsed_from_bylines(spark):
    expected_names = {
        "By Ka Lo": "Ka Lo",
        "ByKa  Lo": "Ka Lo",
        " Ka Lo": "Ka Lo",
        "By By Lo": "By Lo",
        "By Unknown": None,
        "Unknown": None,
        "By Unknown Poet": "Unknown Poet",
        "By ": None,
        "": None,
        None: None,
    }
    assert evaluate_expression(
        spark, bylines.author_name("value"), expected_names
    ) == list(expected_names.values())
    assert evaluate_expression(
        spark, bylines.parse_authors("value"), ["By A , B,A,, Unknown"]
    ) == [["A", "B"]]


def test_resolve_url_follows_rfc_3986(spark):
    resolved = evaluate_expression(
        spark, urls.resolve_url(lit(f"{RFC_BASE}#own"), "value"), [*RFC_EXAMPLES, None]
    )
    assert resolved == [*RFC_EXAMPLES.values(), None]


def test_resolve_url_handles_base_url_edge_cases(spark):
    base_urls = [
        "https://host",
        "https://host?to=/a/b",
        "https://host/a/#/b/c",
        "host/a/",
        "",
    ]
    assert evaluate_expression(
        spark, urls.resolve_url("value", lit(" X%2f/ ")), base_urls
    ) == [
        "https://host/X%2f/",
        "https://host/X%2f/",
        "https://host/a/X%2f/",
        "X%2f/",
        "X%2f/",
    ]


def test_story_url_excludes_fragment(spark):
    assert evaluate_expression(
        spark, urls.story_of("value"), ["a#b#c", "a?b", "#b", "", None]
    ) == ["a", "a?b", None, None, None]
