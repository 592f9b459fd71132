"""All keys and passwords in these tests are fake, and most are randomly generated."""

import base64
import hashlib
import random
import re
import string
import textwrap
import uuid

import pytest

from sitesift.llm.secret_scan import (
    PATTERN_KINDS,
    Sensitivity,
    find_secrets,
    learn_identifiers,
)
from sitesift.llm.spans import redact, span_report
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_docs_df, generate_text

CODE = "def connect(host, port):\n    client = Client(host, port, retries=3)\n    return client\n"
NON_SECRET_VALUES = [
    "get_access_token_from_cache",
    "YOUR_API_KEY_HERE",
    "AuthenticationProviderFactory",
    "xxxxxxxx-xxxx-xxxx-xxxx",
    "replace-with-your-secret",
    "DATABASE_PASSWORD_FILE",
    "Donaudampfschifffahrt",
]


def random_key(seed, length):
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def find_expected_spans(text):
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = rf"""(?ai)({keywords})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    pattern_specs = [
        (assignment_pattern, 2, 6),
        ("AKIA[A-Z0-9]+", 0, 20),
        ("[0-9a-f]+", 0, 24),
    ]
    matches = sorted(
        (m.start(), i, m.end())
        for i, (pattern, group, min_length) in enumerate(pattern_specs)
        for m in re.finditer(pattern, text)
        if len(m[group]) >= min_length
    )
    return [f"{PATTERN_KINDS[i]}:{start}:{end}" for start, i, end in matches]


def collect_novel_values(spark, texts, *identifiers):
    rows = sorted(
        collect_rows(
            find_secrets(make_docs_df(spark, list(enumerate(texts))), identifiers)
        )
    )
    return [
        [text[s["start"] : s["end"]] for s in spans if s["kind"] == "novel"]
        for _, text, spans in rows
    ]


def test_pattern_spans_match_reference_regexes_on_random_text(spark):
    rng = random.Random(1)
    fragments = [
        *"\"':==  é😀a",
        "ToKen",
        "api_key",
        "ſecret",
        "AKIA",
        "ABCDEFG7",
        "0123456789ab",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3_000)]
    report_df = span_report(
        find_secrets(make_docs_df(spark, list(enumerate(texts)))), PATTERN_KINDS
    )
    seen_kinds = set()
    for doc_id, *counts, digest, reported_spans, _ in collect_rows(report_df):
        expected = find_expected_spans(texts[doc_id])
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in PATTERN_KINDS
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert set(expected) <= set(reported_spans.split(","))
        seen_kinds.update(span.split(":")[0] for span in expected)
    assert seen_kinds == set(PATTERN_KINDS)


@pytest.mark.parametrize(
    "around", ["", CODE * 3, generate_text(1, 150)], ids=["bare", "code", "prose"]
)
def test_flags_random_keys_but_not_identifiers(spark, around):
    keys = [random_key(length, length) for length in (20, 32, 40, 64, 600)]
    texts = [
        f"{around}\nAuthorization: Bearer {value}\n{around}"
        for value in keys + NON_SECRET_VALUES
    ]
    assert collect_novel_values(spark, texts) == [[key] for key in keys] + [[]] * len(
        NON_SECRET_VALUES
    )


def test_detection_requires_sensitive_context_and_includes_repeated_keys(spark):
    key = random_key(1, 32)
    texts = [
        f"checksum {key}",
        f"key\n\n{key}",
        f"auth {key}\nauth {key}",
        f"token = {key}",
    ]
    assert collect_novel_values(spark, texts) == [[], [], [key, key], []]


@pytest.mark.parametrize(
    "lead", ["", "2025-03-{0:02} 10:{0:02}:47 10.3.86.{0} 200 ", "id {1} "]
)
def test_detects_every_key_in_a_credential_dump(spark, lead):
    rng = random.Random(3)
    base62 = string.digits + string.ascii_letters
    alphabets = (
        base62,
        base62 + "+/",
        base62[:36],
        "0123456789ABCDEF",
        string.ascii_letters,
    )
    dumps = [
        ["".join(rng.choices(alphabet, k=32)) for _ in range(20)]
        for alphabet in alphabets
    ]
    dumps.append(
        [str(uuid.UUID(int=rng.getrandbits(128), version=4)) for _ in range(20)]
    )
    prefixes = [lead.format(n, random_key(n, 12)) for n in range(10, 30)]
    texts = [
        "".join(
            f"{prefix}Authorization: Bearer {key}\n"
            for prefix, key in zip(prefixes, keys)
        )
        for keys in [*dumps, NON_SECRET_VALUES]
    ]
    assert collect_novel_values(spark, texts) == [*dumps, []]


def key_file(chance, line_break="\n"):
    lines = textwrap.wrap(base64.b64encode(chance.randbytes(1_159)).decode(), 64)
    pem_markers = [f"-----{word} RSA PRIVATE KEY-----" for word in ("BEGIN", "END")]
    return line_break.join([pem_markers[0], "", *lines, pem_markers[1]]), lines


def generate_key_list(chance, prefix, line_template, suffix=""):
    keys = [random_key(chance.random(), 32) for _ in range(10)]
    return prefix + "".join(map(line_template.format, keys)) + suffix, keys


def generate_single_secret(chance, template, special_chars, length):
    alphabet = string.ascii_letters + string.digits + special_chars
    value = "".join(chance.choices(alphabet, k=length - 1)) + chance.choice(
        string.digits
    )
    return template.format(value), [value[:8], value[-8:]]


LAYOUTS = {
    "key file": key_file,
    "key file in JSON": lambda chance: key_file(chance, r"\n"),
    "indented key file": lambda chance: key_file(chance, "\n" + " " * 12),
    "list": lambda chance: generate_key_list(
        chance, "api_keys = [\n\n", '  # next\n\n  "{}",\n', "]"
    ),
    "lines": lambda chance: generate_key_list(
        chance, "our tokens\n", "  for one host: {}\n"
    ),
    "prefixed": lambda chance: generate_single_secret(
        chance, "use secret_{} there", "", 40
    ),
    "URL": lambda chance: generate_single_secret(
        chance, "postgres://admin:{}@db.test/main", "!$*", 14
    ),
    "signs": lambda chance: generate_single_secret(
        chance, 'password = "{}"', "$#@!&" * 4, 20
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_secrets_are_fully_redacted_in_each_layout(spark, layout):
    rng = random.Random(layout)
    cases = [LAYOUTS[layout](rng) for _ in range(150)]
    contexts = ["", CODE, generate_text(1, 99)] * 50
    texts = [
        f"{context}\n{text}\n{context}" for (text, _), context in zip(cases, contexts)
    ]
    scanned_df = find_secrets(make_docs_df(spark, list(enumerate(texts))))
    redacted = dict(collect_rows(redact(scanned_df, start="value_start").drop("spans")))
    n_fully_redacted = sum(
        all(part not in redacted[n] for part in parts)
        for n, (_, parts) in enumerate(cases)
    )
    assert n_fully_redacted >= 0.95 * len(cases)
    assert all(
        redacted[n].startswith(CODE) and redacted[n].endswith(CODE)
        for n in range(1, 150, 3)
    )


def test_placeholders_in_secret_layouts_are_not_flagged_as_novel(spark):
    names = [
        *NON_SECRET_VALUES,
        "${DATABASE_PASSWORD}",
        "secret_access_key_from_environment",
    ]
    texts = [
        f"keys = {names}",
        *(f'token = "{name}"; a://me:{name}@host' for name in names),
    ]
    texts += [
        "-----BEGIN PRIVATE KEY-----\nPaste your key here.\n-----END PRIVATE KEY-----"
    ]
    assert collect_novel_values(spark, texts) == [[]] * len(texts)


def test_sensitivity_is_configurable_and_scan_handles_adversarial_input(spark):
    texts = [f"auth {random_key(1, 12)}", f"auth {'and so on ' * 9}{random_key(2, 32)}"]
    assert collect_novel_values(spark, texts) == [[], []]
    docs_df = make_docs_df(spark, list(enumerate(texts)))
    high_sensitivity_df = find_secrets(
        docs_df, sensitivity=Sensitivity(min_chars=12, reach=100)
    )
    assert high_sensitivity_df.where("size(spans) = 1").count() == 2
    adversarial = ("key", "key = [", "a://a:a", "key = ", "PRIVATE KEY-----")
    assert collect_novel_values(
        spark, [fragment * 40_000 for fragment in adversarial]
    ) == [[]] * len(adversarial)


def test_similar_nearby_identifiers_suppress_false_positives(spark):
    assert collect_novel_values(
        spark, ["auth QuokkaJigsawPlywood\nauth PlywoodQuokkaJigsaw"]
    ) == [[]]


def test_learned_identifiers_suppress_false_positives_but_not_leaked_keys(spark):
    name = "QuokkaJigsawPlywood"
    key = random_key(2, 24)
    corpus = [
        (n, f"quokka, jigsaw, plywood; auth {key}") for n in range(5)
    ] + EDGE_CASE_ROWS
    identifiers = learn_identifiers(make_docs_df(spark, corpus))
    assert identifiers == ["auth", "jigsaw", "plywood", "quokka"]
    texts = [f"\nAuthorization: Bearer {value}\n" for value in (name, key)]
    assert collect_novel_values(spark, texts) == [[name], [key]]
    assert collect_novel_values(spark, texts, *identifiers) == [[], [key]]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_edge_case_rows_are_preserved_with_no_spans(spark, rows):
    docs_df = make_docs_df(spark, rows, "spans")
    assert_same_rows(
        find_secrets(docs_df, learn_identifiers(docs_df)), [(*row, []) for row in rows]
    )
