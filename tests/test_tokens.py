import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from sitesift.functions.bm25 import quantize_length
from sitesift.functions.tokens import scan_tokens, tokens
from sitesift.operators import postings
from sitesift.queries.text_search import search_documents
from sitesift.sources.tables import load_table
from tests.brute_force import corpus
from tests.helpers import assert_same_rows, collect_rows

TEXTS = st.text(
    st.characters(exclude_categories=["Cs", "Cn"]) | st.sampled_from("aΣİ_ ")
)


def scan_texts(texts):
    scanned = scan_tokens(pa.array(texts, pa.string()))
    rows = [[] for _ in texts]
    for row, pos, term in zip(
        scanned.row, scanned.pos, scanned.terms.take(scanned.code).to_pylist()
    ):
        rows[row].append((pos, term))
    return rows


def test_tokenizes_known_cases():
    assert scan_texts(
        ["C++ std::vec foo_bar", "Für 3.14", f"a {'b' * 40} c", "ΟΔΟΣ İ", "", "?!"]
    ) == [
        [(0, "c"), (1, "std"), (2, "vec"), (3, "foo"), (4, "bar")],
        [(0, "für"), (1, "3"), (2, "14")],
        [(0, "a"), (2, "c")],
        [(0, "οδοσ"), (1, "i̇")],
        [],
        [],
    ]


@settings(database=None, deadline=None)
@given(st.lists(TEXTS, min_size=1))
def test_tokenization_matches_brute_force(texts):
    assert scan_texts(texts) == [list(corpus.tokens(text)) for text in texts]


def test_lowercasing_uses_full_unicode_case_mapping():
    uppercase_chars = [c for c in map(chr, range(0x110000)) if c.lower() != c]
    assert scan_texts(uppercase_chars) == [
        [(0, char.lower())] for char in uppercase_chars
    ]


def test_tokenizes_null_and_invalid_utf8(spark):
    # The second value is deliberately not UTF-8.
    raw_df = spark.createDataFrame([(None,), (b"a\xffb",)], "raw binary")
    terms_df = raw_df.select(tokens(col("raw").cast("string"))["term"])
    assert collect_rows(terms_df) == [([],), (["a", "b"],)]


def test_results_are_independent_of_chunk_size(spark, odd_dir, expected, monkeypatch):
    monkeypatch.setattr("sitesift.functions.tokens.CHUNK_BYTES", 300)
    docs_df = load_table(spark, odd_dir, "page_records")
    assert_same_rows(
        postings.unpack(postings.posting_blocks(docs_df)), expected.build_postings()
    )
    assert_same_rows(postings.term_stats(docs_df), expected.term_stats())
    assert_same_rows(postings.field_stats(docs_df), expected.field_stats())
    assert_same_rows(search_documents(spark, odd_dir), expected.search_documents())


def test_quantizes_document_lengths(spark):
    lengths = [
        *range(300),
        *(2**n + 24 + offset for n in range(9, 31) for offset in (-1, 0, 1)),
    ]
    lengths_df = spark.createDataFrame([(dl,) for dl in lengths], "dl int")
    quantized = dict(collect_rows(lengths_df.select("dl", quantize_length(col("dl")))))
    assert [quantized[dl] for dl in (39, 40, 41, 42, 57, 100)] == [
        39,
        40,
        40,
        42,
        56,
        96,
    ]
    assert quantized == {dl: corpus.stored_length(dl) for dl in lengths}
