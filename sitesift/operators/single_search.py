"""Answering one text from a stored index in a handful of small jobs.

A table of queries is measured and joined step by step, and those steps' fixed costs are nearly
all the time of a single query. Its few terms and winners can be literals in the plan instead.
"""

import json
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, from_json, inline, lit

from sitesift.functions.bm25 import Bm25, quantize_length, idf
from sitesift.functions.expressions import is_in_values
from sitesift.functions.snippets import best_snippet
from sitesift.functions.tokens import scan_tokens
from sitesift.limits import RESULTS_PER_QUERY, SNIPPET_BYTES
from sitesift.operators.index import StoredIndex
from sitesift.operators.matching import phrase_matches, total_score
from sitesift.operators.postings import FIELDS, unpack
from sitesift.operators.ranking import RESULT_FIELDS
from sitesift.operators.top import score_sort_key


def search_one(
    index: StoredIndex, text: str, k: int = RESULTS_PER_QUERY, bm25: Bm25 = Bm25()
) -> DataFrame:
    """The rows that ``ranking.search`` gives for this one text, with a ``query_id`` of 0."""
    slots = _build_slots(text)
    is_wanted = is_in_values("term", {slot["term"] for slot in slots})
    dictionary = index.term_stats.where(is_wanted)
    counts = dictionary.unionByName(
        index.field_stats, allowMissingColumns=True
    ).collect()
    fields = {row.field: row for row in counts if row.term is None}
    weighted = [
        slot | fields[row.field].asDict() | {"term": row.term, "df": row.df}
        for row in counts
        for slot in slots
        if slot["term"] == row.term
    ]
    scored = _score_documents(unpack(index.postings.where(is_wanted)), weighted, bm25)
    best = scored.orderBy(score_sort_key(col("score")), "doc_id").limit(k).collect()

    places = {
        row.doc_id: {"rank": rank, "score": row.score}
        for rank, row in enumerate(best, 1)
    }
    by_id = _typed_literal(places, "map<string, struct<rank int, score double>>")
    in_bodies = [row for row in counts if row.term is not None and row.field == "body"]
    rarities = [{"term": row.term, "weight": 1 / (1 + row.df)} for row in in_bodies]
    weights = _typed_literal(rarities, "array<struct<term string, weight double>>")
    snippet = best_snippet(col("body"), weights, SNIPPET_BYTES)["body_snippet_html"]
    return (
        index.docs.where(is_in_values("doc_id", places))
        .fillna("", list(FIELDS))
        .withColumns(
            {"place": by_id[col("doc_id").cast("string")], "body_snippet_html": snippet}
        )
        .selectExpr(
            "0L AS query_id", "place.rank", "doc_id", "place.score", *RESULT_FIELDS
        )
    )


def _build_slots(text: str) -> list[dict]:
    """``matching.word_slots`` for one text, without the field."""
    words = regex.findall(
        r"\P{White_Space}+", text.encode(errors="replace").decode()
    ) or [""]
    found = scan_tokens(pa.array(words))
    tokens = list(zip(found.pos.tolist(), found.terms.take(found.code).to_pylist()))
    probes = Counter(
        tuple(tokens[a:b]) for a, b in pairwise(found.row_bounds(len(words)))
    )
    return [
        {
            "probe": number,
            "repeats": repeats,
            "n_slots": len(probe),
            "pos": pos,
            "term": term,
        }
        for number, (probe, repeats) in enumerate(probes.items())
        for pos, term in probe
    ]


def _score_documents(postings: DataFrame, slots: list[dict], bm25: Bm25) -> DataFrame:
    by_term: dict[str, list] = {}
    for slot in slots:
        by_term.setdefault(f"{slot['field']} {slot['term']}", []).append(slot)
    columns = "probe int, repeats int, n_slots int, pos int, df long, n_docs long, avgdl double"
    own = _typed_literal(by_term, f"map<string, array<struct<{columns}>>>")
    filled = postings.select(
        "*", inline(own[concat_ws(" ", "field", "term")])
    ).withColumns(
        {"idf": idf(col("df"), col("n_docs")), "coarse_dl": quantize_length(col("dl"))}
    )
    match = ["doc_id", "field", "probe", "repeats", "dl", "coarse_dl", "avgdl"]
    matches = filled.where("n_slots = 1").select(*match, "idf", "tf")
    if any(slot["n_slots"] > 1 for slot in slots):
        matches = matches.union(phrase_matches(filled.where("n_slots > 1"), match))
    return matches.groupBy("doc_id").agg(total_score(bm25).alias("score"))


def _typed_literal(value: dict | list, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)
