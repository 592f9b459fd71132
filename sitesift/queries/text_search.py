"""Free-text search over a table of queries, as individual stages and end-to-end jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, substring_index

from sitesift.operators import matching, ranking, top
from sitesift.operators.index import Index, ScannedIndex
from sitesift.operators.records import truncate_fields
from sitesift.operators.recrawl import pages_after
from sitesift.operators.visits import ingest
from sitesift.plans import end_to_end
from sitesift.plans.indexing import build_index, index_from_snapshot
from sitesift.plans.searching import search_index
from sitesift.queries import inputs
from sitesift.scaling import materialize_table
from sitesift.sources.store import Store
from sitesift.sources.tables import load_table, table_path


def _load_index_and_queries(
    spark: SparkSession, data_dir: str
) -> tuple[Index, DataFrame]:
    return inputs.build_scanned_index(spark, data_dir), load_table(
        spark, data_dir, "saved_queries"
    )


def term_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the postings and statistics for each query term in a published index."""
    index = index_from_snapshot(
        build_index(inputs.load_pages(spark, data_dir), Store.scratch(spark, "index"))
    )
    postings = matching.term_lookup(index, load_table(spark, data_dir, "saved_queries"))
    query_tf = col("repeats").cast("int").alias("query_tf")
    return postings.select(
        "query_id", "term", "field", "doc_id", "tf", "dl", "df", query_tf
    )


def bm25_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-field and total BM25 scores for each query and matching page."""
    return matching.bm25_score(*_load_index_and_queries(spark, data_dir))


def match_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page containing any query term, with its score."""
    return matching.match_text(*_load_index_and_queries(spark, data_dir))


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all hits and return the top ten pages per query."""
    return top.top_k(match_text(spark, data_dir))


def approx_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top ten. On a large corpus, prune pages with only low-impact terms."""
    top_hits = ranking.search_top_k(*_load_index_and_queries(spark, data_dir))
    return top_hits.select("query_id", "doc_id", "rank", "score")


def best_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the body snippet that best covers the query for each top result."""
    results = ranking.search(*_load_index_and_queries(spark, data_dir))
    return results.select("query_id", "doc_id", "fragment", "start_byte", "n_matches")


def search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an index, run all saved queries, and return the results with snippets."""
    index_store = Store.scratch(spark, "index")
    build_index(inputs.load_pages(spark, data_dir), index_store)
    results = search_index(index_store, load_table(spark, data_dir, "saved_queries"))
    return Store.scratch(spark, "results").publish(results=results).read("results")


def results_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each query's results as a JSON array for the front end."""
    index, queries = _load_index_and_queries(spark, data_dir)
    json_results = ranking.results_to_json(ranking.search(index, queries), queries)
    stored_json = (
        Store.scratch(spark, "results").publish(arrays=json_results).read("arrays")
    )
    n_results = count("*").cast("int").alias("n_results")
    counts = ranking.results_from_json(stored_json).groupBy("query_id").agg(n_results)
    return counts.join(stored_json, "query_id", "right").fillna(0)


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each top result's score by query term and field."""
    return ranking.explain_scores(*_load_index_and_queries(spark, data_dir))


def hits_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each query's hits by host so that one large site cannot dominate the results."""
    index, queries = _load_index_and_queries(spark, data_dir)
    return ranking.hits_by_host(index, matching.match_text(index, queries))


def ranking_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how a recrawl would change each query's top ten before publishing the new index."""
    index, queries = _load_index_and_queries(spark, data_dir)
    updated_pages = pages_after(
        index.docs, load_table(spark, data_dir, "recrawl_records")
    )
    return ranking.ranking_drift(index, ScannedIndex(updated_pages), queries)


def cap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each query's top ten on full pages and on pages truncated to the byte limits."""
    index, queries = _load_index_and_queries(spark, data_dir)
    return ranking.ranking_drift(
        index, ScannedIndex(truncate_fields(index.docs)), queries
    )


def fetch_to_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: ingest responses, index the pages, and search the index."""
    output = Store.scratch(spark, "engine")
    paths = table_path(data_dir, "fetches"), table_path(data_dir, "saved_queries")
    end_to_end.fetch_to_search(*paths, output)
    return end_to_end.read_results(output)


def _search_passages(docs: DataFrame, data_dir: str) -> DataFrame:
    passages = load_table(docs.sparkSession, data_dir, "benchmark").toDF(
        "query_id", "text"
    )
    results = ranking.search(
        ScannedIndex(truncate_fields(docs).select(docs.columns)), passages
    )
    return results.withColumnRenamed("query_id", "item_id")


def search_web_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest an existing table of raw web pages and query it with the benchmark passages."""
    fetches = load_table(spark, data_dir, "pages", spread=True).select(
        col("page_id").alias("fetch_id"),
        "url",
        lit(200).alias("status"),
        col("html").cast("binary"),
    )
    results = _search_passages(materialize_table(ingest(fetches)), data_dir)
    page_id = col("doc_id").alias("page_id")
    return results.select("item_id", "rank", page_id, "score", *ranking.RESULT_FIELDS)


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query plain-text documents with the benchmark passages, using first lines as titles."""
    title = substring_index("text", "\n", 1).alias("title")
    docs = load_table(spark, data_dir, "documents", spread=True).select(
        "doc_id", "source", title, col("text").alias("body")
    )
    results = _search_passages(docs, data_dir)
    return results.select(
        "item_id", "rank", "doc_id", "score", "source", "body_snippet_html"
    )
