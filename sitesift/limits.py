"""Default limits for crawling, indexing and search. Most can be overridden by job parameters."""

# Crawl
CRAWLER_NAME = "examplebot"  # user agent matched in robots.txt
MAX_VISITS_PER_HOST = 10_000
CRAWL_DELAY_MS = 50  # between requests to the same host
SNIFF_BYTES = 512  # needed to detect whether a response is HTML

# Index
MAX_PAGES_PER_DOMAIN = 10_000
TITLE_BYTES = 1_024
BODY_BYTES = 51_200
OVERLONG_TOKEN_BYTES = 40  # tokens of this length or longer are not indexed

# Search
RESULTS_PER_QUERY = 10
SNIPPET_BYTES = 150
PREFIX_EXPANSIONS = 50  # maximum number of terms a prefix expands to
LATENCY_BUDGET_MS = 50

# Pages per host in a small trial crawl or trial index
TRIAL_PAGES_PER_HOST = 10
