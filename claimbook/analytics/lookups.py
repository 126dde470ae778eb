"""Provider lookup, search and pagination for single and batch requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimbook.analytics.providers import deduplicate_providers
from claimbook.model import PROVIDER_KEY, PROVIDER_ATTRIBUTES
from claimbook.operators.joins import join_skew_aware
from claimbook.operators.ordering import (
    INDEX,
    SLICE,
    with_range_slices,
    with_row_number,
)
from claimbook.operators.partitions import repartition_across_cores
from claimbook.operators.search import (
    fold_case_nullable,
    fold_case,
    is_match,
    prepare_terms,
    search,
    aggregate_matches,
)
from claimbook.scratch import stage

LISTED_COLUMNS = (PROVIDER_KEY, "cnpj", "razao_social", "uf")
LIST_SORT_COLUMNS = ("razao_social", PROVIDER_KEY, "cnpj", "uf")
DEFAULT_PAGE_SIZE = 10
MAX_PAGE_SIZE = 100

# Spark collects all rows up to offset + limit in one task, so larger offsets use row numbers instead.
MAX_DIRECT_OFFSET = 10_000
# Batch requests split the sorted provider list into blocks (the ``shelf`` column) of at most this many rows.
SHELF_ROWS = 1024

_PAGE_KEY = ["term", "page_no", "page_size"]


def search_providers(providers: DataFrame, term: str | None) -> DataFrame:
    """Return provider rows whose name matches ``term``, as defined by :mod:`claimbook.operators.search`."""
    return search(providers, "razao_social", term).select(*LISTED_COLUMNS)


def page_providers(
    providers: DataFrame,
    term: str | None = None,
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one page of :func:`search_providers` results sorted by name, or no rows past the last page."""
    if page < 1 or not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(
            f"the page must be at least 1, and its size between 1 and {MAX_PAGE_SIZE}"
        )
    matches = search_providers(providers, term)
    offset = (page - 1) * page_size
    if offset <= MAX_DIRECT_OFFSET:
        return matches.orderBy(*LIST_SORT_COLUMNS).offset(offset).limit(page_size)
    numbered_matches = with_row_number(matches, LIST_SORT_COLUMNS, "position")
    page_rows = numbered_matches.filter(
        F.col("position").between(offset + 1, offset + page_size)
    )
    return page_rows.orderBy("position").drop("position")


def get_provider(providers: DataFrame, provider_key: int) -> DataFrame:
    """Return a provider's record, or no rows if the key is not found."""
    return deduplicate_providers(providers.filter(F.col(PROVIDER_KEY) == provider_key))


def build_provider_directory(
    providers: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Assign each provider row a ``page_no`` and a position (``place``) within that page."""
    row_offset = F.col("position") - 1
    return with_row_number(
        providers.select(*LISTED_COLUMNS), LIST_SORT_COLUMNS, "position"
    ).select(
        (F.floor(row_offset / page_size) + 1).alias("page_no"),
        (row_offset % page_size + 1).cast("int").alias("place"),
        *LISTED_COLUMNS,
    )


def answer_detail_requests(requests: DataFrame, providers: DataFrame) -> DataFrame:
    """Return the provider record for each ``detail`` request, with an ``outcome`` of ``ok`` or ``not_found``."""
    detail_requests = requests.filter(F.col("route") == "detail").select(
        "request_id", PROVIDER_KEY
    )
    responses = join_skew_aware(
        detail_requests,
        deduplicate_providers(providers).withColumn("outcome", F.lit("ok")),
        [PROVIDER_KEY],
        "left",
    )
    return responses.fillna({"outcome": "not_found"}).select(
        "request_id", PROVIDER_KEY, "outcome", *PROVIDER_ATTRIBUTES
    )


def count_search_matches(requests: DataFrame, providers: DataFrame) -> DataFrame:
    """Count the requests, matching rows and result pages for each search term in the ``list`` requests."""
    request_counts = (
        requests.filter(F.col("route") == "list")
        .groupBy("busca")
        .agg(F.count("*").alias("n_requests"))
        .withColumn("term", fold_case(F.col("busca")))
    )
    name_counts = providers.groupBy("razao_social").agg(F.count("*").alias("n_matches"))
    match_counts = aggregate_matches(
        name_counts,
        "razao_social",
        request_counts.select("term").distinct(),
        [],
        {"n_matches": F.sum},
    )
    term_stats = request_counts.join(match_counts, "term", "left").fillna(
        {"n_matches": 0}
    )
    n_pages = F.ceil(F.col("n_matches") / DEFAULT_PAGE_SIZE)
    return term_stats.select(
        "busca", "n_requests", "n_matches", n_pages.alias("n_pages")
    )


def get_requested_pages(requests: DataFrame, providers: DataFrame) -> DataFrame:
    """Return each ``list`` request with its page's rows in the ``data`` array, which is null for invalid requests.

    Requests are deduplicated, so each distinct term is searched once and each distinct page is built once.
    """
    list_requests = requests.filter(F.col("route") == "list").select(
        "request_id",
        fold_case(F.col("busca")).alias("term"),
        F.coalesce("page_no", F.lit(1)).alias("page_no"),
        F.coalesce("page_size", F.lit(DEFAULT_PAGE_SIZE)).alias("page_size"),
    )
    is_valid = (F.col("page_no") >= 1) & F.col("page_size").between(1, MAX_PAGE_SIZE)
    pages = stage(
        _fetch_page_data(
            list_requests.filter(is_valid).select(_PAGE_KEY).distinct(), providers
        )
    )
    data = F.when(is_valid, F.coalesce("data", F.array())).alias("data")
    return join_skew_aware(list_requests, pages, _PAGE_KEY, "left").select(
        "request_id", "page_no", "page_size", data
    )


def answer_list_requests(requests: DataFrame, providers: DataFrame) -> DataFrame:
    """Return the page's rows for each ``list`` request, or a single ``invalid`` or ``empty`` status row."""
    outcome = (
        F.when(F.col("data").isNull(), "invalid")
        .when(F.size("data") == 0, "empty")
        .otherwise("ok")
    )
    rows = (
        get_requested_pages(requests, providers)
        .withColumn("outcome", outcome)
        .select("*", F.posexplode_outer("data"))
    )
    return rows.select(
        "request_id", F.zeroifnull(F.col("pos") + 1).alias("place"), "outcome", "col.*"
    )


def _fetch_page_data(pages: DataFrame, providers: DataFrame) -> DataFrame:
    """Return the ``data`` array for each non-empty page.

    A term's matches are first counted per block. The counts identify the blocks containing a page's rows, and only
    those are searched again, each as an array in a single row. Only matches on requested pages are shuffled.
    """
    page_offset = (F.col("page_no").cast("bigint") - 1) * F.col("page_size")
    block_id = F.shiftleft(F.col(SLICE).cast("bigint"), 33) + _row_bucket(F.col(INDEX))
    indexed_providers = with_range_slices(
        providers.select(*LISTED_COLUMNS), LIST_SORT_COLUMNS
    ).withColumns(
        {"shelf": block_id, "spot": (F.col(INDEX) % SHELF_ROWS + 1).cast("int")}
    )
    entry = F.struct(
        "spot",
        fold_case_nullable(F.col("razao_social")).alias("text"),
        F.struct(*LISTED_COLUMNS).alias("row"),
    )
    blocks = indexed_providers.groupBy("shelf").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )

    positions = indexed_providers.selectExpr(
        "razao_social", "shelf", "1L AS n", "spot AS first", "spot AS last"
    )
    aggregations = {"n": F.sum, "first": F.min, "last": F.max}
    counts = aggregate_matches(
        positions,
        "razao_social",
        pages.select("term").distinct(),
        ["shelf"],
        aggregations,
    )
    counts = counts.withColumn(
        "n_before",
        F.sum("n").over(Window.partitionBy("term").orderBy("shelf")) - F.col("n"),
    )

    # Join on term and rank bucket to avoid a Cartesian product of each term's pages and blocks.
    start = F.greatest(page_offset, "n_before")
    end = F.least(page_offset + F.col("page_size"), F.col("n_before") + F.col("n"))
    overlaps = (
        _explode_row_buckets(pages, page_offset, F.col("page_size"))
        .hint("merge")
        .join(
            _explode_row_buckets(counts, F.col("n_before"), F.col("n")),
            ["term", "stretch"],
        )
        .filter((start < end) & (F.col("stretch") == _row_bucket(start)))
    )
    page_blocks = join_skew_aware(
        repartition_across_cores(prepare_terms(overlaps), *_PAGE_KEY, "shelf"),
        blocks,
        ["shelf"],
    )
    candidates = F.slice("entries", F.col("first"), F.col("last") - F.col("first") + 1)
    matches = F.filter(candidates, lambda candidate: is_match(candidate["text"]))
    rows = F.slice(
        matches, (start - F.col("n_before") + 1).cast("int"), (end - start).cast("int")
    )["row"]
    page_parts = page_blocks.select(
        *_PAGE_KEY, F.struct("shelf", rows.alias("rows")).alias("part")
    )
    return page_parts.groupBy(_PAGE_KEY).agg(
        F.flatten(F.sort_array(F.collect_list("part"))["rows"]).alias("data")
    )


def _row_bucket(row_offset: Column) -> Column:
    return F.floor(row_offset / SHELF_ROWS)


def _explode_row_buckets(df: DataFrame, offset: Column, n_rows: Column) -> DataFrame:
    return df.withColumn(
        "stretch",
        F.explode(F.sequence(_row_bucket(offset), _row_bucket(offset + n_rows - 1))),
    )
