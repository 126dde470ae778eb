"""Provider expense history, ordered by period descending and then by id."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from claimbook.analytics.providers import get_min_attributes
from claimbook.functions.aggregates import total_of
from claimbook.model import AMOUNT_COLUMN, PROVIDER_KEY, PERIOD_COLUMNS
from claimbook.operators.columns import not_null
from claimbook.operators.joins import filter_possible_matches
from claimbook.operators.ordering import (
    SLICE,
    with_group_row_number,
    slice_offsets,
    with_range_buckets,
)
from claimbook.operators.partitions import repartition_by_row_count
from claimbook.scratch import stage

LINE_COLUMNS = (*PERIOD_COLUMNS, AMOUNT_COLUMN, "descricao")
LINES_PER_DOCUMENT = 1000


def get_provider_history(
    expenses: DataFrame, providers: DataFrame, provider_key: int
) -> DataFrame:
    """Return a provider's sorted expense lines, or no rows if it is not registered."""
    registered_provider = (
        providers.filter(F.col(PROVIDER_KEY) == provider_key)
        .select(PROVIDER_KEY)
        .limit(1)
    )
    lines = expenses.filter(F.col(PROVIDER_KEY) == provider_key).join(
        F.broadcast(registered_provider), PROVIDER_KEY, "left_semi"
    )
    return lines.orderBy(F.desc("ano"), F.desc("trimestre"), "id").select(*LINE_COLUMNS)


def answer_history_requests(
    requests: DataFrame, expenses: DataFrame, providers: DataFrame
) -> DataFrame:
    """Return numbered lines, or one ``empty`` or ``not_found`` row, for each provider with a ``history`` request."""
    requested_keys = (
        requests.filter(F.col("route") == "history").select(PROVIDER_KEY).distinct()
    )
    requested_providers = stage(
        requested_keys.join(_get_registered_names(providers), PROVIDER_KEY, "left")
    )
    candidate_lines = filter_possible_matches(
        _slice_expenses(expenses),
        requested_providers.filter("is_registered"),
        [PROVIDER_KEY],
    )
    lines, _, providers_without_lines = _number_provider_lines(
        candidate_lines, requested_providers
    )
    status_rows = providers_without_lines.withColumns(
        {
            "place": F.lit(0),
            "outcome": F.when(F.col("is_registered"), "empty").otherwise("not_found"),
        }
    )
    responses = lines.withColumn("outcome", F.lit("ok")).unionByName(
        status_rows, allowMissingColumns=True
    )
    return responses.select(
        PROVIDER_KEY, "place", "outcome", "operadora", *LINE_COLUMNS
    )


def build_history_blocks(
    expenses: DataFrame, providers: DataFrame, block_size: int = LINES_PER_DOCUMENT
) -> DataFrame:
    """Split each registered provider's history into blocks, with the lines nested in ``despesas``.

    Blocks bound the document size regardless of a provider's line count. A provider with no lines gets an empty block.
    """
    lines, n_lines, providers_without_lines = _number_provider_lines(
        _slice_expenses(expenses), _get_registered_names(providers)
    )
    block_no = F.ceil(F.col("place") / block_size).cast("int")
    lines = repartition_by_row_count(
        lines.withColumn("block_no", block_no), n_lines, PROVIDER_KEY, "block_no"
    )
    entry = F.struct("place", F.struct(*LINE_COLUMNS).alias("line"))
    blocks = lines.groupBy(PROVIDER_KEY, "block_no", "operadora").agg(
        F.count("*").cast("int").alias("n_lines"),
        total_of(AMOUNT_COLUMN).alias("total"),
        F.sort_array(F.collect_list(entry))["line"].alias("despesas"),
    )
    empty_blocks = providers_without_lines.select(
        PROVIDER_KEY, "operadora"
    ).withColumns({"block_no": F.lit(1), "n_lines": F.lit(0), "despesas": F.array()})
    return blocks.unionByName(empty_blocks, allowMissingColumns=True)


def _get_registered_names(providers: DataFrame) -> DataFrame:
    names = get_min_attributes(providers, "razao_social").withColumnRenamed(
        "razao_social", "operadora"
    )
    return names.withColumn("is_registered", F.lit(True))


def _slice_expenses(expenses: DataFrame) -> DataFrame:
    """Slice lines by period and id range, so even the largest provider is distributed across many tasks."""
    slice_key = F.struct(*PERIOD_COLUMNS, (-F.col("run")).alias("run"))
    return with_range_buckets(expenses, "id", "run").select(
        PROVIDER_KEY, "id", *LINE_COLUMNS, slice_key.alias(SLICE)
    )


def _number_provider_lines(
    lines: DataFrame, target_providers: DataFrame
) -> tuple[DataFrame, int, DataFrame]:
    """Return registered ``target_providers``' lines numbered in ``place``, the line count, and the remaining providers.

    Providers are joined to the slices rather than the lines. Slice sizes are summed during the staging write.
    """
    has_lines = not_null("is_registered", "n_rows")
    observation = Observation()
    slices = target_providers.join(
        slice_offsets(lines, PROVIDER_KEY, descending=True), PROVIDER_KEY, "left"
    )
    offsets = stage(
        slices.observe(
            observation, F.sum(F.when(has_lines, F.col("n_rows"))).alias("n")
        )
    )
    n_lines = observation.get["n"] or 0
    is_first_slice = F.coalesce("n_before", F.lit(0)) == 0
    return (
        with_group_row_number(
            lines, offsets.filter(has_lines), PROVIDER_KEY, ["id"], "place", n_lines
        ),
        n_lines,
        offsets.filter(~has_lines & is_first_slice).select(*target_providers.columns),
    )
