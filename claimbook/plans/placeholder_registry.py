"""Generate a placeholder registry for use when the real one is unavailable."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.errors import MissingInputError
from claimbook.functions.roles import ClaimRoles
from claimbook.model import PROVIDER_KEY
from claimbook.operators.ordering import with_row_number
from claimbook.sinks.locale_csv import write_locale_csv
from claimbook.sources.consolidated import Claims, claim_keys
from claimbook.sources.delimited import LATIN_1

log = logging.getLogger(__name__)

# Field formats and values for placeholder records, and the header of the published registry.
NAME_FORMAT = "OPERADORA TESTE %d LTDA"
TAX_ID_FORMAT = "00.000.000/%d-00"
FIRST_TAX_ID_BRANCH = 1000
STATES = ("SP", "RJ", "MG", "RS", "SC", "PR", "BA", "PE")
CATEGORY = "Cooperativa Médica"
REGISTRY_HEADER = ("Registro_ANS", "Razao_Social", "CNPJ", "UF", "Modalidade")


def placeholder_providers(keys: DataFrame) -> DataFrame:
    """Build a deterministic placeholder record for each distinct key, numbered in key order with nulls first."""
    index = F.col("number") - 1
    return with_row_number(keys, [PROVIDER_KEY], "number").select(
        PROVIDER_KEY,
        F.format_string(NAME_FORMAT, "number").alias("razao_social"),
        F.format_string(TAX_ID_FORMAT, index + FIRST_TAX_ID_BRANCH).alias("cnpj"),
        F.get(F.lit(list(STATES)), (index % len(STATES)).cast("int")).alias("uf"),
        F.lit(CATEGORY).alias("modalidade"),
    )


def write_placeholder_registry(
    claims: Claims, output: str, roles: ClaimRoles = ClaimRoles()
) -> DataFrame:
    """Write a placeholder registry covering every provider in the claims to ``output``, and return it.

    It is written to a new version folder, so it can never overwrite a real registry.
    """
    if not claims.have(key=roles.key):
        raise MissingInputError("no claims file has a key column")
    providers = placeholder_providers(claim_keys(claims, roles))
    folder = write_locale_csv(providers.toDF(*REGISTRY_HEADER), output, LATIN_1)
    log.info("wrote a stand-in registry to %s", folder)
    return providers
