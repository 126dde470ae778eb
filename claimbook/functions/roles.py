"""Keyword-based column resolution, since headers vary between data providers."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Role:
    """A logical column role, resolved to the leftmost column whose name matches ``pattern``."""

    pattern: str

    @classmethod
    def containing(cls, *keywords: str) -> "Role":
        """Create a role that matches any keyword as a case-insensitive substring. Note that ANO also matches PLANO."""
        return cls("(?iu)" + "|".join(map(re.escape, keywords)))

    @classmethod
    def named(cls, name: str) -> "Role":
        """Create a role that matches an exact name, to override a keyword that selects the wrong column."""
        return cls(rf"(?s)^{re.escape(name)}(?!.)")

    def position(self, header: Column) -> Column:
        """Return the 1-based position of the first match in an array of column names, or null if none matches."""
        match_position = F.array_position(
            F.transform(header, lambda name: name.rlike(self.pattern)), True
        )
        return F.nullifzero(match_position.cast("int"))

    def find(self, names: Sequence[str]) -> str | None:
        """Return the first matching column name, or None."""
        return next(filter(re.compile(self.pattern).search, names), None)


# Header keywords for each file type.


@dataclass(frozen=True)
class StatementRoles:
    """Columns of a raw statement, matched against its trimmed, upper-cased header."""

    description: Role = Role.containing("DESC")
    amount: Role = Role.containing("SALDO", "VALOR")
    key: Role = Role.containing("REG", "CD_OPS")
    year: Role = Role.containing("ANO")
    quarter: Role = Role.containing("TRI")


@dataclass(frozen=True)
class ClaimRoles:
    """Columns of a consolidated claims file. The summary also accepts a tax ID as its key."""

    key: Role = Role.containing("REG", "CD_OPS")
    summary_key: Role = Role.containing("REG", "CD_OPS", "CNPJ")
    amount: Role = Role.containing("VALOR", "SALDO", "DESPESA")
    year: Role = Role.containing("ANO")
    quarter: Role = Role.containing("TRI")


@dataclass(frozen=True)
class RegistryRoles:
    """Columns of a registry file."""

    key: Role = Role.containing("REG", "CD_OPS")
    name: Role = Role.containing("RAZAO", "NOME", "DENOMINACAO")
    state: Role = Role.containing("UF", "ESTADO")
    tax_id: Role = Role.named("CNPJ")
    category: Role = Role.named("Modalidade")
