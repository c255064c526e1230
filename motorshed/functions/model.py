"""The count model: an ordered coefficient spec, its linear predictor and the prediction."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from motorshed.defaults import SHIPPED_COEFFICIENTS


class ModelSpecError(ValueError):
    """A model term does not map to a column of the input."""


@dataclass(frozen=True)
class ModelTerm:
    ord: int
    term: str
    column_name: str
    coefficient: float


@dataclass(frozen=True)
class ModelSpec:
    """Ordered coefficients and an optional map from term to input column.

    The first coefficient is the constant, whatever its name, and is never
    looked up in the field map. An empty field map means every other term
    names its own column.
    """

    coefficients: tuple[tuple[str, float], ...]
    field_map: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.coefficients:
            raise ModelSpecError("a model spec needs at least the constant term")

    @classmethod
    def of(cls, coefficients: Iterable[tuple[str, float]], field_map: Mapping[str, str] | None = None) -> ModelSpec:
        return cls(tuple((str(n), float(v)) for n, v in coefficients), dict(field_map or {}))

    @property
    def constant(self) -> float:
        return self.coefficients[0][1]

    def terms(self) -> list[ModelTerm]:
        """The terms after the constant, numbered from 2 in spec order.

        Raises when a non-empty field map lacks a term.
        """
        out = []
        for ord_, (term, coefficient) in enumerate(self.coefficients[1:], start=2):
            if self.field_map:
                if term not in self.field_map:
                    raise ModelSpecError(f"model term {term!r} is not in the field map")
                column_name = self.field_map[term]
            else:
                column_name = term
            out.append(ModelTerm(ord_, term, column_name, coefficient))
        return out


def shipped_spec() -> ModelSpec:
    """The shipped Poisson vehicle-ownership spec, with the identity field map."""
    return ModelSpec.of(SHIPPED_COEFFICIENTS, {name: name for name, _ in SHIPPED_COEFFICIENTS})


def check_terms(spec: ModelSpec, columns: Sequence[str]) -> list[tuple[ModelTerm, bool]]:
    """Each checked term with whether its column exists (exact name match)."""
    present = set(columns)
    return [(t, t.column_name in present) for t in spec.terms()]


def require_terms(spec: ModelSpec, columns: Sequence[str]) -> None:
    """Raise before scoring when a term has no column in ``columns``."""
    missing = [t for t, ok in check_terms(spec, columns) if not ok]
    if missing:
        names = ", ".join(f"{t.term!r} -> {t.column_name!r}" for t in missing)
        raise ModelSpecError(f"model terms without an input column: {names}")


def linear_predictor(spec: ModelSpec) -> Column:
    """``constant + sum(column * coefficient)``, added left to right in spec order."""
    expr = F.lit(spec.constant)
    for t in spec.terms():
        expr = expr + F.col(t.column_name) * F.lit(t.coefficient)
    return expr


def poisson_count(log_mean: Column) -> Column:
    """The mean count ``exp(log_mean)`` rounded half to even to a whole number.

    There is no random draw. A mean too large for a long, or NaN, raises an
    error whatever the session's ANSI setting.
    """
    rounded = F.bround(F.exp(log_mean), 0)
    fits = rounded.isNull() | (rounded < F.lit(9.2e18))
    return F.when(fits, rounded.cast("long")).otherwise(
        F.raise_error(F.lit("predicted vehicle count is too large or not a number"))
    )
