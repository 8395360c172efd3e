"""Parameters of the BG/NBD and Gamma-Gamma lifetime value models."""

from dataclasses import dataclass
from typing import NamedTuple


class PurchaseModel(NamedTuple):
    """BG/NBD: daily purchase rate ~ Gamma(r, alpha), dropout probability ~ Beta(a, b)."""

    r: float
    alpha: float
    a: float
    b: float


class SpendModel(NamedTuple):
    """Gamma-Gamma: purchase value ~ Gamma(p, rate), per-customer rate ~ Gamma(q, v)."""

    p: float
    q: float
    v: float


class LifetimeModels(NamedTuple):
    """The purchase and spend models needed to predict lifetime value."""

    purchase: PurchaseModel
    spend: SpendModel


@dataclass(frozen=True)
class FitResult:
    """A fitted model with the diagnostics and settings needed to evaluate or reproduce the fit."""

    model: PurchaseModel | SpendModel
    customers: int
    penalty: float
    objective: float
    passes: int
    converged: bool
    time_scale: float | None = None


class LifetimeFitResults(NamedTuple):
    """Results of fitting both models to the same customers."""

    purchase: FitResult
    spend: FitResult

    @property
    def models(self) -> LifetimeModels:
        """The fitted models without their fit metadata."""
        return LifetimeModels(self.purchase.model, self.spend.model)
