"""Parameters for standardizing feature columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scaling:
    """Per-column means and scales, applied as ``(value - mean) / scale``."""

    names: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def identity(cls, names: Sequence[str]) -> "Scaling":
        """Return a scaling that leaves values unchanged."""
        return cls(tuple(names), (0.0,) * len(names), (1.0,) * len(names))

    def columns(self) -> list[Column]:
        """Return the scaled columns, aliased as ``<name>_z``."""
        return [
            ((F.col(name) - mean) / scale).alias(f"{name}_z")
            for name, mean, scale in zip(self.names, self.means, self.scales)
        ]
